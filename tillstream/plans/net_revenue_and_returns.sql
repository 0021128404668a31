WITH dated AS (
    SELECT * FROM stored_transactions WHERE transactiondatetime IS NOT NULL AND productquantity != 0
), booked AS (
    SELECT coalesce(p.transactiondatetime, s.transactiondatetime)::DATE AS sale_day, s.currency,
           CASE WHEN p.transactionid IS NULL THEN s.productcategory ELSE p.productcategory END AS productcategory,
           s.productquantity::BIGINT AS units, s.totalamount AS amount, p.transactionid AS purchase_id
    FROM dated s LEFT JOIN dated p
      ON s.productquantity < 0 AND p.productquantity > 0 AND p.transactiondatetime <= s.transactiondatetime
     AND p.customerid = s.customerid AND p.productid = s.productid AND p.currency = s.currency
    QUALIFY row_number() OVER (
        PARTITION BY s.transactionid ORDER BY p.transactiondatetime DESC, p.transactionid DESC
    ) = 1
)
SELECT sale_day, currency, productcategory,
       coalesce(sum(units) FILTER (units > 0), 0)::BIGINT AS units_sold,
       coalesce(sum(-units) FILTER (units < 0), 0)::BIGINT AS units_returned,
       coalesce(sum(amount) FILTER (units > 0), 0) AS gross_revenue,
       coalesce(sum(abs(amount)) FILTER (units < 0), 0) AS refunded,
       gross_revenue - refunded AS net_revenue,
       units_returned / nullif(units_sold, 0) AS return_rate,
       count(*) FILTER (units < 0 AND purchase_id IS NULL) AS unlinked_refunds
FROM booked
GROUP BY sale_day, currency, productcategory
