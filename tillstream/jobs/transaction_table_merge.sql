WITH latest AS (
    SELECT transactionid, productid, productname, productcategory, price_cents AS productprice, productquantity,
           productbrand, currency, customerid, event_time AS transactiondatetime, paymentmethod,
           amount_cents AS totalamount
    FROM messages
    WHERE transactionid IS NOT NULL AND money_fits
    QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY (arrived_at, log_partition, log_offset) DESC) = 1
)
SELECT *, if(transactionid IN (SELECT transactionid FROM stored_transactions), 'replaced', 'inserted') AS outcome
FROM latest
UNION ALL
SELECT *, 'kept' FROM stored_transactions ANTI JOIN latest USING (transactionid)
