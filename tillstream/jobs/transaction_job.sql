SELECT 'index' AS target, transactionid, productid, productname, productcategory, productprice, productquantity,
       productbrand, currency, customerid, transactiondate, paymentmethod, totalamount,
       NULL::TIMESTAMP AS transactiondatetime
FROM messages
WHERE transactionid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY (arrived_at, log_partition, log_offset) DESC) = 1
UNION ALL
SELECT 'table', transactionid, productid, productname, productcategory, price_cents::DOUBLE, productquantity,
       productbrand, currency, customerid, NULL, paymentmethod, amount_cents::DOUBLE, event_time
FROM messages
WHERE transactionid IS NOT NULL AND money_fits
QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY arrived_at, log_partition, log_offset) = 1
