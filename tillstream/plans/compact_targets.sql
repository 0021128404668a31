WITH held AS (
    SELECT DISTINCT log_partition, log_offset, arrived_at, transactionid, productid, productname, productcategory,
           productprice, productquantity, productbrand, currency, customerid, transactiondate, paymentmethod,
           totalamount
    FROM topic_archive
)
SELECT 'archive' AS target, * FROM held
UNION ALL
SELECT 'index', * FROM held
WHERE transactionid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY arrived_at DESC, log_partition DESC, log_offset DESC) = 1
