WITH sent AS (
    SELECT DISTINCT *, (productid, productname, productcategory, productprice, productquantity, productbrand,
                        currency, customerid, transactiondate, paymentmethod, totalamount) AS sale
    FROM topic_archive
    WHERE transactionid IS NOT NULL
), compared AS (
    SELECT *, sale IS DISTINCT FROM lag(sale) OVER (
               PARTITION BY transactionid ORDER BY arrived_at, log_partition, log_offset
           ) AS is_change
    FROM sent
), numbered AS (
    SELECT *, count(*) FILTER (is_change) OVER (
               PARTITION BY transactionid ORDER BY arrived_at, log_partition, log_offset
           )::INTEGER AS version_no
    FROM compared
)
SELECT transactionid, version_no, min(arrived_at) AS valid_from,
       lead(min(arrived_at)) OVER (PARTITION BY transactionid ORDER BY version_no) AS valid_to,
       count(*) AS sends, productcategory, transactiondate, totalamount
FROM numbered
GROUP BY transactionid, version_no, productcategory, transactiondate, totalamount
