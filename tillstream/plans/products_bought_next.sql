WITH steps AS (
    SELECT customerid, productid, lead(productid) OVER visit AS next_productid
    FROM stored_transactions
    WHERE customerid IS NOT NULL AND productid IS NOT NULL AND transactiondatetime IS NOT NULL
    WINDOW visit AS (PARTITION BY customerid ORDER BY transactiondatetime, transactionid)
    QUALIFY next_productid != productid
        AND lead(transactiondatetime) OVER visit <= transactiondatetime + INTERVAL 30 MINUTE
)
SELECT productid, next_productid, count(*) AS times, count(DISTINCT customerid) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY productid) AS share
FROM steps
GROUP BY productid, next_productid
