WITH amounts AS (
    SELECT DISTINCT log_partition, log_offset, transactionid,
           CASE WHEN isfinite(totalamount) THEN totalamount END AS stated,
           CASE WHEN isfinite(productprice * productquantity) THEN productprice * productquantity END AS expected
    FROM topic_archive
)
SELECT log_partition, log_offset, transactionid,
       CASE WHEN expected IS NULL THEN 'uncheckable'
            WHEN stated IS NULL THEN 'missing_total'
            WHEN abs(stated - expected) > 0.01 THEN 'mismatch' END AS finding,
       stated AS totalamount, expected AS expected_amount, stated - expected AS difference
FROM amounts
WHERE finding IS NOT NULL
