WITH words AS (
    SELECT DISTINCT transactionid, productid, productcategory,
           lower(unnest(regexp_extract_all(productname, '[\p{L}\p{Nd}]+'))) AS term
    FROM indexed_transactions
)
SELECT term, productcategory, count(*) AS hits, count(DISTINCT productid) AS products,
       sum(count(*)) OVER (PARTITION BY term)::BIGINT AS term_hits
FROM words
GROUP BY term, productcategory
