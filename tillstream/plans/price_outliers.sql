WITH RECURSIVE clipping AS (
    SELECT transactionid, productid, currency, productprice, (productprice * 100)::HUGEINT AS cents,
           0 AS pass, false AS removed
    FROM stored_transactions
    WHERE productid IS NOT NULL AND productprice IS NOT NULL
    UNION ALL
    -- (cents - mean)^2 > 9 * sample variance, multiplied out into whole numbers.
    SELECT transactionid, productid, currency, productprice, cents, pass + 1,
           (n * cents - total) * (n * cents - total) * (n - 1) > 9 * n * (n * squares - total * total)
    FROM (
        SELECT *, count(*) OVER product AS n, sum(cents) OVER product AS total,
               sum(cents * cents) OVER product AS squares
        FROM clipping
        WHERE NOT removed AND pass < 5
        WINDOW product AS (PARTITION BY productid, currency)
    )
)
SELECT transactionid, productid, currency, productprice, pass AS removed_in_round,
       avg(productprice) FILTER (pass = 5 AND NOT removed) OVER (PARTITION BY productid, currency) AS usual_price
FROM clipping
QUALIFY removed
