WITH buckets AS (
    SELECT currency, productcategory, floor(totalamount / 100)::BIGINT * 100 AS bucket_start,
           count(*) AS num_orders, sum(totalamount) AS total_amount
    FROM indexed_transactions
    WHERE abs(totalamount) < 1e15
    GROUP BY ALL
)
SELECT *, sum(num_orders) OVER (PARTITION BY currency, productcategory ORDER BY bucket_start)
              / sum(num_orders) OVER (PARTITION BY currency, productcategory) AS cumulative_share
FROM buckets
