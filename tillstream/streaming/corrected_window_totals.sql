WITH latest AS (
    SELECT * FROM archive
    WHERE transactionid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY (arrived_at, log_partition, log_offset) DESC) = 1
)
SELECT event_hour, productcategory, count(*) AS num_orders, sum(totalamount) AS total_amount
FROM latest
WHERE event_time IS NOT NULL
GROUP BY ALL
