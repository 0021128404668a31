WITH taken AS (
    SELECT *, row_number() OVER (PARTITION BY transactionid ORDER BY arrived_at, log_partition, log_offset) AS send_no
    FROM messages
    WHERE transactionid IS NOT NULL AND event_time IS NOT NULL
)
SELECT event_hour, productcategory, count(*) AS num_orders, sum(totalamount) AS total_amount
FROM taken
WHERE send_no = 1 AND event_hour + INTERVAL 5 MINUTE <= (SELECT max(event_time) - INTERVAL 15 SECOND FROM taken)
GROUP BY ALL
