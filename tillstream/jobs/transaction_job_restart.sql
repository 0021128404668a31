WITH sent AS (
    SELECT *, if(arrived_at < TIMESTAMP '2025-03-18 12:02:30', 1, 2) AS run,
           (arrived_at, log_partition, log_offset) AS arrival
    FROM messages
    WHERE transactionid IS NOT NULL
)
SELECT transactionid,
       first(run ORDER BY arrival) FILTER (money_fits) AS table_run,
       first(amount_cents ORDER BY arrival) FILTER (money_fits) AS table_amount,
       last(run ORDER BY arrival) AS index_run,
       last(totalamount ORDER BY arrival) AS index_amount
FROM sent
GROUP BY transactionid
