WITH lost AS (
    SELECT log_partition, totalamount, arg_max(log_offset, (event_time, log_offset)) OVER (
               PARTITION BY log_partition ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS blamed_offset
    FROM replayed
    QUALIFY newest_before - INTERVAL 15 SECOND >= event_hour + INTERVAL 5 MINUTE
)
SELECT sale.log_partition, log_offset, arrived_at, (epoch_us(event_time) - epoch_us(arrived_at)) // 1000 AS ahead_by_ms,
       count(blamed_offset) AS late_messages, sum(lost.totalamount) AS late_amount
FROM replayed AS sale LEFT JOIN lost ON lost.log_partition = sale.log_partition AND blamed_offset = log_offset
WHERE event_time > arrived_at + INTERVAL 15 SECOND
GROUP BY ALL
