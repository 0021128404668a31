WITH counted AS (
    SELECT DISTINCT *, false AS is_live FROM archive
    UNION ALL
    SELECT *, true FROM messages ANTI JOIN topic_archive USING (log_partition, log_offset)
)
SELECT event_hour, productcategory, count(transactionid) AS num_orders, sum(totalamount) AS total_amount,
       count(transactionid) FILTER (is_live) AS live_orders
FROM counted
WHERE event_hour + INTERVAL 5 MINUTE <= (SELECT max(event_time) - INTERVAL 15 SECOND FROM counted)
GROUP BY ALL
