-- Flattening changes the verdict only for a value with a raw line break inside a JSON string.
SELECT event_hour, count(transactionid) AS num_orders, sum(totalamount) AS total_amount
FROM messages
WHERE event_time IS NOT NULL
GROUP BY event_hour
