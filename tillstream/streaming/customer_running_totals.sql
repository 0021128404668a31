SELECT customerid, currency, count(transactionid) AS num_orders, sum(amount_cents) AS total_amount,
       min(event_time) AS first_purchase, max(event_time) AS last_purchase,
       last(paymentmethod ORDER BY event_time, arrived_at, log_partition, log_offset) AS last_paymentmethod
FROM (SELECT DISTINCT * FROM archive)
WHERE customerid IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
