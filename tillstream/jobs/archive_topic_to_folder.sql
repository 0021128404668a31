SELECT event_time::DATE AS event_day, count(*) AS messages, count(DISTINCT transactionid) AS transactions,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival, sum(totalamount) AS total_amount
FROM messages
WHERE well_formed
GROUP BY ALL
