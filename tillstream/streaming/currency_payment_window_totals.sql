SELECT event_hour, currency, paymentmethod, count(transactionid) AS num_orders, sum(amount_cents) AS total_amount,
       count(totalamount) - count(amount_cents) AS oversized
FROM messages
WHERE event_hour + INTERVAL 5 MINUTE <= (SELECT max(event_time) - INTERVAL 15 SECOND FROM messages)
GROUP BY ALL
