WITH closed AS (
    SELECT * FROM messages
    WHERE event_hour + INTERVAL 5 MINUTE <= (SELECT max(event_time) - INTERVAL 15 SECOND FROM messages)
)
SELECT 'order_by_product' AS target, event_hour, productcategory,
       count(transactionid) AS num_orders, sum(totalamount) AS total_amount
FROM closed
GROUP BY event_hour, productcategory
UNION ALL
SELECT 'order_by_window', event_hour, NULL, count(transactionid), sum(totalamount)
FROM closed
GROUP BY event_hour
