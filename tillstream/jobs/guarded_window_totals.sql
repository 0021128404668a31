WITH believed AS (
    SELECT * FROM messages WHERE event_time <= arrived_at + INTERVAL 15 SECOND
)
SELECT if(grouping(productcategory) = 0, 'order_by_product', 'order_by_window') AS target,
       event_hour, productcategory, count(transactionid) AS num_orders, sum(totalamount) AS total_amount
FROM believed
WHERE event_hour + INTERVAL 5 MINUTE <= (SELECT max(event_time) - INTERVAL 15 SECOND FROM believed)
GROUP BY GROUPING SETS ((event_hour, productcategory), (event_hour))
