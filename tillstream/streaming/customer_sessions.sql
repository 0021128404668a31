WITH purchases AS (
    SELECT *, lag(event_time) OVER (PARTITION BY customerid ORDER BY event_time) AS previous_time
    FROM archive
    WHERE customerid IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (event_time > previous_time + INTERVAL 30 MINUTE)
               OVER (PARTITION BY customerid ORDER BY event_time) AS session_no
    FROM purchases
)
SELECT customerid, min(event_time) AS first_purchase, max(event_time) AS last_purchase,
       count(transactionid) AS num_orders, count(DISTINCT productid) AS products, sum(productquantity)::BIGINT AS units
FROM numbered
GROUP BY customerid, session_no
HAVING last_purchase + INTERVAL 30 MINUTE <= (SELECT max(event_time) - INTERVAL 15 SECOND FROM purchases)
