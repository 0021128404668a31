WITH windows AS (
    SELECT event_hour, productcategory, count(transactionid) AS num_orders
    FROM archive
    WHERE event_hour + INTERVAL 5 MINUTE <= (SELECT max(event_time) - INTERVAL 15 SECOND FROM archive)
    GROUP BY ALL
), compared AS (
    SELECT *, coalesce(sum(num_orders) OVER (
               PARTITION BY productcategory ORDER BY event_hour
               RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 5 MINUTE PRECEDING
           ), 0) AS hour_before
    FROM windows
)
SELECT event_hour, productcategory, num_orders, hour_before / 12 AS usual_orders,
       num_orders >= 5 AND 12 * num_orders > 3 * hour_before AS is_spike
FROM compared
