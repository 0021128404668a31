WITH sold AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start FROM archive
    WHERE productid IS NOT NULL AND productquantity IS NOT NULL
), products AS (
    SELECT hour_start, productcategory, productid,
           sum(productquantity)::BIGINT AS units, count(transactionid) AS num_orders
    FROM sold
    WHERE hour_start + INTERVAL 1 HOUR <= (SELECT max(event_time) - INTERVAL 15 SECOND FROM sold)
    GROUP BY ALL
)
SELECT hour_start, productcategory,
       row_number() OVER (PARTITION BY hour_start, productcategory ORDER BY units DESC, productid)::INTEGER AS place,
       productid, units, num_orders
FROM products
QUALIFY place <= 5
