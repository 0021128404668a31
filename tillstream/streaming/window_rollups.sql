WITH windows AS (
    SELECT event_hour, productcategory, count(transactionid) AS orders, sum(totalamount) AS amount
    FROM archive
    GROUP BY ALL
), grains AS (
    SELECT *, unnest(['5min', 'hour', 'day']) AS grain,
           unnest([INTERVAL 5 MINUTE, INTERVAL 1 HOUR, INTERVAL 1 DAY]) AS length
    FROM windows
)
SELECT grain, time_bucket(length, event_hour) AS period_start, productcategory,
       sum(orders)::BIGINT AS num_orders, sum(amount) AS total_amount, max(orders) AS peak_orders
FROM grains
WHERE period_start + length <= (SELECT max(event_time) - INTERVAL 15 SECOND FROM archive)
GROUP BY ALL
