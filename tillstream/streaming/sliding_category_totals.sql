SELECT event_hour - to_minutes(5 * step) AS window_start, event_hour + to_minutes(60 - 5 * step) AS window_end,
       productcategory, count(transactionid) AS num_orders, sum(totalamount) AS total_amount
FROM (SELECT *, unnest(range(12)) AS step FROM archive)
WHERE window_end <= (SELECT max(event_time) - INTERVAL 15 SECOND FROM archive)
GROUP BY ALL
