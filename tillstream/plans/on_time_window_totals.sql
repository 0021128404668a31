SELECT event_hour, productcategory,
       count(transactionid) FILTER (NOT is_late) AS num_orders, sum(totalamount) FILTER (NOT is_late) AS total_amount,
       count(transactionid) FILTER (is_late) AS late_orders, sum(totalamount) FILTER (is_late) AS late_amount
FROM (
    SELECT *, coalesce(newest_before - INTERVAL 15 SECOND >= event_hour + INTERVAL 5 MINUTE, false) AS is_late
    FROM replayed
)
GROUP BY ALL
