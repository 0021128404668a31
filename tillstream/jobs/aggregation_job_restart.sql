WITH sent AS (
    SELECT *, arrived_at < TIMESTAMP '2025-03-18 12:02:30' AS in_first_run,
           event_hour + INTERVAL 5 MINUTE + INTERVAL 15 SECOND AS closed_by
    FROM messages
), closing AS (
    SELECT *, CASE WHEN closed_by <= (SELECT max(event_time) FROM sent WHERE in_first_run) THEN 1
                   WHEN closed_by <= (SELECT max(event_time) FROM sent) THEN 2 END AS written_in_run
    FROM sent
)
SELECT event_hour, productcategory, count(transactionid) AS num_orders, sum(totalamount) AS total_amount, written_in_run
FROM closing
WHERE written_in_run = 2 OR written_in_run = 1 AND in_first_run
GROUP BY ALL
