SELECT DISTINCT event_hour, currency,
       count(transactionid) OVER so_far AS orders_so_far, sum(totalamount) OVER so_far AS amount_so_far
FROM archive
WHERE event_hour + INTERVAL 5 MINUTE <= (SELECT max(event_time) - INTERVAL 15 SECOND FROM archive)
WINDOW so_far AS (PARTITION BY currency, event_hour::DATE ORDER BY event_hour)
