WITH bought AS (
    SELECT DISTINCT customerid, transactionid, event_time FROM archive
    WHERE customerid IS NOT NULL AND transactionid IS NOT NULL AND event_time IS NOT NULL
)
SELECT DISTINCT customerid, event_time AS alert_time,
       count(*) OVER span AS purchases, min(event_time) OVER span AS burst_start
FROM bought
WINDOW span AS (PARTITION BY customerid ORDER BY epoch_ms(event_time) RANGE BETWEEN 299999 PRECEDING AND CURRENT ROW)
QUALIFY purchases >= 5
