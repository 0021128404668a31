WITH windows AS (
    SELECT w.*, (
               SELECT min(arrived_at) FROM archive AS later
               WHERE later.log_partition = w.log_partition
                 AND later.event_time - INTERVAL 15 SECOND >= w.event_hour + INTERVAL 5 MINUTE
           ) AS closed_at
    FROM (SELECT DISTINCT log_partition, event_hour FROM archive WHERE event_time IS NOT NULL) AS w
)
SELECT *, (epoch_us(closed_at) - epoch_us(event_hour + INTERVAL 5 MINUTE)) // 1000 AS wait_ms
FROM windows
