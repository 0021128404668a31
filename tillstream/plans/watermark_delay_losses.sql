SELECT delay_seconds, count(log_offset) AS late_messages,
       count(log_offset) / nullif((SELECT count(*) FROM replayed), 0) AS late_share,
       sum(totalamount) AS late_amount, count(DISTINCT event_hour) AS windows_affected
FROM (SELECT unnest([0, 5, 15, 60, 300, 3600]) AS delay_seconds)
LEFT JOIN replayed ON newest_before >= event_hour + INTERVAL 5 MINUTE + to_seconds(delay_seconds)
GROUP BY delay_seconds
