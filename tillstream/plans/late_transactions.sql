SELECT log_partition, log_offset, transactionid, totalamount, event_time, event_hour,
       newest_before - INTERVAL 15 SECOND AS watermark,
       epoch_ms(watermark) - epoch_ms(event_hour + INTERVAL 5 MINUTE) AS missed_by_ms
FROM replayed
WHERE missed_by_ms >= 0
