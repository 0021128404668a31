SELECT log_partition, log_offset, transactionid, event_time AS transactiondatetime, totalamount
FROM messages
WHERE well_formed AND arrived_at >= TIMESTAMP '2025-03-17 12:00:00'
