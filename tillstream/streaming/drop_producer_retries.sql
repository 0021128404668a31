SELECT DISTINCT * EXCLUDE (log_partition, log_offset, arrived_at)
FROM topic_archive
WHERE transactionid IS NOT NULL
