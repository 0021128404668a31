SELECT * EXCLUDE (log_partition, log_offset, arrived_at)
FROM topic_archive ANTI JOIN indexed_transactions USING (transactionid)
WHERE transactionid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY (arrived_at, log_partition, log_offset) DESC) = 1
