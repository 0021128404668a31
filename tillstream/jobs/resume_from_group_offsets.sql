WITH positions AS (
    SELECT * FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY consumer_group, log_partition ORDER BY committed_at DESC, next_offset DESC
    ) = 1
)
SELECT consumer_group, log_partition, log_offset, arrived_at, msg_key
FROM topic_messages JOIN positions USING (log_partition)
WHERE log_offset >= next_offset
