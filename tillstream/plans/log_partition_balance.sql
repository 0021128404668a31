WITH sent AS (
    SELECT *, count(msg_key) OVER (PARTITION BY log_partition, msg_key) AS sends,
           count(DISTINCT log_partition) OVER (PARTITION BY msg_key) AS partitions
    FROM topic_messages
)
SELECT log_partition, count(*) AS messages, sum(coalesce(strlen(msg_value), 0))::BIGINT AS value_bytes,
       count(DISTINCT msg_key) AS distinct_keys, count(DISTINCT msg_key) FILTER (partitions > 1) AS shared_keys,
       last(msg_key ORDER BY sends, msg_key) AS busiest_key, nullif(max(sends), 0) AS busiest_key_messages
FROM sent
GROUP BY ALL
