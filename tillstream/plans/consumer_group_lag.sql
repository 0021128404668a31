WITH ends AS (
    SELECT c.*, (
               SELECT max(log_offset) + 1 FROM topic_messages AS m
               WHERE m.log_partition = c.log_partition AND m.arrived_at <= c.committed_at
           ) AS end_offset
    FROM (SELECT DISTINCT * FROM offset_commits) AS c
)
SELECT consumer_group, ends.log_partition, committed_at, next_offset, end_offset,
       CASE WHEN end_offset IS NOT NULL THEN greatest(end_offset - next_offset, 0) END AS lag_offsets,
       CASE WHEN arrived_at IS NOT NULL
            THEN greatest((epoch_us(committed_at) - epoch_us(arrived_at)) // 1000, 0) END AS lag_ms
FROM ends LEFT JOIN topic_messages AS m ON m.log_partition = ends.log_partition AND m.log_offset = next_offset
