WITH positions AS (
    SELECT log_partition, log_offset, count(*) AS copies,
           lag(log_offset) OVER (PARTITION BY log_partition ORDER BY log_offset) AS previous
    FROM topic_archive
    GROUP BY log_partition, log_offset
), repeats AS (
    SELECT *, log_offset - row_number() OVER (PARTITION BY log_partition ORDER BY log_offset) AS run
    FROM positions
    WHERE copies > 1
)
SELECT log_partition, previous + 1 AS first_offset, log_offset - 1 AS last_offset, 'missing' AS kind,
       log_offset - previous - 1 AS offsets, 0::BIGINT AS extra_rows
FROM positions
WHERE log_offset > previous + 1
UNION ALL
SELECT log_partition, min(log_offset), max(log_offset), 'repeated', count(*), sum(copies - 1)::BIGINT
FROM repeats
GROUP BY log_partition, run
