WITH halted AS (
    SELECT *, min(log_offset) FILTER (NOT well_formed) OVER (PARTITION BY log_partition) AS halted_at_offset,
           coalesce(log_offset < halted_at_offset, true) AS is_loaded
    FROM messages
)
SELECT log_partition, halted_at_offset,
       count(*) FILTER (is_loaded) AS loaded,
       count(*) FILTER (NOT is_loaded) AS waiting,
       count(*) FILTER (NOT well_formed) AS malformed,
       sum(totalamount) FILTER (is_loaded) AS loaded_amount
FROM halted
GROUP BY ALL
