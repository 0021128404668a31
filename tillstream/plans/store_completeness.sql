WITH ids AS (
    SELECT time_bucket(INTERVAL 1 HOUR, min(arrived_at)) AS arrival_hour,
           transactionid IN (SELECT transactionid FROM stored_transactions) AS in_table,
           transactionid IN (SELECT transactionid FROM indexed_transactions) AS in_index
    FROM topic_archive
    WHERE transactionid IS NOT NULL
    GROUP BY transactionid
)
SELECT arrival_hour, count(*) AS transactions,
       count(*) FILTER (NOT in_table) AS missing_in_table,
       count(*) FILTER (NOT in_index) AS missing_in_index,
       count(*) FILTER (NOT in_table AND NOT in_index) AS missing_in_both
FROM ids
GROUP BY arrival_hour
