SELECT time_bucket(INTERVAL 5 MINUTE, arrived_at) AS arrival_window,
       count(*) AS messages,
       sum(coalesce(strlen(msg_value), 0))::BIGINT AS value_bytes,
       count(*) FILTER (NOT well_formed) AS malformed,
       count(*) FILTER (well_formed AND transactionid IS NULL) AS no_id,
       count(*) FILTER (well_formed AND event_time IS NULL) AS no_time,
       count(transactionid) FILTER (msg_key IS DISTINCT FROM transactionid) AS wrong_key,
       count(*) FILTER (arrived_at > event_time + INTERVAL 15 SECOND) AS delayed
FROM messages
GROUP BY ALL
