SELECT log_partition, log_offset,
       CASE WHEN msg_value IS NULL THEN 'no_value'
            WHEN NOT is_object THEN 'not_object'
            WHEN NOT well_formed THEN 'wrong_type'
            WHEN NOT complete THEN 'missing_field'
            WHEN transactionid IS NULL THEN 'no_id'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN NOT money_fits THEN 'money_overflow' END AS reason,
       msg_key, msg_value
FROM messages
WHERE reason IS NOT NULL
