SELECT concat_ws('_', strftime(event_hour, '%Y-%m-%dT%H:%M:%S'), sha256(productcategory)) AS document_id,
       event_hour, productcategory, count(transactionid) AS num_orders, sum(totalamount) AS total_amount
FROM messages
WHERE event_time IS NOT NULL
GROUP BY event_hour, productcategory
