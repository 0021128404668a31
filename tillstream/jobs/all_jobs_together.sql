WITH closed AS (
    SELECT DISTINCT event_hour, productcategory FROM messages
    WHERE event_hour + INTERVAL 5 MINUTE <= (SELECT max(event_time) - INTERVAL 15 SECOND FROM messages)
)
SELECT 'transaction' AS target, count(DISTINCT transactionid) AS row_count FROM messages WHERE money_fits
UNION ALL SELECT 'index', count(DISTINCT transactionid) FROM messages
UNION ALL SELECT 'transactions', count(*) FROM messages WHERE complete
UNION ALL SELECT 'order_by_window', count(DISTINCT event_hour) FROM closed
UNION ALL SELECT 'order_by_product', count(*) FROM closed
