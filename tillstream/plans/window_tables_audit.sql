WITH overall AS (
    SELECT event_hour, count(*) AS row_count, sum(num_orders)::BIGINT AS orders FROM stored_overall_windows GROUP BY ALL
), categories AS (
    SELECT event_hour, sum(orders)::BIGINT AS orders, count(*) FILTER (row_count > 1) AS repeated
    FROM (
        SELECT event_hour, productcategory, sum(num_orders) AS orders, count(*) AS row_count
        FROM stored_category_windows
        GROUP BY ALL
    )
    GROUP BY event_hour
), transactions AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, transactiondatetime) AS event_hour, count(*) AS orders
    FROM stored_transactions
    WHERE transactiondatetime IS NOT NULL
    GROUP BY ALL
)
SELECT event_hour, coalesce(row_count, 0) AS overall_rows, coalesce(overall.orders, 0) AS overall_orders,
       coalesce(categories.orders, 0) AS category_orders, coalesce(repeated, 0) AS repeated_categories,
       coalesce(transactions.orders, 0) AS table_orders,
       overall_orders = category_orders AS tables_agree, table_orders - overall_orders AS shortfall
FROM overall FULL JOIN categories USING (event_hour) FULL JOIN transactions USING (event_hour)
