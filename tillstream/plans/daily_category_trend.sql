WITH daily AS (
    SELECT transactiondatetime::DATE AS sale_day, currency, productcategory,
           count(*) AS num_orders, sum(totalamount) AS revenue
    FROM stored_transactions
    WHERE transactiondatetime IS NOT NULL AND totalamount IS NOT NULL
    GROUP BY ALL
)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY sale_day, currency), 0) AS day_share,
       CASE WHEN lag(sale_day) OVER by_day = sale_day - 1 THEN lag(revenue) OVER by_day END AS previous_day_revenue,
       sum(revenue) OVER (by_day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS week_revenue
FROM daily
WINDOW by_day AS (PARTITION BY currency, productcategory ORDER BY sale_day)
