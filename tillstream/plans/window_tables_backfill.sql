WITH timed AS (
    SELECT DISTINCT * FROM archive WHERE event_time IS NOT NULL
), old_rows AS (
    SELECT 'order_by_product' AS target, * FROM stored_category_windows
    UNION ALL BY NAME
    SELECT 'order_by_window' AS target, * FROM stored_overall_windows
)
SELECT *, 'stored' AS origin
FROM old_rows ANTI JOIN timed USING (event_hour)
QUALIFY row_number() OVER (
    PARTITION BY target, event_hour, productcategory ORDER BY num_orders DESC, total_amount DESC NULLS LAST
) = 1
UNION ALL
SELECT 'order_by_product', event_hour, productcategory, count(transactionid), sum(totalamount), 'recomputed'
FROM timed
GROUP BY event_hour, productcategory
UNION ALL
SELECT 'order_by_window', event_hour, NULL, count(transactionid), sum(totalamount), 'recomputed'
FROM timed
GROUP BY event_hour
