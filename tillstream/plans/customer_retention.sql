WITH bought AS (
    SELECT customerid, transactiondatetime::DATE AS sale_day, min(sale_day) OVER (PARTITION BY customerid) AS cohort_day
    FROM stored_transactions
    WHERE customerid IS NOT NULL AND transactiondatetime IS NOT NULL
), cohorts AS (
    SELECT cohort_day, count(DISTINCT customerid) AS cohort_size FROM bought GROUP BY cohort_day
)
SELECT cohort_day, (sale_day - cohort_day)::INTEGER AS days_later, count(DISTINCT customerid) AS active_customers,
       count(*) AS num_orders, cohort_size, count(DISTINCT customerid) / cohort_size AS retention
FROM bought JOIN cohorts USING (cohort_day)
GROUP BY cohort_day, sale_day, cohort_size
