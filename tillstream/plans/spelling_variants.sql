WITH spellings AS (
    SELECT field_name, spelling, count(*) AS num_orders
    FROM stored_transactions
    UNPIVOT (spelling FOR field_name IN (productcategory, productbrand, currency, paymentmethod))
    GROUP BY ALL
)
SELECT *, first(spelling) OVER alike AS usual_spelling, first(num_orders) OVER alike AS usual_orders
FROM spellings
WINDOW alike AS (PARTITION BY field_name, lower(replace(spelling, ' ', '')) ORDER BY num_orders DESC, spelling DESC)
QUALIFY spelling != usual_spelling
