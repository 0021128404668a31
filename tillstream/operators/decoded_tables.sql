-- Decoded forms of the recorded tables, shared by the SQL definitions of all queries.
WITH objects AS (
    -- DuckDB also accepts NaN, Infinity and trailing commas, so these are looked for outside strings.
    SELECT * FROM topic_messages
    WHERE CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' END
      AND NOT regexp_matches(regexp_replace(msg_value, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[]}]')
), members AS (
    SELECT log_partition, log_offset, arrived_at, member.key AS name,
           arg_max(member.type, member.id) AS kind,
           arg_max_null(member.value ->> '$', member.id) AS text
    FROM objects, json_each(CASE WHEN json_valid(msg_value) THEN msg_value END) AS member
    GROUP BY ALL
), parsed AS (
    SELECT log_partition, log_offset,
           map_from_entries(list((name, text)) FILTER (name IS NOT NULL)) AS member,
           coalesce(bool_and(CASE
               WHEN kind = 'NULL' THEN true
               WHEN name = 'productQuantity'
                   THEN kind IN ('BIGINT', 'UBIGINT') AND try_cast(text AS INTEGER) IS NOT NULL
               WHEN name IN ('productPrice', 'totalAmount')
                   THEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(try_cast(text AS DOUBLE))
           END), true) AS numbers_fit
    FROM objects LEFT JOIN members USING (log_partition, log_offset)
    GROUP BY ALL
), judged AS (
    SELECT topic_messages.*, numbers_fit IS NOT NULL AS is_object, coalesce(numbers_fit, false) AS well_formed,
           CASE WHEN numbers_fit THEN member END AS sale
    FROM topic_messages LEFT JOIN parsed USING (log_partition, log_offset)
), all_sales AS NOT MATERIALIZED (
    SELECT 'topic' AS origin, * EXCLUDE (sale),
           sale['transactionId'] AS transactionid, sale['productId'] AS productid,
           sale['productName'] AS productname, sale['productCategory'] AS productcategory,
           sale['productPrice']::DOUBLE AS productprice, sale['productQuantity']::INTEGER AS productquantity,
           sale['productBrand'] AS productbrand, sale['currency'] AS currency,
           sale['customerId'] AS customerid, sale['transactionDate'] AS transactiondate,
           sale['paymentMethod'] AS paymentmethod, sale['totalAmount']::DOUBLE AS totalamount,
           coalesce(list_has_all(map_keys(sale), [
               'transactionId', 'productId', 'productName', 'productCategory', 'productPrice', 'productQuantity',
               'productBrand', 'currency', 'customerId', 'transactionDate', 'paymentMethod', 'totalAmount'
           ]), false) AS complete
    FROM judged
    UNION ALL BY NAME SELECT 'archive' AS origin, * FROM topic_archive
    UNION ALL BY NAME SELECT 'index' AS origin, * FROM indexed_transactions
), sales AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN regexp_full_match(transactiondate, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}')
                 AND transactiondate NOT LIKE '0000%'
                THEN try_cast(left(transactiondate, 23) AS TIMESTAMP) END AS event_time,
           time_bucket(INTERVAL 5 MINUTE, event_time) AS event_hour,
           try_cast(productprice::VARCHAR AS DECIMAL(10, 2)) AS price_cents,
           try_cast(totalamount::VARCHAR AS DECIMAL(10, 2)) AS amount_cents,
           (productprice IS NULL OR price_cents IS NOT NULL)
               AND (totalamount IS NULL OR amount_cents IS NOT NULL) AS money_fits
    FROM all_sales
), messages AS (
    SELECT * FROM sales WHERE origin = 'topic'
), archive AS (
    SELECT * FROM sales WHERE origin = 'archive'
), indexed AS (
    SELECT * FROM sales WHERE origin = 'index'
), replayed AS (
    SELECT *, max(event_time) OVER (
               PARTITION BY log_partition ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest_before
    FROM (SELECT DISTINCT * FROM archive WHERE event_time IS NOT NULL)
)
