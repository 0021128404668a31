WITH numbers AS (
    SELECT log_partition, log_offset, name,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR regexp_full_match(text, '-?\d+(\.\d+)?')
                THEN text::DOUBLE END AS number,
           coalesce(if(name = 'productQuantity', try_cast(number AS INTEGER) = number, isfinite(number)), false) AS fits
    FROM members
    WHERE name IN ('productPrice', 'productQuantity', 'totalAmount') AND kind != 'NULL'
), dates AS (
    SELECT log_partition, log_offset, text,
           regexp_extract(text, '^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d:\d\d))?$',
                          ['local', 'sign', 'shift']) AS part,
           try_cast(left(part['local'], 23) AS TIMESTAMP)
               - coalesce(nullif(part['shift'], ''), '00:00')::INTERVAL * if(part['sign'] = '-', -1, 1) AS utc
    FROM members
    WHERE name = 'transactionDate'
)
SELECT log_partition, log_offset, member['transactionId'] AS transactionid,
       max(number) FILTER (name = 'productPrice') AS productprice,
       try_cast(max(number) FILTER (name = 'productQuantity') AS INTEGER) AS productquantity,
       max(number) FILTER (name = 'totalAmount') AS totalamount,
       utc AS transactiondatetime,
       NOT numbers_fit AS numbers_repaired,
       NOT regexp_full_match(text, '.{10}T.{8}\.\d+') AS date_repaired
FROM parsed JOIN dates USING (log_partition, log_offset) LEFT JOIN numbers USING (log_partition, log_offset)
WHERE utc IS NOT NULL AND (numbers_repaired OR date_repaired)
GROUP BY ALL
HAVING coalesce(bool_and(fits), true)
