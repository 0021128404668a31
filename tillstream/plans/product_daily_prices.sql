SELECT productid, currency, transactiondatetime::DATE AS sale_day,
       first(productprice ORDER BY transactiondatetime, transactionid) AS first_price,
       last(productprice ORDER BY transactiondatetime, transactionid) AS last_price,
       min(productprice) AS low_price, max(productprice) AS high_price, sum(productquantity)::BIGINT AS units,
       sum(productprice::DECIMAL(28, 2) * productquantity) / sum(productquantity) AS mean_price
FROM stored_transactions
WHERE productid IS NOT NULL AND productprice IS NOT NULL AND transactiondatetime IS NOT NULL AND productquantity > 0
GROUP BY ALL
