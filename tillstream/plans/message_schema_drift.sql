SELECT name AS member_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       name IN ('transactionId', 'productId', 'productName', 'productCategory', 'productPrice', 'productQuantity',
                'productBrand', 'currency', 'customerId', 'transactionDate', 'paymentMethod',
                'totalAmount') AS declared,
       count(*) AS messages, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM members
GROUP BY ALL
