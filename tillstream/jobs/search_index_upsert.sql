WITH latest AS (
    SELECT transactionid, productid, productname, productcategory, productprice, productquantity,
           productbrand, currency, customerid, transactiondate, paymentmethod, totalamount
    FROM messages
    WHERE transactionid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY (arrived_at, log_partition, log_offset) DESC) = 1
)
SELECT *, if(transactionid IN (SELECT transactionid FROM indexed_transactions), 'replaced', 'inserted') AS outcome
FROM latest
UNION ALL
SELECT *, 'kept' FROM indexed_transactions ANTI JOIN latest USING (transactionid)
