SELECT coalesce(t.transactionid, i.transactionid) AS transactionid,
       CASE WHEN i.transactionid IS NULL THEN 'table_only'
            WHEN t.transactionid IS NULL THEN 'index_only'
            ELSE 'differs' END AS status,
       CASE WHEN status = 'differs' THEN concat_ws(',',
           CASE WHEN t.productid IS DISTINCT FROM i.productid THEN 'productid' END,
           CASE WHEN t.productname IS DISTINCT FROM i.productname THEN 'productname' END,
           CASE WHEN t.productcategory IS DISTINCT FROM i.productcategory THEN 'productcategory' END,
           CASE WHEN t.productprice IS DISTINCT FROM i.price_cents
                  OR i.productprice IS NOT NULL AND i.price_cents IS NULL THEN 'productprice' END,
           CASE WHEN t.productquantity IS DISTINCT FROM i.productquantity THEN 'productquantity' END,
           CASE WHEN t.productbrand IS DISTINCT FROM i.productbrand THEN 'productbrand' END,
           CASE WHEN t.currency IS DISTINCT FROM i.currency THEN 'currency' END,
           CASE WHEN t.customerid IS DISTINCT FROM i.customerid THEN 'customerid' END,
           CASE WHEN date_trunc('milliseconds', t.transactiondatetime) IS DISTINCT FROM i.event_time
                THEN 'transactiondatetime' END,
           CASE WHEN t.paymentmethod IS DISTINCT FROM i.paymentmethod THEN 'paymentmethod' END,
           CASE WHEN t.totalamount IS DISTINCT FROM i.amount_cents
                  OR i.totalamount IS NOT NULL AND i.amount_cents IS NULL THEN 'totalamount' END
       ) END AS differing_fields,
       t.totalamount AS table_amount, i.totalamount AS index_amount
FROM stored_transactions AS t FULL JOIN indexed AS i ON t.transactionid = i.transactionid
WHERE differing_fields IS DISTINCT FROM ''
