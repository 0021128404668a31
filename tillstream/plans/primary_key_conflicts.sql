WITH ids AS (
    SELECT transactionid, count(DISTINCT (log_partition, log_offset)) AS messages,
           count(DISTINCT (productid, productname, productcategory, productprice, productquantity, productbrand,
                           currency, customerid, transactiondate, paymentmethod, totalamount)) AS variants,
           min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
    FROM topic_archive
    WHERE transactionid IS NOT NULL
    GROUP BY transactionid
)
SELECT ids.transactionid, messages, kept.transactionid IS NOT NULL AS already_stored,
       if(already_stored, messages, messages - 1) AS refused, variants, first_arrival, last_arrival
FROM ids LEFT JOIN stored_transactions AS kept ON kept.transactionid = ids.transactionid
WHERE refused > 0
