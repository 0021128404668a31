SELECT transactionid, productid, productname, productcategory, price_cents AS productprice, productquantity,
       productbrand, currency, customerid, event_time AS transactiondatetime, paymentmethod, amount_cents AS totalamount
FROM archive ANTI JOIN stored_transactions USING (transactionid)
WHERE transactionid IS NOT NULL AND money_fits
QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY arrived_at, log_partition, log_offset) = 1
