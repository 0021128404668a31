SELECT transactionid AS transaction_id, productid AS product_id, productname AS product_name,
       productcategory AS product_category, productprice AS product_price, productquantity AS product_quantity,
       productbrand AS product_brand, currency, customerid AS customer_id, event_time AS transaction_date,
       paymentmethod AS payment_method, totalamount AS total_amount
FROM messages
WHERE complete
