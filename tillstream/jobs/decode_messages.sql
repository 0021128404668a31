SELECT log_partition, log_offset, well_formed, transactionid, productid, productname, productcategory, productprice,
       productquantity, productbrand, currency, customerid, transactiondate, paymentmethod, totalamount,
       event_time AS transactiondatetime
FROM messages
