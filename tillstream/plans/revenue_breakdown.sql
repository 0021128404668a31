SELECT currency, grouping(sale_day, productcategory, productbrand, paymentmethod)::INTEGER AS rolled_up,
       sale_day, productcategory, productbrand, paymentmethod,
       count(*) AS num_orders, sum(productquantity)::BIGINT AS units, sum(totalamount) AS revenue
FROM (SELECT *, transactiondatetime::DATE AS sale_day FROM stored_transactions)
GROUP BY currency, CUBE (sale_day, productcategory, productbrand, paymentmethod)
