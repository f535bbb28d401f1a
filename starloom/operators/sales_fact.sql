-- Sales facts: the feed lines that pass every check, priced to cents.
SELECT CAST(year(day) * 10000 + month(day) * 100 + day(day) AS INTEGER) AS date_id,
       cust AS customer_id, product_id, store AS store_id, supplier AS supplier_id,
       ord AS order_id, qty AS quantity,
       CAST(round(price, 2) AS DECIMAL(10,2)) AS unit_price,
       CAST(round(CAST(qty AS DECIMAL(10,0)) * price, 2) AS DECIMAL(10,2)) AS total_sales_amount
FROM feed_lines
WHERE reason IS NULL
