-- Every feed line with the price, store and supplier of its exact product id.
SELECT timezone('UTC', landed_at) AS landed_at, order_id, customer_id, product_id, quantity, sale_date,
       price, store AS store_id, supplier AS supplier_id
FROM feed_lines
