-- Feed lines whose parsed customer id names a customer of the dimension.
SELECT timezone('UTC', landed_at) AS landed_at, order_id, customer_id, product_id, quantity, sale_date
FROM feed_lines
WHERE cust IN (SELECT customer_id FROM customer_dim)
