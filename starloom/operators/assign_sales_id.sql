-- Sales facts numbered 1..N in key order.
SELECT CAST(row_number() OVER (ORDER BY date_id, customer_id, product_id, order_id, quantity,
                                        store_id, supplier_id, unit_price) AS BIGINT) AS sales_id,
       *
FROM sales_fact
