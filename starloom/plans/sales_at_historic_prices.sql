-- Every sale with the master row valid at the end of its day.
SELECT date_id, customer_id, product_id, order_id, quantity, total_sales_amount AS booked_amount,
       price AS valid_price, store_id AS valid_store_id, supplier_id AS valid_supplier_id,
       CAST(round(CAST(quantity AS DECIMAL(10,0)) * price, 2) AS DECIMAL(24,2)) AS valid_amount
FROM (
    SELECT s.date_id, s.customer_id, s.product_id, s.order_id, s.quantity, s.total_sales_amount,
           coalesce((SELECT max(row_no) FROM product_master m WHERE m.product_id = s.product_id
                     AND m.landed_at < strptime(CAST(s.date_id AS VARCHAR), '%Y%m%d') + INTERVAL 1 DAY),
                    (SELECT min(row_no) FROM product_master m WHERE m.product_id = s.product_id)) AS row_no
    FROM sales_fact s)
JOIN (
    SELECT row_no,
           CASE WHEN regexp_full_match(price, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
                THEN TRY_CAST(trim(price, ' ') AS DECIMAL(27,15)) END AS price,
           CASE WHEN regexp_full_match(store_id, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(store_id, ' ') AS INTEGER) END AS store_id,
           CASE WHEN regexp_full_match(supplier_id, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(trim(supplier_id, ' ') AS INTEGER) END AS supplier_id
    FROM product_master) USING (row_no)
