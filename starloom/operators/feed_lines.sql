-- Every feed line with its parsed fact columns and the first reason that stops it.
SELECT l.*,
       CASE
         WHEN cust IS NULL THEN 'bad_customer_id'
         WHEN NOT EXISTS (SELECT 1 FROM customer_dim c WHERE c.customer_id = l.cust)
              THEN 'unknown_customer'
         WHEN NOT listed THEN 'unknown_product'
         WHEN ord IS NULL OR qty IS NULL OR price IS NULL OR store IS NULL OR supplier IS NULL
              THEN 'bad_number'
         WHEN day IS NULL OR day < DATE '2015-01-01' OR day > DATE '2026-12-31'
              THEN 'unknown_date'
         WHEN abs(round(price, 2)) >= 100000000
              OR abs(round(CAST(qty AS DECIMAL(10,0)) * price, 2)) >= 100000000
              THEN 'out_of_range'
       END AS reason
FROM (
    SELECT f.landed_at, f.order_id, f.customer_id, f.product_id, f.quantity, f.sale_date,
           CASE WHEN regexp_full_match(f.customer_id, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(trim(f.customer_id, ' ') AS BIGINT) END AS cust,
           CASE WHEN regexp_full_match(f.order_id, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(trim(f.order_id, ' ') AS BIGINT) END AS ord,
           CASE WHEN regexp_full_match(f.quantity, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(trim(f.quantity, ' ') AS INTEGER) END AS qty,
           CASE WHEN regexp_full_match(f.sale_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN TRY_CAST(printf('%04d-%02d-%02d',
                                     CAST(split_part(f.sale_date, '-', 1) AS INTEGER),
                                     CAST(split_part(f.sale_date, '-', 2) AS INTEGER),
                                     CAST(split_part(f.sale_date, '-', 3) AS INTEGER)) AS DATE)
           END AS day,
           p.product_id IS NOT NULL AS listed, p.price, p.store_id AS store,
           p.supplier_id AS supplier
    FROM txn_feed f LEFT JOIN product_lookup p ON f.product_id = p.product_id) l
