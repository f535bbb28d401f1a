-- Two loads into one warehouse: lines landed before 2020 numbered 1..N1 in key order,
-- then the rest numbered from N1 + 1 in the same order.
WITH facts AS (
    SELECT landed_at < TIMESTAMPTZ '2020-01-01 00:00:00+00' AS early,
           CAST(year(day) * 10000 + month(day) * 100 + day(day) AS INTEGER) AS date_id,
           cust AS customer_id, product_id, store AS store_id, supplier AS supplier_id,
           ord AS order_id, qty AS quantity,
           CAST(round(price, 2) AS DECIMAL(10,2)) AS unit_price,
           CAST(round(CAST(qty AS DECIMAL(10,0)) * price, 2) AS DECIMAL(10,2)) AS total_sales_amount
    FROM feed_lines WHERE reason IS NULL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY early ORDER BY date_id, customer_id, product_id,
                                 order_id, quantity, store_id, supplier_id, unit_price) AS rn,
           count(*) FILTER (WHERE early) OVER () AS n1
    FROM facts)
SELECT CAST(CASE WHEN early THEN rn ELSE n1 + rn END AS BIGINT) AS sales_id,
       date_id, customer_id, product_id, store_id, supplier_id, order_id, quantity,
       unit_price, total_sales_amount
FROM numbered
