-- Every feed line with the yyyyMMdd key of its sale date inside the calendar, else null.
SELECT timezone('UTC', landed_at) AS landed_at, order_id, customer_id, product_id, quantity, sale_date,
       CASE WHEN day BETWEEN DATE '2015-01-01' AND DATE '2026-12-31'
            THEN CAST(year(day) * 10000 + month(day) * 100 + day(day) AS INTEGER) END AS date_id
FROM feed_lines
