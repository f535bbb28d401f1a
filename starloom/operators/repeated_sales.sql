-- Sales that two or more feed lines report, once their values are parsed.
SELECT ord AS order_id, cust AS customer_id, product_id,
       CAST(year(day) * 10000 + month(day) * 100 + day(day) AS INTEGER) AS date_id, qty AS quantity,
       count(*) AS times_loaded, timezone('UTC', min(landed_at)) AS first_landed_at,
       timezone('UTC', max(landed_at)) AS last_landed_at,
       CAST(max(round(CAST(qty AS DECIMAL(10,0)) * price, 2)) * (count(*) - 1) AS DECIMAL(20,2)) AS surplus_amount
FROM feed_lines
WHERE reason IS NULL
GROUP BY ALL
HAVING count(*) > 1
