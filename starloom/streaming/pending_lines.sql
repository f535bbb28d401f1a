-- Lines of the feed's last three days whose customer had not landed by its last day.
WITH known AS (
    SELECT customer_id, CAST(timezone('UTC', min(landed_at)) AS DATE) AS known_day
    FROM customer_rows
    WHERE customer_id IS NOT NULL AND stay_in_current_city_years IS NOT NULL AND marital_status IS NOT NULL
    GROUP BY customer_id),
days AS (
    SELECT l.*, CAST(timezone('UTC', l.landed_at) AS DATE) AS landed_day,
           (SELECT CAST(timezone('UTC', max(landed_at)) AS DATE) FROM txn_feed) AS last_day
    FROM feed_lines l
    WHERE l.cust IS NOT NULL)
SELECT timezone('UTC', landed_at) AS landed_at, order_id, customer_id, product_id, quantity, sale_date, landed_day,
       CAST(last_day - landed_day AS INTEGER) AS retries
FROM days
WHERE last_day - landed_day < 3
  AND NOT EXISTS (SELECT 1 FROM known WHERE known.customer_id = days.cust AND known_day <= last_day)
