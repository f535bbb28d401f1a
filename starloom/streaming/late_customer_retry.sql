-- Lines that waited for their customer in a daily load with 3 retries: matched at the
-- first retry that knows the customer, expired after 3 failed retries, or still
-- pending when the feed's last day ends first.
WITH known AS (
    SELECT customer_id, CAST(timezone('UTC', min(landed_at)) AS DATE) AS known_day
    FROM customer_rows
    WHERE customer_id IS NOT NULL AND stay_in_current_city_years IS NOT NULL
      AND marital_status IS NOT NULL
    GROUP BY customer_id),
span AS (SELECT CAST(timezone('UTC', max(landed_at)) AS DATE) AS last_day FROM txn_feed),
waiting AS (
    SELECT l.*, CAST(timezone('UTC', l.landed_at) AS DATE) AS d0, k.known_day, s.last_day
    FROM feed_lines l CROSS JOIN span s LEFT JOIN known k ON k.customer_id = l.cust
    WHERE l.cust IS NOT NULL
      AND (k.known_day IS NULL OR k.known_day > CAST(timezone('UTC', l.landed_at) AS DATE)))
SELECT timezone('UTC', landed_at) AS landed_at, order_id, customer_id, product_id, quantity, sale_date,
       CASE WHEN known_day IS NOT NULL AND known_day - d0 <= 3 AND known_day <= last_day
                 THEN 'matched'
            WHEN d0 + 3 <= last_day THEN 'expired'
            ELSE 'pending' END AS outcome,
       CAST(CASE WHEN known_day IS NOT NULL AND known_day - d0 <= 3 AND known_day <= last_day
                      THEN known_day - d0
                 WHEN d0 + 3 <= last_day THEN 3
                 ELSE last_day - d0 END AS INTEGER) AS retries
FROM waiting
