-- Customer dimension: the first valid row (lowest row_no) per parsed customer id.
SELECT customer_id, gender, age, occupation, city_category,
       stay_in_current_city_years, marital_status
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY row_no) AS rn
    FROM customer_rows
    WHERE customer_id IS NOT NULL AND stay_in_current_city_years IS NOT NULL
      AND marital_status IS NOT NULL)
WHERE rn = 1
