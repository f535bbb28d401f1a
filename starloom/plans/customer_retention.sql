-- Customers of each first purchase month who buy again in later months.
SELECT cohort AS cohort_month, CAST(since AS INTEGER) AS months_since, count(*) AS active_customers,
       any_value(size) AS cohort_customers,
       CAST(round(CAST(count(*) * 100 AS DECIMAL(18,0)) * 1.0000000000 / any_value(size), 2) AS DOUBLE) AS retention_percent
FROM (
    SELECT customer_id, cohort, date_diff('month', cohort, month) AS since,
           count(DISTINCT customer_id) OVER (PARTITION BY cohort) AS size
    FROM (
        SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort
        FROM (SELECT DISTINCT customer_id, make_date(date_id // 10000, date_id // 100 % 100, 1) AS month
              FROM sales_fact WHERE quantity > 0)))
GROUP BY cohort, since
