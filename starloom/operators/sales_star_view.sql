-- One wide row per sales fact with the attributes of its five dimensions.
SELECT f.*, c.gender, c.age, c.occupation, c.city_category, c.stay_in_current_city_years,
       c.marital_status, p.product_category, s.store_name, u.supplier_name,
       t.full_date, t.year, t.month, t.quarter, t.season, t.half_year, t.is_weekday
FROM sales_fact f
JOIN customer_dim c ON f.customer_id = c.customer_id
JOIN product_dim p ON f.product_id = p.product_id
JOIN store_dim s ON f.store_id = s.store_id
JOIN supplier_dim u ON f.supplier_id = u.supplier_id
JOIN time_dim t ON f.date_id = t.date_id
