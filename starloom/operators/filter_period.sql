-- The sales facts dated in 2020.
SELECT * FROM sales_fact WHERE date_id BETWEEN 20200101 AND 20201231
