-- The store quarterly view after the stream drains: all committed facts, all years merged.
SELECT store_id, store_name, quarter, CAST(sum(total_sales_amount) AS DECIMAL(20,2)) AS total_sales
FROM sales_star_view
GROUP BY store_id, store_name, quarter
