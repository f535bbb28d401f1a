-- Stored row count of each dimension after the master job.
SELECT 'customer_dim' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customer_dim
UNION ALL SELECT 'product_dim', count(*) FROM product_dim
UNION ALL SELECT 'store_dim', count(*) FROM store_dim
UNION ALL SELECT 'supplier_dim', count(*) FROM supplier_dim
UNION ALL SELECT 'time_dim', count(*) FROM time_dim
