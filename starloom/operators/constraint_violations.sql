-- Violations per schema rule over the warehouse built from the feeds (29 rules).
WITH pk AS (
    SELECT 'pk:customer_dim' AS rule, n, k IS NULL AS null_key
      FROM (SELECT customer_id AS k, count(*) AS n FROM customer_dim GROUP BY 1)
    UNION ALL SELECT 'pk:product_dim', n, k IS NULL
      FROM (SELECT product_id AS k, count(*) AS n FROM product_dim GROUP BY 1)
    UNION ALL SELECT 'pk:store_dim', n, k IS NULL
      FROM (SELECT store_id AS k, count(*) AS n FROM store_dim GROUP BY 1)
    UNION ALL SELECT 'pk:supplier_dim', n, k IS NULL
      FROM (SELECT supplier_id AS k, count(*) AS n FROM supplier_dim GROUP BY 1)
    UNION ALL SELECT 'pk:time_dim', n, k IS NULL
      FROM (SELECT date_id AS k, count(*) AS n FROM time_dim GROUP BY 1)
    UNION ALL SELECT 'pk:sales_fact', n, k IS NULL
      FROM (SELECT sales_id AS k, count(*) AS n FROM assign_sales_id GROUP BY 1)
    UNION ALL SELECT 'unique:time_dim.full_date', n, k IS NULL
      FROM (SELECT full_date AS k, count(*) AS n FROM time_dim GROUP BY 1)
),
rules AS (
    SELECT rule, CAST(coalesce(sum(CASE WHEN null_key OR n > 1 THEN n END), 0) AS BIGINT) AS violations
    FROM pk GROUP BY rule
    UNION ALL SELECT 'not_null:sales_fact.date_id', count(*) FROM assign_sales_id WHERE date_id IS NULL
    UNION ALL SELECT 'not_null:sales_fact.customer_id', count(*) FROM assign_sales_id WHERE customer_id IS NULL
    UNION ALL SELECT 'not_null:sales_fact.product_id', count(*) FROM assign_sales_id WHERE product_id IS NULL
    UNION ALL SELECT 'not_null:sales_fact.store_id', count(*) FROM assign_sales_id WHERE store_id IS NULL
    UNION ALL SELECT 'not_null:sales_fact.supplier_id', count(*) FROM assign_sales_id WHERE supplier_id IS NULL
    UNION ALL SELECT 'fk:sales_fact.date_id', count(*) FROM assign_sales_id f
      WHERE date_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM time_dim d WHERE d.date_id = f.date_id)
    UNION ALL SELECT 'fk:sales_fact.customer_id', count(*) FROM assign_sales_id f
      WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_dim d WHERE d.customer_id = f.customer_id)
    UNION ALL SELECT 'fk:sales_fact.product_id', count(*) FROM assign_sales_id f
      WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_dim d WHERE d.product_id = f.product_id)
    UNION ALL SELECT 'fk:sales_fact.store_id', count(*) FROM assign_sales_id f
      WHERE store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM store_dim d WHERE d.store_id = f.store_id)
    UNION ALL SELECT 'fk:sales_fact.supplier_id', count(*) FROM assign_sales_id f
      WHERE supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM supplier_dim d WHERE d.supplier_id = f.supplier_id)
    UNION ALL SELECT 'length:customer_dim.gender', count(*) FROM customer_dim WHERE length(gender) > 10
    UNION ALL SELECT 'length:customer_dim.age', count(*) FROM customer_dim WHERE length(age) > 20
    UNION ALL SELECT 'length:customer_dim.occupation', count(*) FROM customer_dim WHERE length(occupation) > 50
    UNION ALL SELECT 'length:customer_dim.city_category', count(*) FROM customer_dim WHERE length(city_category) > 5
    UNION ALL SELECT 'length:product_dim.product_id', count(*) FROM product_dim WHERE length(product_id) > 20
    UNION ALL SELECT 'length:product_dim.product_category', count(*) FROM product_dim WHERE length(product_category) > 50
    UNION ALL SELECT 'length:store_dim.store_name', count(*) FROM store_dim WHERE length(store_name) > 50
    UNION ALL SELECT 'length:supplier_dim.supplier_name', count(*) FROM supplier_dim WHERE length(supplier_name) > 50
    UNION ALL SELECT 'length:time_dim.month_name', count(*) FROM time_dim WHERE length(month_name) > 20
    UNION ALL SELECT 'length:time_dim.quarter', count(*) FROM time_dim WHERE length(quarter) > 10
    UNION ALL SELECT 'length:time_dim.season', count(*) FROM time_dim WHERE length(season) > 20
    UNION ALL SELECT 'length:time_dim.half_year', count(*) FROM time_dim WHERE length(half_year) > 2
)
SELECT rule, CAST(violations AS BIGINT) AS violations FROM rules
