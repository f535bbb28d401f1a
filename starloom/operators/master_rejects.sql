-- Master rows that fail validation, with the first failing check.
SELECT 'customer_master' AS source, row_no,
       CASE WHEN customer_id IS NULL THEN 'bad_customer_id'
            WHEN stay_in_current_city_years IS NULL THEN 'bad_stay_years'
            ELSE 'bad_marital_status' END AS reason
FROM customer_rows
WHERE customer_id IS NULL OR stay_in_current_city_years IS NULL OR marital_status IS NULL
UNION ALL
SELECT 'product_master' AS source, row_no, reason
FROM (
    SELECT row_no,
           CASE WHEN product_id IS NULL THEN 'bad_product_id'
                WHEN NOT coalesce(regexp_full_match(price, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *'), FALSE)
                     OR TRY_CAST(trim(price, ' ') AS DECIMAL(27,15)) IS NULL THEN 'bad_price'
                WHEN NOT coalesce(regexp_full_match(store_id, ' *[+-]?[0-9]+ *'), FALSE)
                     OR TRY_CAST(trim(store_id, ' ') AS INTEGER) IS NULL THEN 'bad_store_id'
                WHEN NOT coalesce(regexp_full_match(supplier_id, ' *[+-]?[0-9]+ *'), FALSE)
                     OR TRY_CAST(trim(supplier_id, ' ') AS INTEGER) IS NULL THEN 'bad_supplier_id'
           END AS reason
    FROM product_master)
WHERE reason IS NOT NULL
