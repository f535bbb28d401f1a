-- Product lookup: price, store and supplier of the last row per exact product id,
-- each parsed from that row alone (null when it does not parse).
SELECT product_id,
       CASE WHEN regexp_full_match(price, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
            THEN TRY_CAST(trim(price, ' ') AS DECIMAL(27,15)) END AS price,
       CASE WHEN regexp_full_match(store_id, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(trim(store_id, ' ') AS INTEGER) END AS store_id,
       CASE WHEN regexp_full_match(supplier_id, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(trim(supplier_id, ' ') AS INTEGER) END AS supplier_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY row_no DESC) AS rn
    FROM product_master WHERE product_id IS NOT NULL)
WHERE rn = 1
