-- Store dimension: every product row with a parseable store id; the last name wins.
SELECT store_id, store_name
FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY row_no DESC) AS rn
    FROM (SELECT row_no, store_name,
                 CASE WHEN regexp_full_match(store_id, ' *[+-]?[0-9]+ *')
                      THEN TRY_CAST(trim(store_id, ' ') AS INTEGER) END AS store_id
          FROM product_master)
    WHERE store_id IS NOT NULL)
WHERE rn = 1
