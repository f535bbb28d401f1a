-- Supplier dimension: every product row with a parseable supplier id; the last name wins.
SELECT supplier_id, supplier_name
FROM (
    SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY row_no DESC) AS rn
    FROM (SELECT row_no, supplier_name,
                 CASE WHEN regexp_full_match(supplier_id, ' *[+-]?[0-9]+ *')
                      THEN TRY_CAST(trim(supplier_id, ' ') AS INTEGER) END AS supplier_id
          FROM product_master)
    WHERE supplier_id IS NOT NULL)
WHERE rn = 1
