-- Store and supplier dimensions after a first load of rows landed before 2019 and a
-- second load of all rows that only adds ids not yet present.  A name is the one of
-- the highest-row_no row of the load that inserted the id, null included.
WITH rows_ AS (
    SELECT row_no, landed_at < TIMESTAMPTZ '2019-01-01 00:00:00+00' AS early,
           CASE WHEN regexp_full_match(store_id, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(trim(store_id, ' ') AS INTEGER) END AS store_id, store_name,
           CASE WHEN regexp_full_match(supplier_id, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(trim(supplier_id, ' ') AS INTEGER) END AS supplier_id, supplier_name
    FROM product_master),
ranked AS (
    SELECT 'store' AS dimension, store_id AS id, store_name AS name, early,
           row_number() OVER (PARTITION BY store_id, early ORDER BY row_no DESC) AS rn_load,
           row_number() OVER (PARTITION BY store_id ORDER BY row_no DESC) AS rn_all
    FROM rows_ WHERE store_id IS NOT NULL
    UNION ALL
    SELECT 'supplier', supplier_id, supplier_name, early,
           row_number() OVER (PARTITION BY supplier_id, early ORDER BY row_no DESC),
           row_number() OVER (PARTITION BY supplier_id ORDER BY row_no DESC)
    FROM rows_ WHERE supplier_id IS NOT NULL),
first_load AS (SELECT dimension, id, name FROM ranked WHERE early AND rn_load = 1)
SELECT dimension, id, name FROM first_load
UNION ALL
SELECT r.dimension, r.id, r.name FROM ranked r
WHERE r.rn_all = 1
  AND NOT EXISTS (SELECT 1 FROM first_load f WHERE f.dimension = r.dimension AND f.id = r.id)
