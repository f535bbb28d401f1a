-- The product master without landed_at, every value as text and nulls as empty strings.
SELECT row_no, coalesce(product_id, '') AS product_id,
       coalesce(product_category, '') AS product_category, coalesce(price, '') AS price,
       coalesce(store_id, '') AS store_id, coalesce(store_name, '') AS store_name,
       coalesce(supplier_id, '') AS supplier_id, coalesce(supplier_name, '') AS supplier_name
FROM product_master
