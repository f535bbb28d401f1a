-- The last product master row (highest row_no) of each product id.
SELECT row_no, product_id, product_category, price, store_id, store_name, supplier_id,
       supplier_name, timezone('UTC', landed_at) AS landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY row_no DESC) AS rn
      FROM product_master WHERE product_id IS NOT NULL)
WHERE rn = 1
