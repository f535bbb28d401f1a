-- Product dimension: category of the last row (highest row_no) per exact product id.
SELECT product_id, product_category
FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY row_no DESC) AS rn
    FROM product_master WHERE product_id IS NOT NULL)
WHERE rn = 1
