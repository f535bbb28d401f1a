-- Sales of more than a hundred times the lower median size of the product's sales.
SELECT s.*, usual_quantity
FROM sales_fact s
JOIN (SELECT product_id, quantile_disc(abs(CAST(quantity AS BIGINT)), 0.5) AS usual_quantity
      FROM sales_fact WHERE quantity <> 0 GROUP BY product_id) u USING (product_id)
WHERE abs(CAST(quantity AS BIGINT)) > 100 * usual_quantity
