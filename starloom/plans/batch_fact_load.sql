-- The fact table stored by a whole batch load: every fact numbered 1..N in key order.
SELECT * FROM assign_sales_id
