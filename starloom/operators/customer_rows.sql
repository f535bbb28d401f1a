-- Customer master rows with the three parsed fields (null when not integer text).
SELECT row_no, landed_at, customer_id AS customer_id_text,
       CASE WHEN regexp_full_match(customer_id, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(trim(customer_id, ' ') AS BIGINT) END AS customer_id,
       gender, age, occupation, city_category,
       CASE WHEN regexp_full_match(replace(stay_in_current_city_years, '+', ''), ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(trim(replace(stay_in_current_city_years, '+', ''), ' ') AS INTEGER)
       END AS stay_in_current_city_years,
       CASE WHEN regexp_full_match(marital_status, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(trim(marital_status, ' ') AS INTEGER) END AS marital_status
FROM customer_master
