-- A strict load commits nothing when any line would be rejected for bad data.
SELECT * FROM assign_sales_id
WHERE NOT EXISTS (SELECT 1 FROM feed_lines
                  WHERE reason IN ('bad_number', 'unknown_date', 'out_of_range'))
