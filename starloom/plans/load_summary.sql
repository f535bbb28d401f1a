-- One batch load of the whole feed: lines read, loaded, rejected, pending and totals.
SELECT CAST(count(*) AS BIGINT) AS lines_read,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS facts_loaded,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS lines_rejected,
       CAST(0 AS BIGINT) AS lines_pending,
       CAST(coalesce(sum(qty) FILTER (WHERE reason IS NULL), 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(sum(round(CAST(qty AS DECIMAL(10,0)) * price, 2))
                     FILTER (WHERE reason IS NULL), 0) AS DECIMAL(20,2)) AS total_amount
FROM feed_lines
