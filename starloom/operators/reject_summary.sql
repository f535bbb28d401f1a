-- Rejected feed lines per UTC landing month and reason.
SELECT strftime(landed_at, '%Y-%m') AS landing_month, reason,
       CAST(count(*) AS BIGINT) AS lines
FROM reject_rows
GROUP BY landing_month, reason
ORDER BY landing_month, reason
