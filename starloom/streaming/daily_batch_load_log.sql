-- Per-day load log of a daily load with late customers (3 retries): lines landed,
-- lines loaded and rejected that day, and lines still waiting after the day's batch.
WITH known AS (
    SELECT customer_id, CAST(timezone('UTC', min(landed_at)) AS DATE) AS known_day
    FROM customer_rows
    WHERE customer_id IS NOT NULL AND stay_in_current_city_years IS NOT NULL
      AND marital_status IS NOT NULL
    GROUP BY customer_id),
span AS (SELECT CAST(timezone('UTC', min(landed_at)) AS DATE) AS first_day,
                CAST(timezone('UTC', max(landed_at)) AS DATE) AS last_day FROM txn_feed),
lines AS (
    SELECT l.reason, CAST(timezone('UTC', l.landed_at) AS DATE) AS d0, k.known_day, s.last_day,
           l.cust IS NOT NULL AND (k.known_day IS NULL
               OR k.known_day > CAST(timezone('UTC', l.landed_at) AS DATE)) AS waited
    FROM feed_lines l CROSS JOIN span s LEFT JOIN known k ON k.customer_id = l.cust),
fates AS (
    SELECT d0, waited,
           CASE WHEN NOT waited THEN d0
                WHEN known_day IS NOT NULL AND known_day - d0 <= 3 AND known_day <= last_day
                     THEN known_day
                WHEN d0 + 3 <= last_day THEN d0 + 3 END AS resolved,
           CASE WHEN NOT waited THEN (CASE WHEN reason IS NULL THEN 'fact' ELSE 'reject' END)
                WHEN known_day IS NOT NULL AND known_day - d0 <= 3 AND known_day <= last_day
                     THEN (CASE WHEN reason IS NULL THEN 'fact' ELSE 'reject' END)
                WHEN d0 + 3 <= last_day THEN 'reject'
                ELSE 'pending' END AS outcome
    FROM lines),
events AS (
    SELECT d0 AS day, 1 AS rd, 0 AS fact, 0 AS rej, CASE WHEN waited THEN 1 ELSE 0 END AS delta
    FROM fates
    UNION ALL
    SELECT resolved, 0, CASE WHEN outcome = 'fact' THEN 1 ELSE 0 END,
           CASE WHEN outcome = 'reject' THEN 1 ELSE 0 END, CASE WHEN waited THEN -1 ELSE 0 END
    FROM fates WHERE resolved IS NOT NULL),
per_day AS (
    SELECT day, sum(rd) AS rd, sum(fact) AS fact, sum(rej) AS rej, sum(delta) AS delta
    FROM events GROUP BY day),
days AS (
    SELECT CAST(range AS DATE) AS batch_day
    FROM span, range(span.first_day, span.last_day + 1, INTERVAL 1 DAY))
SELECT d.batch_day,
       CAST(coalesce(p.rd, 0) AS BIGINT) AS lines_read,
       CAST(coalesce(p.fact, 0) AS BIGINT) AS facts_loaded,
       CAST(coalesce(p.rej, 0) AS BIGINT) AS lines_rejected,
       CAST(sum(coalesce(p.delta, 0)) OVER (ORDER BY d.batch_day) AS BIGINT) AS lines_pending
FROM days d LEFT JOIN per_day p ON p.day = d.batch_day
ORDER BY d.batch_day
