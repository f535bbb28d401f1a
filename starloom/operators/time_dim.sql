-- Calendar: one row per day from 2015-01-01 to 2026-12-31.
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id,
       d AS full_date,
       CAST(day(d) AS INTEGER) AS day,
       isodow(d) <= 5 AS is_weekday,
       CAST(month(d) AS INTEGER) AS month,
       monthname(d) AS month_name,
       'Q' || CAST(quarter(d) AS VARCHAR) AS quarter,
       CAST(year(d) AS INTEGER) AS year,
       CASE WHEN month(d) <= 3 THEN 'Winter' WHEN month(d) <= 6 THEN 'Spring'
            WHEN month(d) <= 9 THEN 'Summer' ELSE 'Fall' END AS season,
       CASE WHEN month(d) <= 6 THEN 'H1' ELSE 'H2' END AS half_year
FROM (SELECT CAST(range AS DATE) AS d
      FROM range(DATE '2015-01-01', DATE '2027-01-01', INTERVAL 1 DAY))
