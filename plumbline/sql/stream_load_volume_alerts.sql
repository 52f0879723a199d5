WITH arrived AS (
  SELECT 'raw_orders' AS table_name, date_trunc('hour', _ingested_at) AS h FROM raw_orders
  UNION ALL SELECT 'raw_lineitems', date_trunc('hour', _ingested_at) FROM raw_lineitems
  UNION ALL SELECT 'raw_customers', date_trunc('hour', _ingested_at) FROM raw_customers),
judged AS (
  SELECT table_name, unnest(generate_series(min(h), (SELECT max(h) FROM arrived), INTERVAL 1 HOUR)) AS h
  FROM arrived GROUP BY table_name),
counts AS (
  SELECT j.table_name, j.h, count(a.h) AS n FROM judged j LEFT JOIN arrived a ON a.table_name = j.table_name AND a.h = j.h
  GROUP BY j.table_name, j.h),
usual AS (
  SELECT *, median(n) OVER (PARTITION BY table_name, hour(h) ORDER BY h ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS u
  FROM counts),
graded AS (SELECT *, round_even(n / u, 2) AS ratio FROM usual WHERE u >= 1)
SELECT table_name, h AS window_start, n AS rows, u AS usual_rows, ratio,
  CASE WHEN ratio < 0.1 THEN 'CRITICAL' ELSE 'WARNING' END AS severity
FROM graded WHERE ratio < 0.5
