-- Distribution, five-sigma outlier count and max-to-median ratio of line and order prices.
WITH v AS (
  SELECT 'raw_lineitems' AS table_name, 'l_extendedprice' AS column_name, l_extendedprice AS x FROM raw_lineitems WHERE l_extendedprice IS NOT NULL
  UNION ALL
  SELECT 'raw_orders', 'o_totalprice', o_totalprice FROM raw_orders WHERE o_totalprice IS NOT NULL),
s AS (
  SELECT table_name, column_name, COUNT(*) AS n, MIN(x) AS mn, MAX(x) AS mx, AVG(x) AS av, STDDEV_SAMP(x) AS sd,
         quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99
  FROM v GROUP BY 1, 2),
o AS (
  SELECT s.table_name, s.column_name, COUNT(*) FILTER (WHERE s.sd IS NOT NULL AND abs(v.x - s.av) > 5 * s.sd) AS outliers
  FROM s JOIN v ON v.table_name = s.table_name AND v.column_name = s.column_name GROUP BY 1, 2),
r AS (
  SELECT s.*, o.outliers, CASE WHEN s.med > 0 THEN round(s.mx / s.med, 1) ELSE 0 END AS ratio
  FROM s JOIN o ON o.table_name = s.table_name AND o.column_name = s.column_name)
SELECT table_name, column_name, n AS total_rows, mn AS min_val, mx AS max_val, round(av, 2) AS avg_val, round(sd, 2) AS stddev_val,
       med AS median_val, p95 AS p95_val, p99 AS p99_val, outliers AS outlier_count, ratio AS max_to_median_ratio,
       outliers > 0 OR ratio > 50 AS has_anomaly,
       CASE WHEN outliers > 0 OR ratio > 50 THEN 'CRITICAL' ELSE 'OK' END AS severity
FROM r
