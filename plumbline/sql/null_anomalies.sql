-- Columns whose rounded null share exceeds five percent, graded.
WITH n AS (
  SELECT 'raw_orders' AS table_name, u.column_name, (SELECT COUNT(*) FROM raw_orders) AS total_rows, u.null_count
  FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) FROM raw_orders) ON COLUMNS(*) INTO NAME column_name VALUE null_count) u
  UNION ALL
  SELECT 'raw_lineitems' AS table_name, u.column_name, (SELECT COUNT(*) FROM raw_lineitems) AS total_rows, u.null_count
  FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) FROM raw_lineitems) ON COLUMNS(*) INTO NAME column_name VALUE null_count) u
  UNION ALL
  SELECT 'raw_customers' AS table_name, u.column_name, (SELECT COUNT(*) FROM raw_customers) AS total_rows, u.null_count
  FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) FROM raw_customers) ON COLUMNS(*) INTO NAME column_name VALUE null_count) u
  UNION ALL
  SELECT 'raw_suppliers' AS table_name, u.column_name, (SELECT COUNT(*) FROM raw_suppliers) AS total_rows, u.null_count
  FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) FROM raw_suppliers) ON COLUMNS(*) INTO NAME column_name VALUE null_count) u
  UNION ALL
  SELECT 'lineage_edges' AS table_name, u.column_name, (SELECT COUNT(*) FROM lineage_edges) AS total_rows, u.null_count
  FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) FROM lineage_edges) ON COLUMNS(*) INTO NAME column_name VALUE null_count) u
  UNION ALL
  SELECT 'load_log' AS table_name, u.column_name, (SELECT COUNT(*) FROM load_log) AS total_rows, u.null_count
  FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) FROM load_log) ON COLUMNS(*) INTO NAME column_name VALUE null_count) u
  UNION ALL
  SELECT 'agent_calls' AS table_name, u.column_name, (SELECT COUNT(*) FROM agent_calls) AS total_rows, u.null_count
  FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) FROM agent_calls) ON COLUMNS(*) INTO NAME column_name VALUE null_count) u
  UNION ALL
  SELECT 'findings' AS table_name, u.column_name, (SELECT COUNT(*) FROM findings) AS total_rows, u.null_count
  FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) FROM findings) ON COLUMNS(*) INTO NAME column_name VALUE null_count) u),
p AS (
  SELECT *, CASE WHEN total_rows > 0 THEN (20000 * null_count + total_rows) // (2 * total_rows) ELSE 0 END AS bp FROM n)
SELECT table_name, column_name, total_rows, null_count, bp / 100.0 AS null_pct,
       CASE WHEN bp > 2000 THEN 'CRITICAL' ELSE 'WARNING' END AS severity,
       CAST(round_even(CAST(total_rows AS DECIMAL(38,4)) * bp / 10000, 0) AS BIGINT) AS affected_rows
FROM p WHERE bp > 500
