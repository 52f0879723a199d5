-- Exact distinct non-null values of every column of every data table.
WITH c AS (
  SELECT 'raw_orders' AS table_name, u.column_name, (SELECT COUNT(*) FROM raw_orders) AS total_rows, u.distinct_count
  FROM (UNPIVOT (SELECT COUNT(DISTINCT COLUMNS(*)) FROM raw_orders) ON COLUMNS(*) INTO NAME column_name VALUE distinct_count) u
  UNION ALL
  SELECT 'raw_lineitems' AS table_name, u.column_name, (SELECT COUNT(*) FROM raw_lineitems) AS total_rows, u.distinct_count
  FROM (UNPIVOT (SELECT COUNT(DISTINCT COLUMNS(*)) FROM raw_lineitems) ON COLUMNS(*) INTO NAME column_name VALUE distinct_count) u
  UNION ALL
  SELECT 'raw_customers' AS table_name, u.column_name, (SELECT COUNT(*) FROM raw_customers) AS total_rows, u.distinct_count
  FROM (UNPIVOT (SELECT COUNT(DISTINCT COLUMNS(*)) FROM raw_customers) ON COLUMNS(*) INTO NAME column_name VALUE distinct_count) u
  UNION ALL
  SELECT 'raw_suppliers' AS table_name, u.column_name, (SELECT COUNT(*) FROM raw_suppliers) AS total_rows, u.distinct_count
  FROM (UNPIVOT (SELECT COUNT(DISTINCT COLUMNS(*)) FROM raw_suppliers) ON COLUMNS(*) INTO NAME column_name VALUE distinct_count) u
  UNION ALL
  SELECT 'lineage_edges' AS table_name, u.column_name, (SELECT COUNT(*) FROM lineage_edges) AS total_rows, u.distinct_count
  FROM (UNPIVOT (SELECT COUNT(DISTINCT COLUMNS(*)) FROM lineage_edges) ON COLUMNS(*) INTO NAME column_name VALUE distinct_count) u
  UNION ALL
  SELECT 'load_log' AS table_name, u.column_name, (SELECT COUNT(*) FROM load_log) AS total_rows, u.distinct_count
  FROM (UNPIVOT (SELECT COUNT(DISTINCT COLUMNS(*)) FROM load_log) ON COLUMNS(*) INTO NAME column_name VALUE distinct_count) u
  UNION ALL
  SELECT 'agent_calls' AS table_name, u.column_name, (SELECT COUNT(*) FROM agent_calls) AS total_rows, u.distinct_count
  FROM (UNPIVOT (SELECT COUNT(DISTINCT COLUMNS(*)) FROM agent_calls) ON COLUMNS(*) INTO NAME column_name VALUE distinct_count) u
  UNION ALL
  SELECT 'findings' AS table_name, u.column_name, (SELECT COUNT(*) FROM findings) AS total_rows, u.distinct_count
  FROM (UNPIVOT (SELECT COUNT(DISTINCT COLUMNS(*)) FROM findings) ON COLUMNS(*) INTO NAME column_name VALUE distinct_count) u)
SELECT table_name, column_name, total_rows, distinct_count,
       CASE WHEN total_rows > 0 THEN distinct_count::DOUBLE / total_rows END AS distinct_ratio
FROM c
