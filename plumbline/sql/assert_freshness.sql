-- Source freshness against each table's warn and error hours.
WITH t AS (
  SELECT 'raw_orders' AS table_name, MAX(_ingested_at) AS m FROM raw_orders
  UNION ALL SELECT 'raw_lineitems', MAX(_ingested_at) FROM raw_lineitems
  UNION ALL SELECT 'raw_customers', MAX(_ingested_at) FROM raw_customers
  UNION ALL SELECT 'raw_suppliers', MAX(_ingested_at) FROM raw_suppliers
  UNION ALL SELECT 'lineage_edges', MAX(declared_at) FROM lineage_edges
  UNION ALL SELECT 'load_log', MAX(started_at) FROM load_log
  UNION ALL SELECT 'agent_calls', MAX(_received_at) FROM agent_calls
  UNION ALL SELECT 'findings', MAX(raised_at) FROM findings),
a AS (
  SELECT t.table_name, t.m AS max_loaded_at,
         date_diff('microsecond', t.m, TIMESTAMP '2027-01-01 00:00:00') / 3600000000.0 AS age_hours,
         e.warn_after_hours AS w, e.error_after_hours AS er
  FROM t JOIN expectations e ON e.table_name = t.table_name
  WHERE e.loaded_at_column IS NOT NULL AND e.warn_after_hours IS NOT NULL AND e.error_after_hours IS NOT NULL)
SELECT table_name, max_loaded_at, age_hours,
       CASE WHEN max_loaded_at IS NULL OR age_hours > er THEN 'error' WHEN age_hours > w THEN 'warn' ELSE 'pass' END AS status,
       CASE WHEN max_loaded_at IS NULL OR age_hours > er OR age_hours > w THEN false ELSE true END AS passed
FROM a
