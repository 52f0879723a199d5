-- Last load time and hour boundaries crossed to the reference time.
WITH t AS (
  SELECT 'raw_orders' AS table_name, MAX(_ingested_at) AS last_loaded FROM raw_orders
  UNION ALL SELECT 'raw_lineitems', MAX(_ingested_at) FROM raw_lineitems
  UNION ALL SELECT 'raw_customers', MAX(_ingested_at) FROM raw_customers
  UNION ALL SELECT 'raw_suppliers', MAX(_ingested_at) FROM raw_suppliers
  UNION ALL SELECT 'lineage_edges', MAX(declared_at) FROM lineage_edges
  UNION ALL SELECT 'load_log', MAX(started_at) FROM load_log
  UNION ALL SELECT 'agent_calls', MAX(_received_at) FROM agent_calls
  UNION ALL SELECT 'findings', MAX(raised_at) FROM findings)
SELECT t.table_name, e.loaded_at_column, t.last_loaded,
       date_diff('hour', t.last_loaded, TIMESTAMP '2027-01-01 00:00:00') AS hours_stale
FROM t JOIN expectations e ON e.table_name = t.table_name
WHERE e.loaded_at_column IS NOT NULL
