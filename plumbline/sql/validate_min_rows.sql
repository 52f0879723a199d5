-- Expected tables: existence, row count, minimum, pass.
WITH t AS (
  SELECT 'raw_orders' AS t, COUNT(*) AS n FROM raw_orders UNION ALL SELECT 'raw_lineitems', COUNT(*) FROM raw_lineitems
  UNION ALL SELECT 'raw_customers', COUNT(*) FROM raw_customers UNION ALL SELECT 'raw_suppliers', COUNT(*) FROM raw_suppliers
  UNION ALL SELECT 'lineage_edges', COUNT(*) FROM lineage_edges UNION ALL SELECT 'load_log', COUNT(*) FROM load_log
  UNION ALL SELECT 'agent_calls', COUNT(*) FROM agent_calls UNION ALL SELECT 'findings', COUNT(*) FROM findings)
SELECT e.table_name, e.layer, t.t IS NOT NULL AS exists, t.n AS row_count, e.min_rows,
       COALESCE(t.n >= e.min_rows, false) AS passed
FROM expectations e LEFT JOIN t ON lower(e.table_name) = t.t
