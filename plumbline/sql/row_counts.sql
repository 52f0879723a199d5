-- Rows of every delivered table.
SELECT 'raw_orders' AS table_name, COUNT(*) AS row_count FROM raw_orders
UNION ALL SELECT 'raw_lineitems', COUNT(*) FROM raw_lineitems
UNION ALL SELECT 'raw_customers', COUNT(*) FROM raw_customers
UNION ALL SELECT 'raw_suppliers', COUNT(*) FROM raw_suppliers
UNION ALL SELECT 'lineage_edges', COUNT(*) FROM lineage_edges
UNION ALL SELECT 'load_log', COUNT(*) FROM load_log
UNION ALL SELECT 'agent_calls', COUNT(*) FROM agent_calls
UNION ALL SELECT 'findings', COUNT(*) FROM findings
UNION ALL SELECT 'expectations', COUNT(*) FROM expectations
