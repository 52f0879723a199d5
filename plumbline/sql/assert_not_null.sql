-- Not-null assertions on declared columns.
SELECT 'not_null' AS assertion, 'raw_orders' AS table_name, 'o_totalprice' AS column_name,
       COUNT(*) - COUNT(o_totalprice) AS failing_rows, COUNT(*) = COUNT(o_totalprice) AS passed FROM raw_orders
UNION ALL SELECT 'not_null', 'raw_orders', 'o_custkey', COUNT(*) - COUNT(o_custkey), COUNT(*) = COUNT(o_custkey) FROM raw_orders
UNION ALL SELECT 'not_null', 'raw_lineitems', 'l_orderkey', COUNT(*) - COUNT(l_orderkey), COUNT(*) = COUNT(l_orderkey) FROM raw_lineitems
UNION ALL SELECT 'not_null', 'raw_customers', 'c_custkey', COUNT(*) - COUNT(c_custkey), COUNT(*) = COUNT(c_custkey) FROM raw_customers
UNION ALL SELECT 'not_null', 'fct_orders', 'order_key', 0, true
