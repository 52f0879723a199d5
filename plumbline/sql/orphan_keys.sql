-- Child rows whose non-null key has no parent row.
SELECT 'raw_lineitems.l_orderkey' AS child, 'raw_orders.o_orderkey' AS parent, COUNT(*) AS child_rows,
       COUNT(*) - COUNT(l_orderkey) AS null_keys,
       COUNT(*) FILTER (WHERE l_orderkey IS NOT NULL AND l_orderkey NOT IN (SELECT o_orderkey FROM raw_orders WHERE o_orderkey IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT l_orderkey) FILTER (WHERE l_orderkey NOT IN (SELECT o_orderkey FROM raw_orders WHERE o_orderkey IS NOT NULL)) AS orphan_keys
FROM raw_lineitems
UNION ALL
SELECT 'raw_orders.o_custkey', 'raw_customers.c_custkey', COUNT(*), COUNT(*) - COUNT(o_custkey),
       COUNT(*) FILTER (WHERE o_custkey IS NOT NULL AND o_custkey NOT IN (SELECT c_custkey FROM raw_customers WHERE c_custkey IS NOT NULL)),
       COUNT(DISTINCT o_custkey) FILTER (WHERE o_custkey NOT IN (SELECT c_custkey FROM raw_customers WHERE c_custkey IS NOT NULL))
FROM raw_orders
UNION ALL
SELECT 'raw_lineitems.l_suppkey', 'raw_suppliers.s_suppkey', COUNT(*), COUNT(*) - COUNT(l_suppkey),
       COUNT(*) FILTER (WHERE l_suppkey IS NOT NULL AND l_suppkey NOT IN (SELECT s_suppkey FROM raw_suppliers WHERE s_suppkey IS NOT NULL)),
       COUNT(DISTINCT l_suppkey) FILTER (WHERE l_suppkey NOT IN (SELECT s_suppkey FROM raw_suppliers WHERE s_suppkey IS NOT NULL))
FROM raw_lineitems
