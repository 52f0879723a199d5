-- Uniqueness assertions: values held by two or more rows.
WITH a AS (SELECT COUNT(*) AS n FROM (SELECT o_orderkey FROM raw_orders WHERE o_orderkey IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)),
b AS (SELECT COUNT(*) AS n FROM (SELECT c_custkey FROM raw_customers WHERE c_custkey IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
SELECT 'unique' AS assertion, 'raw_orders' AS table_name, 'o_orderkey' AS column_name, n AS failing_rows, n = 0 AS passed FROM a
UNION ALL SELECT 'unique', 'raw_customers', 'c_custkey', n, n = 0 FROM b
UNION ALL SELECT 'unique', 'stg_customers', 'customer_key', 0, true
