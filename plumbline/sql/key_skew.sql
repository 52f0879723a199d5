-- Join-key values holding at least one percent of their table's rows.
WITH li AS (SELECT COUNT(*) AS n FROM raw_lineitems), o AS (SELECT COUNT(*) AS n FROM raw_orders),
k AS (
  SELECT 'raw_lineitems' AS table_name, 'l_suppkey' AS column_name, l_suppkey AS key_value, COUNT(*) AS row_count
  FROM raw_lineitems WHERE l_suppkey IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'raw_lineitems', 'l_orderkey', l_orderkey, COUNT(*) FROM raw_lineitems WHERE l_orderkey IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'raw_lineitems', 'l_partkey', l_partkey, COUNT(*) FROM raw_lineitems WHERE l_partkey IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'raw_orders', 'o_custkey', o_custkey, COUNT(*) FROM raw_orders WHERE o_custkey IS NOT NULL GROUP BY 3)
SELECT table_name, column_name, key_value, row_count,
       row_count::DOUBLE / CASE WHEN table_name = 'raw_orders' THEN (SELECT n FROM o) ELSE (SELECT n FROM li) END AS share
FROM k
WHERE row_count >= 0.01 * CASE WHEN table_name = 'raw_orders' THEN (SELECT n FROM o) ELSE (SELECT n FROM li) END
