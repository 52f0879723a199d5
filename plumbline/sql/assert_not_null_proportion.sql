-- At least 95 percent of order prices present.
SELECT 'not_null_proportion' AS assertion, 'raw_orders' AS table_name, 'o_totalprice' AS column_name,
       CASE WHEN COUNT(*) > 0 THEN COUNT(o_totalprice)::DOUBLE / COUNT(*) END AS proportion,
       COUNT(*) - COUNT(o_totalprice) AS failing_rows,
       COALESCE(COUNT(o_totalprice)::DOUBLE / NULLIF(COUNT(*), 0) >= 0.95, false) AS passed
FROM raw_orders
