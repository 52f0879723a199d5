-- Order fact rows against staged line items.
WITH m AS (SELECT COUNT(*) AS n FROM raw_orders JOIN raw_lineitems ON o_orderkey = l_orderkey),
c AS (SELECT COUNT(*) AS n FROM raw_lineitems WHERE l_orderkey IS NOT NULL)
SELECT 'equal_rowcount' AS assertion, 'fct_orders' AS table_name, CAST(NULL AS VARCHAR) AS column_name,
       m.n AS model_rows, c.n AS compare_rows, abs(m.n - c.n) AS failing_rows, m.n = c.n AS passed
FROM m, c
