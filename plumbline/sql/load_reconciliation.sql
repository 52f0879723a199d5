-- Rows of source files against distinct rows that arrived, per raw table and load day.
WITH loads AS (SELECT DISTINCT load_id, status FROM load_log),
files AS (
  SELECT f.*, l.status FROM (SELECT DISTINCT ON (file_id) * FROM load_files) f LEFT JOIN loads l USING (load_id)
  WHERE raw_table IN ('raw_orders', 'raw_lineitems', 'raw_customers', 'raw_suppliers')),
sent AS (
  SELECT raw_table AS table_name, load_day::date AS load_date, sum(row_count)::bigint AS expected,
    list_sort(list(DISTINCT file_path) FILTER (coalesce(status NOT IN ('SUCCESS', 'RUNNING'), true))) AS files,
    bool_or(coalesce(status = 'RUNNING', false)) AS running
  FROM files GROUP BY 1, 2),
arrived AS (
  SELECT 'raw_orders' AS table_name, _ingested_at::date AS load_date, count(*) AS n FROM (SELECT DISTINCT * FROM raw_orders) GROUP BY 2
  UNION ALL SELECT 'raw_lineitems', _ingested_at::date, count(*) FROM (SELECT DISTINCT * FROM raw_lineitems) GROUP BY 2
  UNION ALL SELECT 'raw_customers', _ingested_at::date, count(*) FROM (SELECT DISTINCT * FROM raw_customers) GROUP BY 2
  UNION ALL SELECT 'raw_suppliers', _ingested_at::date, count(*) FROM (SELECT DISTINCT * FROM raw_suppliers) GROUP BY 2),
days AS (
  SELECT table_name, load_date, coalesce(expected, 0) AS expected_rows, coalesce(n, 0) AS arrived_rows,
    greatest(coalesce(expected, 0) - coalesce(n, 0), 0) AS missing_rows, coalesce(files, []) AS files, running
  FROM sent FULL JOIN arrived USING (table_name, load_date))
SELECT table_name, load_date, expected_rows, arrived_rows, missing_rows,
  CASE WHEN missing_rows > 0 THEN files ELSE [] END AS reload_files,
  CASE WHEN missing_rows = 0 THEN 'COMPLETE' WHEN len(files) > 0 THEN 'RELOAD' WHEN running THEN 'RUNNING' ELSE 'LOST' END AS status
FROM days
