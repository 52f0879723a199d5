WITH RECURSIVE known AS (
  SELECT upper(trim(table_name)) AS table_name, check_type, column_name, upper(trim(severity)) AS severity, affected_rows, raised_at
  FROM (SELECT DISTINCT ON (finding_id) * FROM findings)
  WHERE upper(trim(severity)) IN ('CRITICAL', 'WARNING', 'OK')),
numbered AS (
  SELECT *, coalesce(sum((severity = 'OK')::int) OVER (PARTITION BY table_name, check_type, column_name
    ORDER BY raised_at, severity = 'OK' ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS incident
  FROM known),
incidents AS (
SELECT table_name, check_type, column_name, min(raised_at) FILTER (severity <> 'OK') AS opened_at,
  min(raised_at) FILTER (severity = 'OK') AS closed_at, count(*) FILTER (severity <> 'OK') AS findings,
  CASE WHEN bool_or(severity = 'CRITICAL') THEN 'CRITICAL' ELSE 'WARNING' END AS severity,
  max(affected_rows) FILTER (severity <> 'OK') AS max_affected_rows
FROM numbered GROUP BY table_name, check_type, column_name, incident
HAVING count(*) FILTER (severity <> 'OK') > 0),
edges AS (SELECT DISTINCT upper(trim(src)) AS src, upper(trim(dst)) AS dst FROM lineage_edges WHERE declared_by = 'downstream'),
reach(root, node) AS (
  SELECT DISTINCT table_name, table_name FROM incidents WHERE closed_at IS NULL
  UNION SELECT r.root, e.dst FROM reach r JOIN edges e ON e.src = r.node),
reached AS (SELECT root, count(*) - 1 AS n FROM reach GROUP BY root)
SELECT row_number() OVER (ORDER BY i.severity, r.n DESC, max_affected_rows DESC NULLS LAST, table_name, check_type, column_name NULLS FIRST)
  AS position, table_name, check_type, column_name, opened_at, severity, r.n AS reached_tables, max_affected_rows
FROM incidents i JOIN reached r ON r.root = i.table_name WHERE closed_at IS NULL
