WITH known AS (
  SELECT upper(trim(table_name)) AS table_name, check_type, column_name, upper(trim(severity)) AS severity, affected_rows, raised_at
  FROM (SELECT DISTINCT ON (finding_id) * FROM findings)
  WHERE upper(trim(severity)) IN ('CRITICAL', 'WARNING', 'OK')),
numbered AS (
  SELECT *, coalesce(sum((severity = 'OK')::int) OVER (PARTITION BY table_name, check_type, column_name
    ORDER BY raised_at, severity = 'OK' ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS incident
  FROM known)
SELECT table_name, check_type, column_name, min(raised_at) FILTER (severity <> 'OK') AS opened_at,
  min(raised_at) FILTER (severity = 'OK') AS closed_at, count(*) FILTER (severity <> 'OK') AS findings,
  CASE WHEN bool_or(severity = 'CRITICAL') THEN 'CRITICAL' ELSE 'WARNING' END AS severity,
  max(affected_rows) FILTER (severity <> 'OK') AS max_affected_rows
FROM numbered GROUP BY table_name, check_type, column_name, incident
HAVING count(*) FILTER (severity <> 'OK') > 0
