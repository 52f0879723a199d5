-- Per load-log table: last success, hours since, failures since, graded.
WITH last AS (
  SELECT table_name, MAX(finished_at) FILTER (WHERE status = 'SUCCESS') AS last_success FROM load_log GROUP BY 1),
f AS (
  SELECT l.table_name, COUNT(DISTINCT g.load_id) AS n
  FROM last l JOIN load_log g ON g.table_name = l.table_name AND g.status = 'FAILED'
   AND (l.last_success IS NULL OR g.started_at > l.last_success)
  GROUP BY 1)
SELECT l.table_name, l.last_success,
       date_diff('hour', l.last_success, TIMESTAMP '2027-01-01 00:00:00') AS hours_stale,
       COALESCE(f.n, 0) AS failures_since,
       CASE WHEN l.last_success IS NULL OR date_diff('hour', l.last_success, TIMESTAMP '2027-01-01 00:00:00') > 48 THEN 'CRITICAL'
            WHEN date_diff('hour', l.last_success, TIMESTAMP '2027-01-01 00:00:00') > 24 THEN 'WARNING' ELSE 'OK' END AS severity
FROM last l LEFT JOIN f ON f.table_name = l.table_name
