WITH loads AS (SELECT DISTINCT ON (load_id) * FROM load_log),
success AS (SELECT table_name, finished_at FROM loads WHERE status = 'SUCCESS' AND finished_at IS NOT NULL),
days AS (
  SELECT table_name, unnest(generate_series(min(started_at)::date::timestamp,
    (SELECT max(started_at)::date::timestamp FROM loads), INTERVAL 1 DAY))::date AS day
  FROM loads GROUP BY table_name),
moments AS (
  SELECT table_name, started_at::date AS day, started_at AS moment, true AS is_load FROM loads
  UNION ALL SELECT table_name, day, day::timestamp + INTERVAL 1 DAY, false FROM days),
ages AS (
  SELECT m.*, (epoch_us(m.moment) - epoch_us(s.finished_at)) / 3600e6 AS age
  FROM moments m ASOF LEFT JOIN success s ON m.table_name = s.table_name AND m.moment >= s.finished_at),
graded AS (
  SELECT *, CASE WHEN age IS NULL OR age > 24 THEN 'error' WHEN age > 12 THEN 'warn' ELSE 'pass' END AS status FROM ages)
SELECT table_name, day, count(*) FILTER (is_load) AS loads,
  count(*) FILTER (is_load AND status = 'pass') AS passed_loads, count(*) FILTER (is_load AND status = 'warn') AS warn_loads,
  count(*) FILTER (is_load AND status = 'error') AS error_loads, max(age) FILTER (is_load) AS max_age_hours,
  max(status) FILTER (NOT is_load) AS day_end_status
FROM graded GROUP BY table_name, day
