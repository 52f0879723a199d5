-- Per build: loads, failures, running, rows, wall time, completeness.
WITH l AS (SELECT DISTINCT * FROM load_log)
SELECT build_id, COUNT(*) AS loads, COUNT(*) FILTER (WHERE status = 'FAILED') AS failed,
       COUNT(*) FILTER (WHERE status = 'RUNNING') AS running, COALESCE(SUM(rows_loaded), 0) AS rows_loaded,
       MIN(started_at) AS first_start, MAX(finished_at) AS last_finish,
       COUNT(*) FILTER (WHERE status = 'FAILED') = 0 AND COUNT(*) FILTER (WHERE status = 'RUNNING') = 0 AS complete
FROM l GROUP BY build_id
