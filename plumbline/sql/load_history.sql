-- Per load-log table: attempts, outcomes, rows loaded, last success.
WITH l AS (SELECT DISTINCT * FROM load_log)
SELECT layer, table_name, COUNT(*) AS attempts, COUNT(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
       COUNT(*) FILTER (WHERE status = 'FAILED') AS failed, COUNT(*) FILTER (WHERE status = 'PARTIAL') AS partial,
       COALESCE(SUM(rows_loaded) FILTER (WHERE status IN ('SUCCESS', 'PARTIAL')), 0) AS rows_loaded,
       MAX(finished_at) FILTER (WHERE status = 'SUCCESS') AS last_success,
       ROUND(100.0 * COUNT(*) FILTER (WHERE status = 'SUCCESS') / COUNT(*), 2) AS success_pct
FROM l GROUP BY layer, table_name
