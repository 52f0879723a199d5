-- Per tool: calls, failures and duration statistics.
WITH c AS (SELECT DISTINCT * FROM agent_calls WHERE kind = 'tool')
SELECT tool_name, COUNT(*) AS calls, COUNT(*) FILTER (WHERE status <> 'ok') AS failed,
       ROUND(100.0 * COUNT(*) FILTER (WHERE status <> 'ok') / COUNT(*), 2) AS fail_pct,
       AVG(date_diff('microsecond', started_at, ended_at) / 1e6) FILTER (WHERE ended_at >= started_at) AS avg_s,
       MAX(date_diff('microsecond', started_at, ended_at) / 1e6) FILTER (WHERE ended_at >= started_at) AS max_s,
       quantile_cont(date_diff('microsecond', started_at, ended_at) / 1e6, 0.95) FILTER (WHERE ended_at >= started_at) AS p95_s
FROM c GROUP BY tool_name
