-- Per diagnosis run: calls, tokens, cost, elapsed seconds, errors, findings.
WITH c AS (SELECT DISTINCT * FROM agent_calls),
r AS (
  SELECT run_id, COUNT(*) FILTER (WHERE kind = 'llm') AS llm_calls, COUNT(*) FILTER (WHERE kind = 'tool') AS tool_calls,
         COALESCE(SUM(input_tokens) FILTER (WHERE kind = 'llm'), 0) AS input_tokens,
         COALESCE(SUM(output_tokens) FILTER (WHERE kind = 'llm'), 0) AS output_tokens,
         MIN(started_at) AS started_at, greatest(MAX(ended_at), MAX(started_at)) AS fin,
         COUNT(*) FILTER (WHERE status <> 'ok') AS errors
  FROM c GROUP BY run_id),
f AS (SELECT run_id, COUNT(DISTINCT finding_id) AS n FROM findings GROUP BY 1)
SELECT r.run_id, llm_calls, tool_calls, input_tokens, output_tokens,
       CAST(ROUND(CAST(input_tokens AS DECIMAL(20,0)) * 3 / 1000000 + CAST(output_tokens AS DECIMAL(20,0)) * 15 / 1000000, 6) AS DOUBLE) AS cost_usd,
       started_at, date_diff('microsecond', started_at, fin) / 1e6 AS elapsed_s, errors, COALESCE(f.n, 0) AS findings
FROM r LEFT JOIN f ON f.run_id = r.run_id
