-- Tokens and cost of model calls per day and model.
WITH c AS (
  SELECT CAST(started_at AS DATE) AS day, model, COALESCE(input_tokens, 0) AS i, COALESCE(output_tokens, 0) AS o,
         ROUND(CAST(COALESCE(input_tokens, 0) AS DECIMAL(20,0)) * 3 / 1000000
               + CAST(COALESCE(output_tokens, 0) AS DECIMAL(20,0)) * 15 / 1000000, 6) AS cost
  FROM (SELECT DISTINCT * FROM agent_calls) WHERE kind = 'llm')
SELECT day, model, COUNT(*) AS calls, SUM(i) AS input_tokens, SUM(o) AS output_tokens, CAST(SUM(cost) AS DOUBLE) AS cost_usd
FROM c GROUP BY 1, 2
