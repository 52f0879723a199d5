-- Cost of each model call at 3 and 15 dollars per million tokens.
SELECT call_id, run_id, input_tokens, output_tokens,
       CAST(ROUND(CAST(COALESCE(input_tokens, 0) AS DECIMAL(20,0)) * 3 / 1000000
                  + CAST(COALESCE(output_tokens, 0) AS DECIMAL(20,0)) * 15 / 1000000, 6) AS DOUBLE) AS cost_usd
FROM (SELECT DISTINCT * FROM agent_calls) WHERE kind = 'llm'
