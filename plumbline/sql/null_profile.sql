-- Null order prices: count, share, first and last order date and load time.
SELECT COUNT(*) AS total_rows, COUNT(*) - COUNT(o_totalprice) AS null_rows,
       ROUND(100.0 * (COUNT(*) - COUNT(o_totalprice)) / COUNT(*), 2) AS null_pct,
       MIN(o_orderdate) FILTER (WHERE o_totalprice IS NULL) AS first_null_date,
       MAX(o_orderdate) FILTER (WHERE o_totalprice IS NULL) AS last_null_date,
       MIN(_ingested_at) FILTER (WHERE o_totalprice IS NULL) AS first_null_load,
       MAX(_ingested_at) FILTER (WHERE o_totalprice IS NULL) AS last_null_load
FROM raw_orders
