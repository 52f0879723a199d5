-- Damaged rows of each fault, repaired one after the other, and the load days with more than 5 % of them.
WITH orders AS (SELECT *, count(*) AS copies FROM raw_orders GROUP BY ALL),
lines AS (
  SELECT *, l_orderkey IS NOT NULL AND row_number() OVER (
    PARTITION BY l_orderkey, l_linenumber ORDER BY _ingested_at DESC NULLS LAST, l_extendedprice DESC NULLS LAST,
      l_partkey DESC NULLS LAST, l_suppkey DESC NULLS LAST, l_quantity DESC NULLS LAST, l_discount DESC NULLS LAST,
      l_tax DESC NULLS LAST) = 1 AS stays
  FROM raw_lineitems),
priced AS (
  SELECT *, CASE WHEN l_extendedprice > 1000000 THEN l_extendedprice / 100 ELSE l_extendedprice END AS price FROM lines WHERE stays),
totals AS (
  SELECT l_orderkey, sum(price::DECIMAL(18,2) * (1 - l_discount::DECIMAL(18,2)) * (1 + l_tax::DECIMAL(18,2))) AS total FROM priced GROUP BY 1),
days AS (
  SELECT 'REPEATED_ORDERS' AS fault, _ingested_at::date AS day, sum(copies) AS received, sum(copies - 1) AS damaged, 0 AS remaining
  FROM orders GROUP BY 2
  UNION ALL SELECT 'REPEATED_LINES', _ingested_at::date, count(*), count(*) FILTER (NOT stays), 0 FROM lines GROUP BY 2
  UNION ALL SELECT 'CURRENCY_BUG', _ingested_at::date, count(*), count(*) FILTER (l_extendedprice > 1000000),
    count(*) FILTER (price > 1000000) FROM priced GROUP BY 2
  UNION ALL SELECT 'NULL_INJECTION', _ingested_at::date, count(*), count(*) FILTER (o_totalprice IS NULL),
    count(*) FILTER (o_totalprice IS NULL AND total IS NULL) FROM orders LEFT JOIN totals ON l_orderkey = o_orderkey GROUP BY 2)
SELECT fault, sum(damaged)::bigint AS damaged_rows, sum(remaining)::bigint AS remaining_rows,
  coalesce(list(day ORDER BY day) FILTER (damaged * 20 > received), []) AS bad_load_days
FROM days GROUP BY fault
