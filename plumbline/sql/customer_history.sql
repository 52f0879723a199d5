-- Versions of each customer and the distinct orders that came in under each.
WITH one AS (
  SELECT DISTINCT ON (c_custkey, _ingested_at) * FROM raw_customers WHERE c_custkey IS NOT NULL
  ORDER BY c_custkey, _ingested_at, c_name DESC NULLS LAST, c_address DESC NULLS LAST, c_nationkey DESC NULLS LAST,
    c_phone DESC NULLS LAST, c_acctbal DESC NULLS LAST, c_mktsegment DESC NULLS LAST, c_comment DESC NULLS LAST),
compared AS (
  SELECT *, row(c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment)
      IS DISTINCT FROM lag(row(c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment)) OVER w AS opens
  FROM one WINDOW w AS (PARTITION BY c_custkey ORDER BY _ingested_at)),
versions AS (
  SELECT *, lead(_ingested_at) OVER w AS valid_to, row_number() OVER w = 1 AS is_first
  FROM compared WHERE opens WINDOW w AS (PARTITION BY c_custkey ORDER BY _ingested_at))
SELECT v.c_custkey AS customer_key, v.c_name AS customer_name, v.c_nationkey AS nation_key, v.c_acctbal AS account_balance,
  v.c_mktsegment AS market_segment, v._ingested_at AS valid_from, v.valid_to, count(DISTINCT o.o_orderkey) AS order_count
FROM versions v LEFT JOIN raw_orders o ON o.o_custkey = v.c_custkey
  AND (v.is_first OR o._ingested_at >= v._ingested_at) AND (v.valid_to IS NULL OR o._ingested_at < v.valid_to)
GROUP BY ALL
