WITH lines AS (
  SELECT l_orderkey AS k, l_linenumber AS line, _ingested_at AS loaded,
    round(l_extendedprice::DECIMAL(18, 2) * (1 - l_discount::DECIMAL(18, 2)), 2) AS net,
    round((CASE WHEN l_extendedprice > 1000000 THEN l_extendedprice / 100 ELSE l_extendedprice END)::DECIMAL(18, 2)
      * (1 - l_discount::DECIMAL(18, 2)), 2) AS repaired
  FROM raw_lineitems WHERE l_orderkey IS NOT NULL),
orders AS (SELECT o_orderkey AS k, o_orderdate::DATE AS day, _ingested_at AS loaded FROM raw_orders WHERE o_orderkey IS NOT NULL),
reported AS (SELECT day, coalesce(sum(net), 0) AS revenue FROM orders JOIN lines USING (k) GROUP BY day),
last_order AS (SELECT k, day FROM orders QUALIFY row_number() OVER (PARTITION BY k ORDER BY loaded DESC, day DESC NULLS LAST) = 1),
last_line AS (SELECT k, repaired FROM lines QUALIFY row_number() OVER (PARTITION BY k, line ORDER BY loaded DESC, repaired DESC NULLS LAST) = 1),
restated AS (SELECT day, coalesce(sum(repaired), 0) AS revenue FROM last_order JOIN last_line USING (k) GROUP BY day)
SELECT r.day AS order_date, r.revenue::DOUBLE AS reported_revenue, coalesce(s.revenue, 0)::DOUBLE AS restated_revenue,
  (r.revenue - coalesce(s.revenue, 0))::DOUBLE AS overstated
FROM reported r LEFT JOIN restated s ON r.day IS NOT DISTINCT FROM s.day
