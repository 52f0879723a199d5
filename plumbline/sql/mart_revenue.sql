-- Daily revenue mart; sums exact on cents, averages rounded halves up on exact cents.
WITH so AS (
  SELECT o_orderkey AS order_key, o_custkey AS customer_key, CAST(o_orderdate AS DATE) AS order_date,
         CASE o_orderstatus WHEN 'F' THEN 'FULFILLED' WHEN 'O' THEN 'OPEN' WHEN 'P' THEN 'PARTIAL' ELSE 'UNKNOWN' END
           AS order_status_label
  FROM raw_orders WHERE o_orderkey IS NOT NULL),
sl AS (
  SELECT l_orderkey AS order_key, l_quantity AS quantity, CAST(l_extendedprice AS DECIMAL(18,2)) AS ext,
         ROUND(CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(18,2))), 2) AS net,
         ROUND(CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(18,2)))
               * (1 + CAST(l_tax AS DECIMAL(18,2))), 2) AS gross
  FROM raw_lineitems WHERE l_orderkey IS NOT NULL),
sc AS (
  SELECT c_custkey AS customer_key, c_mktsegment AS market_segment
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY c_custkey ORDER BY _ingested_at DESC NULLS LAST) AS rn
        FROM raw_customers WHERE c_custkey IS NOT NULL) WHERE rn = 1),
g AS (
  SELECT so.order_date, so.order_status_label, sc.market_segment,
         COUNT(DISTINCT so.order_key) AS order_count, COUNT(*) AS lineitem_count, SUM(sl.quantity) AS total_quantity,
         SUM(sl.ext) AS gross, SUM(sl.net) AS net, SUM(sl.gross) AS tax, COUNT(sl.net) AS n_net,
         CAST(SUM(sl.net) * 100 AS HUGEINT) AS net_cents
  FROM so JOIN sl ON so.order_key = sl.order_key LEFT JOIN sc ON so.customer_key = sc.customer_key
  GROUP BY 1, 2, 3)
SELECT order_date, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       market_segment, order_status_label, order_count, lineitem_count, total_quantity,
       CAST(gross AS DOUBLE) AS gross_revenue, CAST(net AS DOUBLE) AS net_revenue,
       CAST(tax AS DOUBLE) AS total_revenue_with_tax,
       CASE WHEN n_net > 0 THEN sign(net_cents) * ((2 * abs(net_cents) + n_net) // (2 * n_net)) / 100.0 END
         AS avg_lineitem_value,
       CASE WHEN order_count > 0 THEN sign(net_cents) * ((2 * abs(net_cents) + order_count) // (2 * order_count)) / 100.0 END
         AS revenue_per_order
FROM g
