-- Line-grain order fact with customer context (latest customer version per key).
WITH so AS (
  SELECT o_orderkey AS order_key, o_custkey AS customer_key, CAST(o_orderdate AS DATE) AS order_date,
         CAST(year(CAST(o_orderdate AS DATE)) AS INTEGER) AS order_year,
         CAST(month(CAST(o_orderdate AS DATE)) AS INTEGER) AS order_month, o_orderstatus AS order_status,
         CASE o_orderstatus WHEN 'F' THEN 'FULFILLED' WHEN 'O' THEN 'OPEN' WHEN 'P' THEN 'PARTIAL' ELSE 'UNKNOWN' END
           AS order_status_label,
         o_orderpriority AS order_priority, o_clerk AS clerk_id
  FROM raw_orders WHERE o_orderkey IS NOT NULL),
sl AS (
  SELECT l_orderkey AS order_key, l_linenumber AS line_number, l_partkey AS part_key, l_suppkey AS supplier_key,
         l_quantity AS quantity, l_extendedprice AS extended_price, l_discount AS discount_pct, l_tax AS tax_pct,
         CAST(ROUND(CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(18,2))), 2) AS DOUBLE) AS net_price,
         CAST(ROUND(CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(18,2)))
                    * (1 + CAST(l_tax AS DECIMAL(18,2))), 2) AS DOUBLE) AS gross_price,
         CAST(l_shipdate AS DATE) AS ship_date, l_shipmode AS ship_mode
  FROM raw_lineitems WHERE l_orderkey IS NOT NULL),
sc AS (
  SELECT c_custkey AS customer_key, c_name AS customer_name, c_mktsegment AS market_segment,
         c_acctbal AS account_balance
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY c_custkey ORDER BY _ingested_at DESC NULLS LAST) AS rn
        FROM raw_customers WHERE c_custkey IS NOT NULL) WHERE rn = 1)
SELECT so.order_key, so.customer_key, sl.line_number, sl.part_key, sl.supplier_key, so.order_date, so.order_year,
       so.order_month, so.order_status, so.order_status_label, so.order_priority, so.clerk_id, sl.quantity,
       sl.extended_price, sl.discount_pct, sl.tax_pct, sl.net_price, sl.gross_price, sl.ship_date, sl.ship_mode,
       sc.customer_name, sc.market_segment, sc.account_balance
FROM so JOIN sl ON so.order_key = sl.order_key LEFT JOIN sc ON so.customer_key = sc.customer_key
