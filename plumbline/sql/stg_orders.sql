-- Staged orders: renamed columns, order date, year, month, status label.
SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_orderstatus AS order_status,
       o_totalprice AS total_price_usd, CAST(o_orderdate AS DATE) AS order_date,
       o_orderpriority AS order_priority, o_clerk AS clerk_id, o_shippriority AS ship_priority,
       o_comment AS order_comment,
       CAST(year(CAST(o_orderdate AS DATE)) AS INTEGER) AS order_year,
       CAST(month(CAST(o_orderdate AS DATE)) AS INTEGER) AS order_month,
       CASE o_orderstatus WHEN 'F' THEN 'FULFILLED' WHEN 'O' THEN 'OPEN' WHEN 'P' THEN 'PARTIAL' ELSE 'UNKNOWN' END
         AS order_status_label
FROM raw_orders
WHERE o_orderkey IS NOT NULL
