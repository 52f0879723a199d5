-- Order fact rebuilt from raw tables at line grain.
SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_orderdate AS order_date, o_orderstatus AS order_status,
       l_linenumber AS line_number, l_extendedprice AS extended_price, l_quantity AS quantity,
       l_discount AS discount_pct,
       CAST(ROUND(CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(18,2))), 2) AS DOUBLE)
         AS net_price
FROM raw_orders JOIN raw_lineitems ON o_orderkey = l_orderkey
