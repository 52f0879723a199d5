-- Order prices nulled where the order key modulo 10 is below 4.
SELECT o_orderkey, o_custkey, o_orderstatus,
       CASE WHEN o_orderkey % 10 < 4 THEN NULL ELSE o_totalprice END AS o_totalprice,
       o_orderdate, o_orderpriority, o_clerk, o_shippriority, o_comment, _ingested_at
FROM raw_orders
