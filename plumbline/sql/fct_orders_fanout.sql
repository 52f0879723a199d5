-- Raw orders joined to all their raw lines.
SELECT o_orderkey, o_custkey, o_totalprice, o_orderdate, l_linenumber, l_extendedprice, l_quantity
FROM raw_orders JOIN raw_lineitems ON o_orderkey = l_orderkey
