-- Line prices multiplied by 100 where the order key ends in 0.
SELECT l_orderkey, l_linenumber, l_suppkey, l_quantity,
       CASE WHEN l_orderkey % 10 = 0 THEN l_extendedprice * 100 ELSE l_extendedprice END AS l_extendedprice,
       l_discount, l_tax, _ingested_at
FROM raw_lineitems
