-- Threshold repair: prices above 1,000,000 divided by 100.
SELECT l_orderkey, l_linenumber, l_suppkey, l_quantity,
       CASE WHEN l_extendedprice > 1000000 THEN l_extendedprice / 100 ELSE l_extendedprice END AS l_extendedprice,
       l_discount, l_tax, _ingested_at
FROM raw_lineitems
