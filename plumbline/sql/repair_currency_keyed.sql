-- Keyed reversal of the currency fault.
SELECT l_orderkey, l_linenumber,
       CASE WHEN l_orderkey % 10 = 0 AND l_extendedprice > 1000000 THEN l_extendedprice / 100 ELSE l_extendedprice END
         AS l_extendedprice,
       _ingested_at, COALESCE(l_orderkey % 10 = 0 AND l_extendedprice > 1000000, false) AS repaired
FROM raw_lineitems
