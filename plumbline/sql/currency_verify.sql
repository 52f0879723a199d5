-- Maximum and mean line price after the threshold repair.
WITH r AS (SELECT CASE WHEN l_extendedprice > 1000000 THEN l_extendedprice / 100 ELSE l_extendedprice END AS p FROM raw_lineitems)
SELECT COUNT(*) AS rows, MAX(p) AS max_price, AVG(p) AS avg_price, COUNT(*) FILTER (WHERE p > 1000000) AS above_threshold FROM r
