-- Line prices above ten times the exact 99th percentile.
WITH q AS (SELECT quantile_cont(l_extendedprice, 0.99) AS p99 FROM raw_lineitems)
SELECT q.p99, COUNT(l.l_extendedprice) AS affected_rows, MIN(l.l_extendedprice) AS min_inflated,
       MAX(l.l_extendedprice) AS max_inflated, AVG(l.l_extendedprice) AS avg_inflated
FROM q LEFT JOIN raw_lineitems l ON l.l_extendedprice > 10 * q.p99
GROUP BY q.p99
