-- Raw orders against the fanned-out fact.
WITH c AS (SELECT (SELECT COUNT(*) FROM raw_orders) AS s,
                  (SELECT COUNT(*) FROM raw_orders JOIN raw_lineitems ON o_orderkey = l_orderkey) AS d),
r AS (SELECT s, d, CASE WHEN s > 0 THEN round_even(d::DOUBLE / s, 2) END AS ratio FROM c)
SELECT 'raw_orders' AS source_table, 'fct_orders_fanout' AS derived_table, s AS source_rows, d AS derived_rows, ratio,
       CASE WHEN s = 0 THEN 'ERROR' WHEN ratio > 1.5 THEN 'FANOUT' WHEN ratio < 0.5 THEN 'DATA_LOSS' END AS anomaly_type,
       CASE WHEN s = 0 THEN 'ERROR' WHEN ratio > 3 THEN 'CRITICAL' WHEN ratio > 1.5 THEN 'WARNING'
            WHEN ratio < 0.1 THEN 'CRITICAL' WHEN ratio < 0.5 THEN 'WARNING' ELSE 'OK' END AS severity,
       s > 0 AND (ratio > 1.5 OR ratio < 0.5) AS has_anomaly
FROM r
