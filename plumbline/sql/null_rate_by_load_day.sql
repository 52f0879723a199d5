-- Null share of order and line prices per load day.
WITH g AS (
  SELECT 'raw_orders' AS table_name, 'o_totalprice' AS column_name, CAST(_ingested_at AS DATE) AS load_date,
         COUNT(*) AS total_rows, COUNT(*) - COUNT(o_totalprice) AS null_rows FROM raw_orders GROUP BY 3
  UNION ALL
  SELECT 'raw_lineitems', 'l_extendedprice', CAST(_ingested_at AS DATE), COUNT(*), COUNT(*) - COUNT(l_extendedprice)
  FROM raw_lineitems GROUP BY 3)
SELECT table_name, column_name, load_date, total_rows, null_rows,
       ((20000 * null_rows + total_rows) // (2 * total_rows)) / 100.0 AS null_pct,
       CASE WHEN ((20000 * null_rows + total_rows) // (2 * total_rows)) > 2000 THEN 'CRITICAL'
            WHEN ((20000 * null_rows + total_rows) // (2 * total_rows)) > 500 THEN 'WARNING' ELSE 'OK' END AS severity
FROM g
