-- Count, min, max, mean, sample stddev and exact continuous percentiles of chosen columns.
  SELECT 'raw_lineitems' AS table_name, 'l_extendedprice' AS column_name, COUNT(l_extendedprice) AS value_count, MIN(l_extendedprice) AS min_val, MAX(l_extendedprice) AS max_val,
         AVG(l_extendedprice) AS avg_val, STDDEV_SAMP(l_extendedprice) AS stddev_val, quantile_cont(l_extendedprice, 0.5) AS p50,
         quantile_cont(l_extendedprice, 0.95) AS p95, quantile_cont(l_extendedprice, 0.99) AS p99 FROM raw_lineitems
UNION ALL
  SELECT 'raw_lineitems' AS table_name, 'l_quantity' AS column_name, COUNT(l_quantity) AS value_count, MIN(l_quantity) AS min_val, MAX(l_quantity) AS max_val,
         AVG(l_quantity) AS avg_val, STDDEV_SAMP(l_quantity) AS stddev_val, quantile_cont(l_quantity, 0.5) AS p50,
         quantile_cont(l_quantity, 0.95) AS p95, quantile_cont(l_quantity, 0.99) AS p99 FROM raw_lineitems
UNION ALL
  SELECT 'raw_orders' AS table_name, 'o_totalprice' AS column_name, COUNT(o_totalprice) AS value_count, MIN(o_totalprice) AS min_val, MAX(o_totalprice) AS max_val,
         AVG(o_totalprice) AS avg_val, STDDEV_SAMP(o_totalprice) AS stddev_val, quantile_cont(o_totalprice, 0.5) AS p50,
         quantile_cont(o_totalprice, 0.95) AS p95, quantile_cont(o_totalprice, 0.99) AS p99 FROM raw_orders
UNION ALL
  SELECT 'raw_customers' AS table_name, 'c_acctbal' AS column_name, COUNT(c_acctbal) AS value_count, MIN(c_acctbal) AS min_val, MAX(c_acctbal) AS max_val,
         AVG(c_acctbal) AS avg_val, STDDEV_SAMP(c_acctbal) AS stddev_val, quantile_cont(c_acctbal, 0.5) AS p50,
         quantile_cont(c_acctbal, 0.95) AS p95, quantile_cont(c_acctbal, 0.99) AS p99 FROM raw_customers
