-- Line prices within 0 to 200,000; nulls pass.
SELECT 'accepted_range' AS assertion, 'raw_lineitems' AS table_name, 'l_extendedprice' AS column_name,
       COUNT(*) FILTER (WHERE l_extendedprice < 0 OR l_extendedprice > 200000) AS failing_rows,
       COUNT(*) FILTER (WHERE l_extendedprice < 0 OR l_extendedprice > 200000) = 0 AS passed
FROM raw_lineitems
