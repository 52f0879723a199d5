-- Staged line items: renamed columns, dates, exact net and gross price to cents.
SELECT l_orderkey AS order_key, l_partkey AS part_key, l_suppkey AS supplier_key, l_linenumber AS line_number,
       l_quantity AS quantity, l_extendedprice AS extended_price, l_discount AS discount_pct, l_tax AS tax_pct,
       l_returnflag AS return_flag, l_linestatus AS line_status,
       CAST(l_shipdate AS DATE) AS ship_date, CAST(l_commitdate AS DATE) AS commit_date,
       CAST(l_receiptdate AS DATE) AS receipt_date, l_shipinstruct AS ship_instructions, l_shipmode AS ship_mode,
       CAST(ROUND(CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(18,2))), 2) AS DOUBLE)
         AS net_price,
       CAST(ROUND(CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(18,2)))
                  * (1 + CAST(l_tax AS DECIMAL(18,2))), 2) AS DOUBLE) AS gross_price
FROM raw_lineitems
WHERE l_orderkey IS NOT NULL
