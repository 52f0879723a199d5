-- Orders flagged quarantined when the price is missing.
SELECT o_orderkey, o_custkey, o_totalprice, o_orderdate, _ingested_at, o_totalprice IS NULL AS quarantined FROM raw_orders
