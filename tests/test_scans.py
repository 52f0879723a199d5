"""Jobs over small delivered tables built here, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from plumbline import jobs
from plumbline.sources.tables import schema_of, table_path

NOON = dt.datetime(2026, 12, 31, 12)
FILL = {T.StringType: "x", T.DoubleType: 1.0, T.TimestampNTZType: NOON}


def deliver(spark, folder, name, rows):
    """Write `rows` as a delivered table; columns that a row leaves out get a plain value."""
    schema = schema_of(name)
    full = [tuple(r.get(f.name, FILL.get(type(f.dataType), 1)) for f in schema) for r in rows]
    spark.createDataFrame(full, schema).write.parquet(table_path(folder, name))


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    """Ten orders (one without price) of one customer in four versions, two lines each."""
    folder = str(tmp_path_factory.mktemp("delivered"))
    deliver(spark, folder, "raw_orders", [{"o_orderkey": k, "o_totalprice": None if k == 1 else 5.0} for k in range(1, 11)])
    deliver(spark, folder, "raw_lineitems", [
        {"l_orderkey": k, "l_linenumber": n, "l_extendedprice": 2e6 if (k, n) == (3, 1) else 100.0}
        for k in range(1, 11) for n in (1, 2)])
    deliver(spark, folder, "raw_customers", [
        {"c_custkey": 1, "c_mktsegment": s, "_ingested_at": dt.datetime(2026, 12, 30, h)}
        for h, s in enumerate(["A", "B", "C", "D"], 9)])
    deliver(spark, folder, "raw_suppliers", [{}])
    deliver(spark, folder, "lineage_edges", [
        {"edge_id": i, "src": s, "dst": d, "declared_by": by}
        for i, (s, d, by) in enumerate((s, d, by) for by in ("upstream", "downstream")
                                       for s, d in [("raw.orders ", "STAGING.O"), ("STAGING.O", "MARTS.F")])])
    deliver(spark, folder, "load_log", [
        {"load_id": 1, "table_name": "RAW.ORDERS", "status": "SUCCESS", "finished_at": dt.datetime(2026, 12, 1)},
        {"load_id": 2, "table_name": "STAGING.O", "status": "SUCCESS"}])
    deliver(spark, folder, "agent_calls", [{}])
    deliver(spark, folder, "findings", [
        {"finding_id": i, "table_name": "raw.orders", "severity": s, "raised_at": dt.datetime(2026, 12, 1)}
        for i, s in [(1, "CRITICAL"), (1, "CRITICAL"), (2, "critical"), (3, "OK")]])
    deliver(spark, folder, "expectations", [
        {"table_name": t, "loaded_at_column": c}
        for t, c in [("raw_orders", "_ingested_at"), ("raw_customers", "_ingested_at"), ("findings", "raised_at")]])
    return folder


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_full_scan_reports_nulls_staleness_and_ratios(spark, delivered):
    found = jobs.full_scan(spark, delivered)
    assert rows(found, "type", "table_name", "column_name", "value", "severity", "affected_rows") == {
        ("NULL_SPIKE", "raw_orders", "o_totalprice", 10.0, "WARNING", 1),
        ("STALE", "raw_orders", None, 12.0, "OK", None),
        ("STALE", "raw_customers", None, 36.0, "WARNING", None),
        ("STALE", "findings", None, 744.0, "CRITICAL", None),
        ("ROW_RATIO", "raw_orders->fct_orders", None, 2.0, "WARNING", 10),
        ("ROW_RATIO", "raw_lineitems->fct_orders", None, 1.0, "OK", 0),
        ("ROW_RATIO", "raw_customers->stg_customers", None, 0.25, "WARNING", 3),
    }


def test_fault_rules(spark, delivered, tmp_path):
    assert rows(jobs.fault_status(spark, delivered), "fault", "metric", "threshold", "status") == {
        ("NULL_INJECTION", 10.0, 5.0, "ACTIVE"), ("STALE_TABLE", 36.0, 0.0, "ACTIVE"),
        ("FANOUT_JOIN", 2.0, 1.5, "ACTIVE"), ("CURRENCY_BUG", 2e6, 1e7, "CLEAN")}
    deliver(spark, str(tmp_path), "raw_orders", [{"o_orderkey": 1}])
    deliver(spark, str(tmp_path), "raw_customers", [])
    assert rows(jobs.fault_status(spark, str(tmp_path)), "fault", "status") == {
        ("NULL_INJECTION", "CLEAN"), ("STALE_TABLE", "UNKNOWN"), ("FANOUT_JOIN", "UNKNOWN"), ("CURRENCY_BUG", "UNKNOWN")}


def test_layer_ratios(spark, delivered):
    assert rows(jobs.layer_row_ratios(spark, delivered), "source_table", "derived_table", "ratio", "anomaly_type") == {
        ("raw_orders", "stg_orders", 1.0, None), ("raw_lineitems", "stg_lineitems", 1.0, None),
        ("raw_customers", "stg_customers", 0.25, "DATA_LOSS"), ("stg_orders", "fct_orders", 2.0, "FANOUT"),
        ("stg_lineitems", "fct_orders", 1.0, None), ("stg_customers", "fct_orders", 20.0, "FANOUT"),
        ("fct_orders", "mart_revenue", 0.05, "DATA_LOSS")}


def test_mart_takes_the_latest_segment(spark, delivered):
    assert rows(jobs.mart_revenue(spark, delivered), "market_segment", "order_count", "lineitem_count") == {("D", 10, 20)}


def test_source_tests_count_failing_rows(spark, delivered):
    failing = {r["assertion"] + " " + r["column_name"]: r["failing_rows"]
               for r in jobs.run_source_tests(spark, delivered).collect() if not r["passed"]}
    assert failing == {"not_null o_totalprice": 1, "unique c_custkey": 1}


def test_lineage_jobs(spark, delivered):
    assert rows(jobs.lineage_blast_radius(spark, delivered), "source", "descendant", "distance", "is_terminal") == {
        ("RAW.ORDERS", "STAGING.O", 1, False), ("RAW.ORDERS", "MARTS.F", 2, True)}
    assert rows(jobs.lineage_full(spark, delivered, "staging.o"), "direction", "node", "distance") == {
        ("upstream", "RAW.ORDERS", 1), ("downstream", "MARTS.F", 1)}
    assert rows(jobs.lineage_depth(spark, delivered), "node", "ancestor_count", "depth") == {
        ("RAW.ORDERS", 0, 0), ("STAGING.O", 1, 1), ("MARTS.F", 2, 2)}
    assert jobs.lineage_cycles(spark, delivered).count() == 0


def test_impact_of_findings_and_stale_loads(spark, delivered):
    assert rows(jobs.finding_blast_radius(spark, delivered), "table_name", "critical_findings", "downstream_count",
                "terminal_count") == {("RAW.ORDERS", 2, 2, 1)}
    assert rows(jobs.stale_upstream_impact(spark, delivered), "node", "stale_ancestors", "nearest_distance") == {
        ("STAGING.O", 1, 1), ("MARTS.F", 1, 2)}


def test_inventories_and_inspection(spark, delivered):
    tables = {r["table_name"]: r for r in jobs.table_inventory(spark, delivered).collect()}
    assert len(tables) == 9 and tables["raw_lineitems"]["row_count"] == 20 and tables["raw_lineitems"]["bytes"] > 0
    layers = rows(jobs.layer_inventory(spark, delivered), "layer", "table_name", "row_count")
    assert {("RAW", "raw_customers", 4), ("STAGING", "stg_customers", 1), ("MARTS", "fct_orders", 20)} <= layers
    totals = rows(jobs.layer_totals(spark, delivered), "layer", "table_count", "total_rows")
    assert totals == {("RAW", 4, 35), ("STAGING", 3, 31), ("MARTS", 2, 21)}
    inspected = {r["table_name"]: r for r in jobs.inspect_table(spark, delivered).collect()}
    assert inspected["raw_orders"]["row_count"] == 10 and inspected["raw_orders"]["high_null_columns"] == []
    assert inspected["raw_customers"]["is_stale"] and inspected["raw_customers"]["hours_stale"] == 36


def test_samples_show_only_affected_rows(spark, delivered):
    assert rows(jobs.null_sample(spark, delivered), "o_orderkey") == {(1,)}
    assert rows(jobs.currency_preview(spark, delivered), "l_orderkey", "corrected_value") == {(3, 20000.0)}
