"""Whole jobs: invariants, restarts of streaming and incremental jobs, approximate bounds."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plumbline import jobs
from plumbline.operators import learned as L
from plumbline.plans import incremental
from plumbline.sources.tables import schema_of, table_path
from plumbline.streaming import jobs as stream_jobs


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_build_models_law_and_rerun(spark, sf0001):
    first = {r["model"]: r["row_count"] for r in jobs.build_models(spark, sf0001).collect()}
    mart = spark.table("marts.mart_revenue")
    assert first["fct_orders"] == mart.agg(F.sum("lineitem_count")).first()[0]
    assert "_built_at" in mart.columns
    again = {r["model"]: r["row_count"] for r in jobs.build_models(spark, sf0001).collect()}
    assert again == first and spark.table("marts.fct_orders").count() == first["fct_orders"]


def test_quarantine_split_keeps_every_row(spark, sf0001):
    q = jobs.quarantine_orders(spark, sf0001).count()
    accepted = spark.table("staging.orders_accepted").count()
    assert q + accepted == spark.read.parquet(table_path(sf0001, "raw_orders")).count()


def test_load_raw_layer_reports_and_overwrites(spark, sf0001):
    a = {r["table_name"]: (r["rows_loaded"], r["loaded"]) for r in jobs.load_raw_layer(spark, sf0001).collect()}
    b = {r["table_name"]: (r["rows_loaded"], r["loaded"]) for r in jobs.load_raw_layer(spark, sf0001).collect()}
    assert a == b and a["TOTAL"][1]
    assert a["TOTAL"][0] == sum(v[0] for k, v in a.items() if k != "TOTAL")


def test_load_raw_layer_survives_a_missing_file(spark, sf0001):
    d = tempfile.mkdtemp(prefix="plumbline-missing-")
    for t in ("raw_orders", "raw_lineitems"):
        os.symlink(table_path(sf0001, t), table_path(d, t))
    r = {x["table_name"]: (x["rows_loaded"], x["loaded"]) for x in jobs.load_raw_layer(spark, d).collect()}
    assert r["raw_orders"][1] and r["raw_customers"] == (None, False) and r["TOTAL"][1] is False


def split_into_files(src: str, name: str, parts: int, order: str) -> tuple[str, list[str]]:
    """Copy a table into `parts` files sorted by `order`, as arrivals of a stream."""
    table = pq.read_table(table_path(src, name)).sort_by(order)
    chunks = [table.take(list(range(i, table.num_rows, parts))) for i in range(parts)]
    folder = tempfile.mkdtemp(prefix=f"plumbline-{name}-")
    staged = []
    for i, c in enumerate(chunks):
        p = os.path.join(folder, f"_part-{i:03d}.parquet")
        pq.write_table(c, p)
        staged.append(p)
    return folder, staged


def arrive(paths, folder, upto):
    for p in paths[:upto]:
        target = os.path.join(folder, os.path.basename(p)[1:])
        if not os.path.exists(target):
            os.rename(p, target)


def test_lineitem_stream_restart_neither_loses_nor_doubles(spark, sf0001):
    folder, staged = split_into_files(sf0001, "raw_lineitems", 3, "_ingested_at")
    state = tempfile.mkdtemp(prefix="plumbline-state-")
    arrive(staged, folder, 1)
    stream_jobs.incremental_lineitems_ingest(spark, folder, state)
    arrive(staged, folder, 3)
    out = stream_jobs.incremental_lineitems_ingest(spark, folder, state)
    again = stream_jobs.incremental_lineitems_ingest(spark, folder, state)
    want = jobs.dedupe_by_key(spark, sf0001)
    assert out.count() == want.count() == again.count()
    keys = out.select("order_key", "line_number", "ingested_at")
    assert rows_of(keys) == rows_of(want.select("l_orderkey", "l_linenumber", "_ingested_at"))


def test_run_rollup_stream_counts_late_and_repeated_calls_once(spark, sf0001):
    folder, staged = split_into_files(sf0001, "agent_calls", 3, "_received_at")
    state = tempfile.mkdtemp(prefix="plumbline-state-")
    arrive(staged, folder, 2)
    stream_jobs.stream_run_rollup(spark, folder, state)
    arrive(staged, folder, 3)
    got = stream_jobs.stream_run_rollup(spark, folder, state)
    batch = jobs.run_rollup(spark, sf0001).select("run_id", "llm_calls", "tool_calls", "input_tokens", "output_tokens", "cost_usd")
    assert rows_of(got.drop("last_received")) == rows_of(batch)


def test_currency_guard_law(spark, sf0001):
    state = tempfile.mkdtemp(prefix="plumbline-state-")
    q = stream_jobs.stream_currency_guard(spark, sf0001, state).count()
    passed = stream_jobs.stream_currency_passed(spark, sf0001, state).count()
    assert q + passed == spark.read.parquet(table_path(sf0001, "raw_lineitems")).count()


def first_days(src: str, days: int) -> str:
    """A copy of the order tables holding only the first `days` load days."""
    out = tempfile.mkdtemp(prefix="plumbline-days-")
    for t in ("raw_orders", "raw_lineitems", "raw_customers"):
        tbl = pq.read_table(table_path(src, t))
        start = pd.Timestamp(pc.min(tbl["_ingested_at"]).as_py()).normalize()
        cut = pa.scalar((start + pd.Timedelta(days=days)).to_pydatetime(), type=tbl.schema.field("_ingested_at").type)
        pq.write_table(tbl.filter(pc.less(tbl["_ingested_at"], cut)), table_path(out, t))
    return out


def test_incremental_mart_equals_full_mart(spark, sf0001):
    d = first_days(sf0001, 12)
    state = tempfile.mkdtemp(prefix="plumbline-state-")
    inc = incremental.incremental_mart_revenue(spark, d, state)
    assert rows_of(inc) == rows_of(jobs.mart_revenue(spark, d))
    assert rows_of(incremental.incremental_mart_revenue(spark, d, state)) == rows_of(inc)


def test_upsert_customers_matches_latest_versions(spark, sf0001):
    state = tempfile.mkdtemp(prefix="plumbline-state-")
    dim = incremental.upsert_customers(spark, sf0001, state)
    raw = spark.read.schema(schema_of("raw_customers")).parquet(table_path(sf0001, "raw_customers"))
    versions = {r[0]: r[1] for r in raw.filter("c_custkey is not null").distinct().groupBy("c_custkey").count().collect()}
    got = {r["customer_key"]: r["version_count"] for r in dim.collect()}
    assert got == versions
    latest = {r["customer_key"]: r["customer_name"] for r in jobs.stg_customers(spark, sf0001).collect()}
    assert {r["customer_key"]: r["customer_name"] for r in dim.collect()} == latest
    assert rows_of(incremental.upsert_customers(spark, sf0001, state)) == rows_of(dim)


def test_approx_distinct_within_bounds(spark, sf001):
    exact = {(r["table_name"], r["column_name"]): r["distinct_count"] for r in jobs.column_cardinality(spark, sf001).collect()}
    for r in jobs.approx_distinct_profile(spark, sf001).collect():
        e = exact[(r["table_name"], r["column_name"])]
        if e < 100:
            assert r["approx_distinct"] == e
        else:
            assert abs(r["approx_distinct"] - e) <= 0.05 * e


def test_approx_column_stats_rank_error(spark, sf001):
    for r in jobs.approx_column_stats(spark, sf001).collect():
        vals = spark.read.parquet(table_path(sf001, r["table_name"])).select(r["column_name"]).dropna().toPandas().iloc[:, 0].sort_values().to_numpy()
        n = len(vals)
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            lo, hi = (vals < v).sum(), (vals <= v).sum()
            assert v in vals and lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_volume_anomaly_properties(spark, sf001):
    out = jobs.learned_volume_anomaly(spark, sf001).toPandas()
    for _, g in out.groupby("table_name"):
        assert g["is_anomaly"].sum() <= int(len(g) * 0.05)
        if g["is_anomaly"].any():
            assert g.loc[g["is_anomaly"], "anomaly_score"].min() >= g.loc[~g["is_anomaly"], "anomaly_score"].max()
        if len(g) < 5:
            assert not g["is_anomaly"].any()
    assert (out["expected_rows"] > 0).all() and (out["anomaly_score"] >= 0).all()


def test_failure_risk_beats_the_global_rate_on_held_out_loads(spark, sf001):
    import math
    log = spark.read.parquet(table_path(sf001, "load_log"))
    cut = log.approxQuantile("load_id", [0.7], 0.0)[0]
    model = L.failure_risk(log.filter(F.col("load_id") <= cut))
    test = log.filter((F.col("load_id") > cut) & F.col("status").isin("SUCCESS", "PARTIAL", "FAILED")).select(
        "table_name", F.hour("started_at").alias("hour_of_day"), (F.col("status") == "FAILED").cast("int").alias("y"))
    base = log.filter(F.col("load_id") <= cut).filter(F.col("status").isin("SUCCESS", "PARTIAL", "FAILED")).agg(
        F.avg((F.col("status") == "FAILED").cast("int"))).first()[0]
    j = test.join(model, ["table_name", "hour_of_day"], "left").toPandas()
    p = j["failure_risk"].fillna(j["failure_risk"].mean() if j["failure_risk"].notna().any() else base).clip(1e-6, 1 - 1e-6)

    def loss(pp):
        return -sum(y * math.log(x) + (1 - y) * math.log(1 - x) for y, x in zip(j["y"], pp)) / len(j)
    assert loss(p) <= loss([min(max(base, 1e-6), 1 - 1e-6)] * len(j)) * 1.05


def deliver(source: str, out: str, until: dt.datetime) -> None:
    """The rows of the raw tables that had arrived by `until`."""
    for name in ("raw_orders", "raw_lineitems", "raw_customers"):
        rows = pq.read_table(table_path(source, name))
        pq.write_table(rows.filter(pc.less(rows["_ingested_at"], until)), table_path(out, name))


def test_incremental_jobs_take_later_days_and_grown_days(spark, sf0001, tmp_path):
    arrived, state = str(tmp_path), str(tmp_path / "state")
    for until in (dt.datetime(2026, 10, 4), dt.datetime(2026, 10, 7, 12), dt.datetime(2026, 10, 12)):
        deliver(sf0001, arrived, until)
        spark.catalog.clearCache()
        mart = incremental.incremental_mart_revenue(spark, arrived, f"{state}/mart")
        assert rows_of(mart) == rows_of(jobs.mart_revenue(spark, arrived))
        customers = incremental.upsert_customers(spark, arrived, f"{state}/customers")
        keys = pq.read_table(table_path(arrived, "raw_customers"))["c_custkey"]
        assert customers.count() == len(set(keys.drop_null().to_pylist()))


def test_incremental_jobs_take_corrected_days(spark, sf0001, tmp_path):
    """The same number of rows arrives again, with order dates and customer keys dealt to other rows."""
    arrived, state = str(tmp_path), str(tmp_path / "state")
    deliver(sf0001, arrived, dt.datetime(2026, 10, 12))
    incremental.incremental_mart_revenue(spark, arrived, f"{state}/mart")
    incremental.upsert_customers(spark, arrived, f"{state}/customers")
    for name, column in (("raw_orders", "o_orderdate"), ("raw_customers", "c_custkey")):
        rows = pq.read_table(table_path(arrived, name))
        moved = rows[column].take(list(range(1, len(rows))) + [0])
        pq.write_table(rows.set_column(rows.column_names.index(column), column, moved), table_path(arrived, name))
    spark.catalog.clearCache()
    mart = incremental.incremental_mart_revenue(spark, arrived, f"{state}/mart")
    assert rows_of(mart) == rows_of(jobs.mart_revenue(spark, arrived))
    customers = incremental.upsert_customers(spark, arrived, f"{state}/customers")
    assert rows_of(customers) == rows_of(incremental.upsert_customers(spark, arrived, f"{state}/afresh"))


WRITE_TWICE = """
import sys
from plumbline import jobs
from plumbline.session import get_session
spark = get_session("local[4]", shuffle_partitions=4, checkpoint_dir=sys.argv[2], extra={"spark.ui.enabled": "false"})
for job in (jobs.load_raw_layer, jobs.build_models):
    print("RESULT", sorted(map(str, job(spark, sys.argv[1]).collect())))
for job in (jobs.repair_currency, jobs.null_quarantine, jobs.fault_stale_copy, jobs.run_source_tests, jobs.quarantine_orders):
    print("RESULT", job(spark, sys.argv[1]).count())
print("RESULT", jobs.fault_stale_copy(spark, sys.argv[1], cutoff=5).count())
"""


def test_written_tables_survive_a_new_session(sf0001, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": f"{root}:{os.environ.get('PYTHONPATH', '')}"}
    runs = [subprocess.run([sys.executable, "-c", WRITE_TWICE, sf0001, str(tmp_path / "shared")], env=env, cwd=tmp_path,
                           capture_output=True, text=True) for _ in range(2)]
    results = [[x for x in r.stdout.splitlines() if x.startswith("RESULT")] for r in runs]
    assert len(results[0]) == 8, runs[0].stderr[-3000:]
    assert results[0] == results[1]
    assert "None" not in results[1][1]
