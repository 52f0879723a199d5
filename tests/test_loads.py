"""Jobs that keep tables between runs: what is appended, profiled and alerted as deliveries grow."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from plumbline.plans.append import _together, append_loads, append_raw_loads
from plumbline.plans.profile_store import incremental_profile
from plumbline.sources.catalog import drop_table, find_table, write_table
from plumbline.sources.load_days import load_days
from plumbline.sources.tables import read_table
from plumbline.streaming.volume_alerts import stream_load_volume_alerts, volume_alerts

EARLY = "_ingested_at < '2026-11-05' and (hour(_ingested_at) < 12 or _ingested_at < '2026-11-01')"


@pytest.fixture
def delivery(spark, sf0001, tmp_path):
    """Deliver the rows of a table that meet a condition; later ones come as further files."""

    def deliver(name: str, condition: str) -> str:
        read_table(spark, sf0001, name).where(condition).write.mode("append").parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return deliver


def same_rows(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).isEmpty()


def test_appending_adds_only_what_is_missing(spark, delivery):
    folder = delivery("raw_customers", EARLY)
    first = sorted(append_raw_loads(spark, folder, ["raw_customers", "absent"]).collect())
    assert same_rows(spark.table("raw.raw_customers"), read_table(spark, folder, "raw_customers"))
    files = set(spark.table("raw.raw_customers").inputFiles())
    assert sorted(append_raw_loads(spark, folder, ["raw_customers"]).collect()) == first
    assert set(spark.table("raw.raw_customers").inputFiles()) == files
    delivery("raw_customers", f"not ({EARLY})")  # also more rows of days that were loaded before
    grown = sorted(append_raw_loads(spark, folder, ["raw_customers"]).collect())
    assert same_rows(spark.table("raw.raw_customers"), read_table(spark, folder, "raw_customers"))
    assert files < set(spark.table("raw.raw_customers").inputFiles())
    assert grown[-1].rows_total == sum(r.rows_appended for r in grown) == read_table(spark, folder, "raw_customers").count()


def test_appending_goes_on_after_a_stop_and_mends_other_rows(spark, delivery):
    folder = delivery("raw_suppliers", "true")
    rows = read_table(spark, folder, "raw_suppliers")
    # A stopped run leaves some of a day's rows, here every other one.
    write_table(rows.where("s_suppkey % 2 = 0"), "raw", "raw_suppliers")
    assert same_rows(append_loads(spark, folder, "raw_suppliers", rows_at_once=50), rows)
    write_table(rows.withColumn("s_acctbal", F.lit(0.0)), "raw", "raw_suppliers")
    assert same_rows(append_loads(spark, folder, "raw_suppliers"), rows)


def test_days_are_appended_in_order_and_together_while_they_are_small():
    assert _together([("a", 3), ("b", 3), ("c", 9), ("d", 1)], 6) == [["a", "b"], ["c"], ["d"]]
    assert _together([], 6) == []


def test_a_dropped_table_stays_dropped(spark):
    write_table(spark.range(3), "staging", "passing")
    drop_table(spark, "staging", "passing")
    assert find_table(spark, "staging", "passing") is None
    write_table(spark.range(2), "staging", "passing")
    assert find_table(spark, "staging", "passing").count() == 2


def test_load_days_read_only_new_files(spark, delivery, tmp_path):
    folder = delivery("raw_suppliers", "s_suppkey % 3 = 0")
    table, path, kept = read_table(spark, folder, "raw_suppliers"), f"{folder}/raw_suppliers.parquet", str(tmp_path / "kept")
    load_days(table, path, kept).collect()
    versions = os.listdir(kept)
    load_days(table, path, kept).collect()
    assert os.listdir(kept) == versions
    delivery("raw_suppliers", "s_suppkey % 3 != 0")
    table = read_table(spark, folder, "raw_suppliers")
    assert sorted(load_days(table, path, kept).collect()) == sorted(load_days(table, path, str(tmp_path / "anew")).collect())


def test_load_days_tell_files_of_one_name_apart(spark, sf0001, tmp_path):
    rows = read_table(spark, sf0001, "raw_suppliers")
    for part in (0, 1):
        rows.where(f"s_suppkey % 2 = {part}").coalesce(1).write.parquet(str(tmp_path / "written" / str(part)))
        (tmp_path / "a +b%" / f"part={part}").mkdir(parents=True)
        written = next((tmp_path / "written" / str(part)).glob("*.parquet"))
        (tmp_path / "a +b%" / f"part={part}" / "rows.parquet").write_bytes(written.read_bytes())
    found = load_days(rows, str(tmp_path / "a +b%"), str(tmp_path / "kept")).collect()
    assert sum(r.n for r in found) == rows.count()


def test_a_growing_profile_equals_one_from_scratch(spark, delivery, tmp_path):
    folder = delivery("raw_customers", EARLY)
    kept = lambda name: {(r.column_name, r.load_date): r for r in
                         incremental_profile(spark, folder, ["raw_customers"], str(tmp_path / name)).collect()}
    kept("kept")
    delivery("raw_customers", f"not ({EARLY})")
    grown, scratch = kept("kept"), kept("scratch")
    exact = lambda rows: {k: (r.total_rows, r.null_rows) for k, r in rows.items()}
    assert exact(grown) == exact(scratch) == exact(kept("kept"))
    table = read_table(spark, folder, "raw_customers").toPandas()
    for (column, day), r in grown.items():
        values = table[table["_ingested_at"].dt.date <= day][column]
        known = values.dropna()
        assert (r.total_rows, r.null_rows) == (len(values), len(values) - len(known))
        assert r.approx_distinct == known.nunique() if known.nunique() < 100 else abs(r.approx_distinct / known.nunique() - 1) < 0.05
        if known.dtype.kind in "if" and len(known):
            assert (known <= r.approx_median).mean() >= 0.49 and (known >= r.approx_median).mean() >= 0.49
            assert (known == r.approx_median).any()
        else:
            assert r.approx_median is None


def test_silent_tables_are_alerted_while_others_arrive(spark):
    hour = lambda day, h: f"2026-10-{day:02d} {h:02d}:00:00"
    rows = [("a", hour(d, 5), 10) for d in (1, 2, 3)] + [("a", hour(4, 5), 1), ("b", hour(5, 5), 3), ("a", hour(1, 6), 1)]
    counts = spark.createDataFrame(rows, "table_name string, window_start string, rows long").withColumn(
        "window_start", F.col("window_start").cast("timestamp_ntz"))
    found = {(r.table_name, str(r.window_start)): tuple(r)[2:] for r in volume_alerts(counts).collect()}
    # The second hour has a usual count of 1 only until its first silent day halves it.
    assert found == {("a", hour(4, 5)): (1, 10.0, 0.1, "WARNING"), ("a", hour(5, 5)): (0, 10.0, 0.0, "CRITICAL"),
                     ("a", hour(2, 6)): (0, 1.0, 0.0, "CRITICAL")}


def test_alerts_do_not_depend_on_the_order_of_arrival(spark, delivery, tmp_path):
    for name in ("raw_orders", "raw_lineitems", "raw_customers"):
        folder = delivery(name, "day(_ingested_at) % 2 = 0")
    stopped = str(tmp_path / "stopped")
    stream_load_volume_alerts(spark, folder, stopped)
    for name in ("raw_orders", "raw_lineitems", "raw_customers"):
        delivery(name, "day(_ingested_at) % 2 = 1")
    resumed = stream_load_volume_alerts(spark, folder, stopped)
    assert sorted(resumed.collect()) == sorted(stream_load_volume_alerts(spark, folder, str(tmp_path / "at-once")).collect())
    assert resumed.count() > 0
