"""Runs of several stages: the fault drill and the nightly run, also when a stage fails."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from plumbline import jobs
from plumbline.plans import drill
from plumbline.plans.drill import fault_drill
from plumbline.plans.nightly import nightly_run
from plumbline.sources.catalog import find_table, write_table


def by_stage(report) -> dict[tuple[str, str], str]:
    return {(r.stage, r.fault): r.status for r in report.collect()}


def test_drill_detects_planted_faults_and_their_reset(spark, sf0001):
    found = by_stage(fault_drill(spark, sf0001))
    assert len(found) == 12
    assert {s for (stage, _), s in found.items() if stage == "planted"} == {"ACTIVE"}
    assert {f: s for (stage, f), s in found.items() if stage == "reset"} == {
        "NULL_INJECTION": "ACTIVE", "STALE_TABLE": "CLEAN", "FANOUT_JOIN": "UNKNOWN", "CURRENCY_BUG": "CLEAN"}
    assert find_table(spark, "raw", drill.FROZEN) is None and find_table(spark, "marts", drill.FANNED_OUT) is None


def test_nightly_run_reports_every_stage_and_repeats(spark, sf0001):
    rows = sorted(nightly_run(spark, sf0001).collect())
    assert {r.stage for r in rows} == {"load", "build", "validate", "test"}
    assert len({(r.stage, r["item"]) for r in rows}) == len(rows)
    assert {r["item"]: r.row_count for r in rows if r.stage == "build"}["mart_revenue"] == jobs.mart_revenue(spark, sf0001).count()
    assert sorted(nightly_run(spark, sf0001).collect()) == rows


def test_a_failed_load_ends_the_nightly_run(spark, sf0001, tmp_path):
    shutil.copytree(sf0001, tmp_path / "delivered", ignore=shutil.ignore_patterns("raw_suppliers*"))
    write_table(spark.range(1), "marts", "mart_revenue")
    rows = nightly_run(spark, str(tmp_path / "delivered")).collect()
    assert {r.stage for r in rows} == {"load"}
    assert [r["item"] for r in rows if not r.passed] == ["raw_suppliers"]
    assert find_table(spark, "marts", "mart_revenue").columns == ["id"]


def test_a_planted_copy_is_replaced_by_current_rows(spark, sf0001, tmp_path):
    customers = spark.read.parquet(f"{sf0001}/raw_customers.parquet")
    target = str(tmp_path / "raw_customers.parquet")
    customers.limit(20).withColumn("c_custkey", F.lit(1).cast("long")).write.parquet(target)
    assert jobs.fault_stale_copy(spark, str(tmp_path)).count() == 20
    customers.limit(7).withColumn("c_custkey", F.lit(4).cast("long")).write.mode("append").parquet(target)
    assert jobs.fault_stale_copy(spark, str(tmp_path)).count() == 27
    assert jobs.fault_stale_copy(spark, str(tmp_path), cutoff=3).count() == 20
    assert find_table(spark, "raw", "customers_frozen").count() == 20


def test_an_unreadable_file_fails_its_own_tests_only(spark, sf0001, tmp_path):
    for name in ("raw_orders", "raw_lineitems"):
        shutil.copyfile(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    # Deliberately not a Parquet file, made up for this test.
    (tmp_path / "raw_customers.parquet").write_bytes(b"broken" * 100)
    found = jobs.run_source_tests(spark, str(tmp_path)).collect()
    assert len(found) == 7
    assert {r.table_name for r in found if r.failing_rows is None} == {"raw_customers"}
    assert not any(r.passed for r in found if r.table_name == "raw_customers")


def test_repairing_prices_still_above_the_threshold_goes_on(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/raw_lineitems.parquet")
    lines.limit(10).withColumn("l_extendedprice", F.lit(5e8)).write.parquet(str(tmp_path / "raw_lineitems.parquet"))
    assert {r.l_extendedprice for r in jobs.repair_currency(spark, str(tmp_path)).collect()} == {5e6}


def test_upper_case_columns_are_loaded(spark, sf0001, tmp_path):
    suppliers = spark.read.parquet(f"{sf0001}/raw_suppliers.parquet")
    suppliers.toDF(*[c.upper() for c in suppliers.columns]).write.parquet(str(tmp_path / "raw_suppliers.parquet"))
    report = {r.table_name: r for r in jobs.load_raw_layer(spark, str(tmp_path)).collect()}
    assert report["raw_suppliers"].loaded and report["raw_suppliers"].rows_loaded == suppliers.count()
    assert not report["raw_orders"].loaded
