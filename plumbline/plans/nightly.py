"""The whole nightly run as one job: load, build, validate, test.

Every stage reads the tables that earlier ones wrote. A table that fails to load ends the
run before any model is built; later failures are reported and end nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.plans.build import build_models
from plumbline.plans.scan import run_source_tests, validate_min_rows
from plumbline.sources.catalog import load_raw_layer, write_table
from plumbline.sources.tables import DATA_TABLES

REPORT = ["stage", "item", "row_count", "passed"]


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stage and item: how many rows it has and whether it passed."""

    def stage(name: str, found: DataFrame, item, rows: str, passed) -> DataFrame:
        return found.select(F.lit(name).alias("stage"), item.alias("item"), F.col(rows).alias("row_count"), passed.alias("passed"))

    loads = load_raw_layer(spark, data_dir, DATA_TABLES).where("table_name != 'TOTAL'")
    report = [stage("load", loads, F.col("table_name"), "rows_loaded", F.col("loaded"))]
    if loads.where("not loaded").isEmpty():
        tables = {name: spark.table(f"raw.{name}") for name in DATA_TABLES}
        built = build_models(spark, data_dir, tables)
        valid = validate_min_rows(spark, data_dir, tables=tables)
        tests = run_source_tests(spark, data_dir, tables=tables)
        report += [
            stage("build", built, F.col("model"), "row_count", F.col("row_count").isNotNull()),
            stage("validate", valid, F.col("table_name"), "row_count", F.col("passed")),
            stage("test", tests, F.concat("assertion", F.lit(" "), "table_name", F.lit("."), "column_name"), "failing_rows", F.col("passed")),
        ]
    return write_table(reduce(DataFrame.unionByName, report), "marts", "nightly_run")
