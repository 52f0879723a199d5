"""Rows that the source files of each load day hold, against the rows that arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.operators.profile import union_all
from plumbline.sources.load_days import row_hash


def distinct_rows_by_day(table: DataFrame, loaded_at: str = "_ingested_at") -> DataFrame:
    """Columns load_date and arrived_rows: distinct rows over all columns, null equal to null.

    Rows are told apart by 128 bits of hashes, so the shuffle moves those instead of whole rows.
    Two different rows among a trillion share them with a chance of about 1e-15.
    """
    hashes = table.select(F.to_date(loaded_at).alias("load_date"), row_hash(table).alias("_a"), row_hash(table, F.lit(1)).alias("_b"))
    return hashes.distinct().groupBy("load_date").agg(F.count(F.lit(1)).alias("arrived_rows"))


def reconcile_loads(files: DataFrame, load_log: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and load date: rows expected, arrived and missing, and the files to load again.

    `files` lists the source files of each load. Files of tables that are not in `tables` are left
    out. When rows are missing, the files of loads that neither succeeded nor still run, or that
    the log doesn't know, are to be loaded again. If there are none, the day waits for a running
    load, or its rows were lost in loads that report success.
    """
    outcome = load_log.dropDuplicates(["load_id"]).select("load_id", "status")
    known = files.dropDuplicates(["file_id"]).where(F.col("raw_table").isin(list(tables))).join(outcome, "load_id", "left")
    to_repeat = ~F.coalesce(F.col("status").isin("SUCCESS", "RUNNING"), F.lit(False))
    sent = known.groupBy(F.col("raw_table").alias("table_name"), F.to_date("load_day").alias("load_date")).agg(
        F.sum("row_count").alias("expected_rows"), F.collect_set(F.when(to_repeat, F.col("file_path"))).alias("files"),
        F.coalesce(F.bool_or(F.col("status") == "RUNNING"), F.lit(False)).alias("running"))
    arrived = union_all([distinct_rows_by_day(df).select(F.lit(name).alias("table_name"), "load_date", "arrived_rows")
                         for name, df in tables.items()])
    # A union, not a join: either side may lack the day. Each has at most one row for it.
    days = sent.unionByName(arrived, allowMissingColumns=True).groupBy("table_name", "load_date").agg(
        F.coalesce(F.sum("expected_rows"), F.lit(0)).alias("expected_rows"),
        F.coalesce(F.sum("arrived_rows"), F.lit(0)).alias("arrived_rows"),
        F.array_sort(F.flatten(F.collect_list("files"))).alias("files"), F.max("running").alias("running"))
    missing = F.greatest(F.col("expected_rows") - F.col("arrived_rows"), F.lit(0))
    nothing = F.array().cast("array<string>")
    found = days.withColumn("missing_rows", missing).withColumn(
        "reload_files", F.when(F.col("missing_rows") > 0, F.col("files")).otherwise(nothing))
    status = (F.when(F.col("missing_rows") == 0, "COMPLETE").when(F.size("reload_files") > 0, "RELOAD")
              .when(F.col("running"), "RUNNING").otherwise("LOST"))
    return found.select("table_name", "load_date", "expected_rows", "arrived_rows", "missing_rows", "reload_files",
                        status.alias("status"))
