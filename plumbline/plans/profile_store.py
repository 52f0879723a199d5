"""A profile of every raw column that grows with the loads.

For each load day the store keeps counts and mergeable sketches of its rows alone. The profile up to
a day merges those of all days so far. A run reads only days that are new or have
changed, yet its result is that of a scan over everything.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from plumbline.sources.load_days import last_version, load_days, of_days, write_version
from plumbline.sources.storage import job_folder
from plumbline.sources.tables import RAW_TABLES, read_table, table_path

DISTINCT_LOG = 13  # nominal entries of a distinct sketch: 1.1 % standard error, exact below them
MEDIAN_SIZE = 800  # about 0.4 % rank error
STORE = ("load_day date, n long, checksum decimal(38,0), column_name string, null_rows long, nan_rows long, "
         "distinct_sketch binary, median_sketch binary")


def day_profiles(rows: DataFrame) -> DataFrame:
    """Counts and sketches of every column of `rows`, for each load day by itself."""
    measures, columns = [], []
    for i, field in enumerate(rows.schema.fields):
        value = F.col(f"`{field.name}`")
        measures += [F.count_if(value.isNull()).alias(f"null{i}"),
                     F.theta_sketch_agg(value.cast("string"), DISTINCT_LOG).alias(f"distinct{i}")]
        nan, median = F.lit(0).cast("long"), F.lit(None).cast("binary")
        if isinstance(field.dataType, NumericType):
            number = value.cast("double")
            # The sketch passes over NaN, which ranks above all numbers.
            measures += [F.count_if(F.isnan(number)).alias(f"nan{i}"),
                         F.kll_sketch_agg_double(F.when(F.isnan(number), float("inf")).otherwise(number), MEDIAN_SIZE).alias(f"median{i}")]
            nan, median = F.col(f"nan{i}"), F.col(f"median{i}")
        columns.append(F.struct(F.lit(field.name).alias("column_name"), F.col(f"null{i}").alias("null_rows"),
                                nan.alias("nan_rows"), F.col(f"distinct{i}").alias("distinct_sketch"), median.alias("median_sketch")))
    wide = rows.groupBy(F.to_date("_ingested_at").alias("load_day")).agg(*measures)
    return wide.select("load_day", F.inline(F.array(*columns)))


def kept_profiles(spark: SparkSession, data_dir: str, name: str, folder: str) -> DataFrame:
    """The store of one table, brought up to date with its load days."""
    table, path = read_table(spark, data_dir, name), table_path(data_dir, name)
    days = load_days(table, path, os.path.join(folder, "days"))
    store = os.path.join(folder, "profiles")
    before = last_version(spark, store, STORE)
    stamps = before.select("load_day", "n", "checksum").distinct()
    same = [days[c].eqNullSafe(stamps[c]) for c in ("load_day", "n", "checksum")]
    new = days.join(stamps, same, "left_anti")
    changed = [r.load_day for r in new.collect()]  # load days are bounded by the calendar
    if not changed and stamps.join(days, same, "left_anti").isEmpty():
        return before
    still = before.join(days.toDF("_day", "_n", "_checksum"), F.col("load_day").eqNullSafe(F.col("_day"))
                        & (F.col("n") == F.col("_n")) & (F.col("checksum") == F.col("_checksum")), "left_semi")
    fresh = day_profiles(of_days(table, changed)).join(new.withColumnRenamed("load_day", "_day"),
                                                       F.col("load_day").eqNullSafe(F.col("_day")))
    write_version(still.unionByName(fresh.drop("_day")), store)
    return last_version(spark, store, STORE)


def cumulative(profiles: DataFrame) -> DataFrame:
    """The profile of all rows up to and including each load day."""
    so_far = Window.partitionBy("column_name").orderBy("load_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = profiles.select(
        "column_name", F.col("load_day").alias("load_date"), F.sum("n").over(so_far).alias("total_rows"),
        F.sum("null_rows").over(so_far).alias("null_rows"), F.sum("nan_rows").over(so_far).alias("nan_rows"),
        F.theta_union_agg("distinct_sketch", DISTINCT_LOG).over(so_far).alias("distinct_sketch"),
        F.kll_merge_agg_double("median_sketch", MEDIAN_SIZE).over(so_far).alias("median_sketch"),
        F.max(F.col("median_sketch").isNotNull()).over(so_far).alias("is_number"))
    median = F.when(F.col("is_number") & (F.col("total_rows") > F.col("null_rows")),
                    F.kll_sketch_get_quantile_double("median_sketch", F.lit(0.5)))
    return merged.select(
        "column_name", "load_date", "total_rows", "null_rows", F.theta_sketch_estimate("distinct_sketch").alias("approx_distinct"),
        F.when((median == float("inf")) & (F.col("nan_rows") > 0), float("nan")).otherwise(median).alias("approx_median"))


def incremental_profile(spark: SparkSession, data_dir: str, tables=RAW_TABLES, folder: str | None = None) -> DataFrame:
    """Rows, nulls, distinct values and median of every raw column after each load day."""
    reports = []
    for name in tables:
        kept = os.path.join(folder, name) if folder else job_folder(spark, "column_profile", table_path(data_dir, name))
        found = cumulative(kept_profiles(spark, data_dir, name, kept))
        reports.append(found.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)
