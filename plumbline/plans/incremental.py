"""The customer dimension and the revenue mart, kept current as loads arrive.

Every run compares the rows of each load day (the date of the load-time column)
with those of the last run, by their number and a checksum; only files that are new
are read for it. New days and days that have grown are merged: only the keys or
order dates they touch are computed again, from all data loaded so far. If a known
day has lost or changed rows, everything is computed again, since its old rows may
have counted for other keys and dates. Each run that finds changes writes a new version and then
records it in a ledger; a stopped run leaves the last recorded version current,
and a rerun without new rows changes nothing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.plans import models as M
from plumbline.sources.load_days import FILE, FILE_DAYS, file_days
from plumbline.sources.storage import job_folder, list_names, touch
from plumbline.sources.tables import read_table, table_path

DAYS = f"table_name string, {FILE_DAYS}"


def by_day(files: DataFrame) -> DataFrame:
    """Rows and checksum of each table's load days."""
    return files.groupBy("table_name", "load_day").agg(F.sum("n").alias("n"), F.sum("checksum").cast("decimal(38,0)").alias("checksum"))


def changed_rows(df: DataFrame, changed: DataFrame, name: str) -> DataFrame:
    """The rows of the load days in `changed` (days are bounded by the calendar)."""
    days = F.broadcast(changed.filter(F.col("table_name") == name).select(F.col("load_day").alias("__day")))
    return df.join(days, F.to_date(df["_ingested_at"]).eqNullSafe(F.col("__day")), "left_semi")


def only_grown(before: DataFrame, now: DataFrame) -> bool:
    """Whether every known load day has all its earlier rows: it is unchanged, or only files were added to it."""
    differ = by_day(before).subtract(by_day(now)).toDF("_table", "_day", "_n", "_checksum")
    gone = before.join(now.select("table_name", *FILE).distinct(), ["table_name", *FILE], "left_anti")
    return gone.join(differ, (gone.table_name == differ._table) & gone.load_day.eqNullSafe(differ._day), "left_semi").isEmpty()


def maintain(spark: SparkSession, data_dir: str, folder: str, schema: str, tables: dict[str, DataFrame],
             merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """The table kept in `folder`, after `merge(current, changed days)` if any load day has changed."""
    ledger = os.path.join(folder, "ledger")
    done = list_names(spark, ledger)
    version = f"{len(done):012d}-{uuid.uuid4().hex[:8]}"
    at = lambda kind, of: os.path.join(folder, kind, of)
    files = [file_days(df, table_path(data_dir, name), at("files", name)).select(F.lit(name).alias("table_name"), "*")
             for name, df in tables.items()]
    reduce(DataFrame.unionByName, files).write.parquet(at("days", version))
    now = spark.read.schema(DAYS).parquet(at("days", version))
    current, days = spark.createDataFrame([], schema), by_day(now)
    if done:
        before = spark.read.schema(DAYS).parquet(at("days", done[-1]))
        if only_grown(before, now):
            current, days = spark.read.schema(schema).parquet(at("table", done[-1])), days.subtract(by_day(before))
            if days.isEmpty():
                return current
    merge(current, days).write.parquet(at("table", version))
    touch(spark, os.path.join(ledger, version))
    return spark.read.schema(schema).parquet(at("table", version))


DIM_COLUMNS = [d for _, d in M.CUSTOMER_COLUMNS] + ["valid_from", "version_count"]
DIM_SCHEMA = (
    "customer_key bigint, customer_name string, customer_address string, nation_key int, phone_number string, "
    "account_balance double, market_segment string, customer_comment string, valid_from timestamp_ntz, "
    "version_count bigint"
)


def customer_versions(rows: DataFrame) -> DataFrame:
    """Per customer key: the latest row and the number of distinct rows."""
    distinct_rows = rows.filter(F.col("c_custkey").isNotNull()).dropDuplicates()
    latest = M.latest_customer_rows(distinct_rows)
    counts = distinct_rows.groupBy("c_custkey").agg(F.count(F.lit(1)).alias("n"))
    return latest.join(counts, "c_custkey").select(
        *[F.col(s).alias(d) for s, d in M.CUSTOMER_COLUMNS],
        F.col("_ingested_at").alias("valid_from"), F.col("n").alias("version_count"))


def upsert_customers(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Merge the customers of new load days into the dimension, by key."""
    folder = folder or job_folder(spark, "customer_dimension", table_path(data_dir, "raw_customers"))
    raw = read_table(spark, data_dir, "raw_customers")

    def merge(dimension: DataFrame, changed: DataFrame) -> DataFrame:
        keys = changed_rows(raw, changed, "raw_customers").select(F.col("c_custkey").alias("__key")).distinct()
        fresh = customer_versions(raw.join(keys, raw.c_custkey == F.col("__key"), "left_semi"))
        kept = dimension.join(keys, dimension.customer_key == F.col("__key"), "left_anti")
        return kept.unionByName(fresh.select(*DIM_COLUMNS))

    return maintain(spark, data_dir, folder, DIM_SCHEMA, {"raw_customers": raw}, merge)


MART_COLUMNS = ["order_date", "order_year", "order_month", "market_segment", "order_status_label", "order_count",
                "lineitem_count", "total_quantity", "gross_revenue", "net_revenue", "total_revenue_with_tax",
                "avg_lineitem_value", "revenue_per_order"]
MART_SCHEMA = (
    "order_date date, order_year int, order_month int, market_segment string, order_status_label string, "
    "order_count bigint, lineitem_count bigint, total_quantity double, gross_revenue double, net_revenue double, "
    "total_revenue_with_tax double, avg_lineitem_value double, revenue_per_order double"
)


def touched_dates(tables: dict[str, DataFrame], changed: DataFrame) -> DataFrame:
    """The order dates of changed orders, of orders with changed lines and of changed customers' orders."""
    new = {name: changed_rows(df, changed, name) for name, df in tables.items()}
    orders = tables["raw_orders"]
    by_lines = orders.join(new["raw_lineitems"], F.col("o_orderkey") == F.col("l_orderkey"), "left_semi")
    by_customers = orders.join(new["raw_customers"], F.col("o_custkey") == F.col("c_custkey"), "left_semi")
    return reduce(DataFrame.union, [o.select(F.col("o_orderdate").cast("date").alias("order_date"))
                                    for o in (new["raw_orders"], by_lines, by_customers)]).distinct()


def recompute_dates(orders: DataFrame, lines: DataFrame, customers: DataFrame, dates: DataFrame) -> DataFrame:
    """Mart groups of the given order dates over the given rows.

    `dates` holds at most one row per business date, so it is broadcast
    (its size is bounded by the calendar, not by the data).
    """
    stg = M.stage_orders(orders)
    d = F.broadcast(dates.select(F.col("order_date").alias("__d")))
    stg = stg.join(d, stg.order_date.eqNullSafe(F.col("__d")), "left_semi")
    return M.revenue_mart(M.revenue_lines(stg, M.stage_lineitems(lines), customers)).select(*MART_COLUMNS)


def incremental_mart_revenue(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Keep the revenue mart current by computing only the order dates that new loads touch.

    The groups of touched dates are replaced; groups that have no rows any more go.
    """
    folder = folder or job_folder(spark, "revenue_mart", data_dir)
    tables = {name: read_table(spark, data_dir, name) for name in ("raw_orders", "raw_lineitems", "raw_customers")}

    def merge(mart: DataFrame, changed: DataFrame) -> DataFrame:
        dates = touched_dates(tables, changed)
        kept = mart.join(F.broadcast(dates.withColumnRenamed("order_date", "__d")),
                         mart.order_date.eqNullSafe(F.col("__d")), "left_anti")
        return kept.unionByName(recompute_dates(*tables.values(), dates))

    return maintain(spark, data_dir, folder, MART_SCHEMA, tables, merge)
