"""Streaming jobs: the delivered tables read as file streams, folded into tables.

Each job runs its stream with an available-now trigger (process what has
arrived, then stop), with progress checkpointed under the session's shared
folder, and returns the table its sink maintains. Running a job again
resumes from its checkpoint: rows already processed are not read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.exprs import null_spike_severity, percent, token_cost
from plumbline.operators.dedupe import latest_per_key
from plumbline.plans.models import gross_price, net_price
from plumbline.sources.storage import job_folder
from plumbline.sources.tables import read_stream, table_path
from plumbline.streaming.sinks import read_appended, read_keyed, run_available, write_batch

STAGED_LINE_SCHEMA = (
    "order_key bigint, line_number int, part_key bigint, supplier_key bigint, quantity double, "
    "extended_price double, discount_pct double, tax_pct double, net_price double, gross_price double, "
    "ship_date date, ingested_at timestamp_ntz"
)
STAGED_LINE_KEYS = ["order_key", "line_number"]


def staged_lines(batch: DataFrame) -> DataFrame:
    return batch.select(
        F.col("l_orderkey").alias("order_key"), F.col("l_linenumber").alias("line_number"),
        F.col("l_partkey").alias("part_key"), F.col("l_suppkey").alias("supplier_key"),
        F.col("l_quantity").alias("quantity"), F.col("l_extendedprice").alias("extended_price"),
        F.col("l_discount").alias("discount_pct"), F.col("l_tax").alias("tax_pct"),
        net_price("l_extendedprice", "l_discount").alias("net_price"),
        gross_price("l_extendedprice", "l_discount", "l_tax").alias("gross_price"),
        F.col("l_shipdate").cast("date").alias("ship_date"), F.col("_ingested_at").alias("ingested_at"),
    )


def _folder(spark, name, source):
    return job_folder(spark, name, source)


def incremental_lineitems_ingest(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Upsert arriving line items into a staged line table keyed by order and line.

    `source` is the folder holding `raw_lineitems.parquet` or a folder that
    line-item files arrive in. Rows without an order key go to a quarantine
    table. The latest version of a line is decided by `_ingested_at`, never by
    arrival position.
    """
    folder = folder or _folder(spark, "incremental_lineitems_ingest", source)
    staged_root, quarantine_root = os.path.join(folder, "staged"), os.path.join(folder, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.filter(F.col("l_orderkey").isNull()), quarantine_root, batch_id)
        good = staged_lines(batch.filter(F.col("l_orderkey").isNotNull()))
        write_batch(latest_per_key(good, STAGED_LINE_KEYS, "ingested_at"), staged_root, batch_id)

    run_available(read_stream(spark, source, "raw_lineitems"), os.path.join(folder, "_checkpoint"), handle)
    return read_keyed(spark, staged_root, STAGED_LINE_SCHEMA, STAGED_LINE_KEYS, ["ingested_at"])


ROLLUP_SCHEMA = (
    "run_id bigint, llm_calls bigint, tool_calls bigint, input_tokens bigint, output_tokens bigint, "
    "cost_usd double, last_received timestamp_ntz"
)
CALL_COLUMNS = "call_id bigint, run_id bigint, kind string, input_tokens bigint, output_tokens bigint, _received_at timestamp_ntz"


def stream_run_rollup(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Per-run call, token and cost totals maintained as calls arrive.

    Each batch's calls are appended to a call table keyed by call_id (a
    repeated arrival is the same key), then the runs the batch touched are
    recomputed from that table and upserted into the roll-up table. Only
    touched runs are recomputed; late calls simply touch their run again.
    """
    folder = folder or _folder(spark, "stream_run_rollup", source)
    calls_root, rollup_root = os.path.join(folder, "calls"), os.path.join(folder, "rollup")

    def handle(batch: DataFrame, batch_id: int) -> None:
        calls = batch.select("call_id", "run_id", "kind", "input_tokens", "output_tokens", "_received_at")
        write_batch(calls.dropDuplicates(["call_id"]), calls_root, batch_id)
        touched = calls.select("run_id").distinct()
        every = read_keyed(spark, calls_root, CALL_COLUMNS, ["call_id"])
        mine = every.join(touched, "run_id", "left_semi")
        is_llm = F.col("kind") == "llm"
        totals = mine.groupBy("run_id").agg(
            F.count_if(is_llm).alias("llm_calls"), F.count_if(F.col("kind") == "tool").alias("tool_calls"),
            F.coalesce(F.sum(F.when(is_llm, F.col("input_tokens"))), F.lit(0)).cast("long").alias("input_tokens"),
            F.coalesce(F.sum(F.when(is_llm, F.col("output_tokens"))), F.lit(0)).cast("long").alias("output_tokens"),
            F.max("_received_at").alias("last_received"),
        ).withColumn("cost_usd", token_cost("input_tokens", "output_tokens"))
        write_batch(totals.select("run_id", "llm_calls", "tool_calls", "input_tokens", "output_tokens",
                                  "cost_usd", "last_received"), rollup_root, batch_id)

    run_available(read_stream(spark, source, "agent_calls"), os.path.join(folder, "_checkpoint"), handle)
    return read_keyed(spark, rollup_root, ROLLUP_SCHEMA, ["run_id"])


VOLUME_SCHEMA = "table_name string, window_start timestamp_ntz, rows bigint, null_key_rows bigint"
VOLUME_TABLES = {"raw_orders": "o_orderkey", "raw_lineitems": "l_orderkey", "raw_customers": "c_custkey"}


def _hour_windows(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys, F.window("_ingested_at", "1 hour").alias("w"))


def stream_load_volume(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Rows per raw table per hour of load time, from the raw tables read as streams.

    The three streams are unioned and counted in one-hour tumbling windows
    of `_ingested_at`. The window state is one small row per table and hour,
    kept without a watermark so rows arriving late are still counted in their
    own hour; each batch upserts the windows it changed.
    """
    folder = folder or _folder(spark, "stream_load_volume", source)
    out_root = os.path.join(folder, "volume")
    streams = [
        read_stream(spark, source, t).select(
            F.lit(t).alias("table_name"), "_ingested_at", F.col(k).isNull().alias("null_key"))
        for t, k in VOLUME_TABLES.items()
    ]
    unioned = streams[0].unionByName(streams[1]).unionByName(streams[2])
    counts = _hour_windows(unioned, "table_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("null_key").alias("null_key_rows"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("table_name", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                                 "rows", "null_key_rows"), out_root, batch_id)

    w = counts.writeStream.outputMode("update").foreachBatch(handle).option(
        "checkpointLocation", os.path.join(folder, "_checkpoint")).trigger(availableNow=True).start()
    w.awaitTermination()
    return read_keyed(spark, out_root, VOLUME_SCHEMA, ["table_name", "window_start"])


MONITOR_SCHEMA = "window_start timestamp_ntz, total_rows bigint, null_rows bigint, null_pct double, severity string"


def stream_null_monitor(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Hourly null share of order prices, graded; WARNING and CRITICAL windows alerted."""
    folder = folder or _folder(spark, "stream_null_monitor", source)
    out_root, alert_root = os.path.join(folder, "monitor"), os.path.join(folder, "alerts")
    counts = _hour_windows(read_stream(spark, source, "raw_orders")).agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("o_totalprice").isNull()).alias("null_rows"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        pct = percent("null_rows", "total_rows")
        graded = batch.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "total_rows",
                              "null_rows", pct.alias("null_pct"), null_spike_severity(pct).alias("severity"))
        write_batch(graded, out_root, batch_id)
        write_batch(graded.filter(F.col("severity") != "OK"), alert_root, batch_id)

    w = counts.writeStream.outputMode("update").foreachBatch(handle).option(
        "checkpointLocation", os.path.join(folder, "_checkpoint")).trigger(availableNow=True).start()
    w.awaitTermination()
    return read_keyed(spark, out_root, MONITOR_SCHEMA, ["window_start"])


def stream_null_alerts(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Alerts emitted by `stream_null_monitor` (latest grade per window)."""
    folder = folder or _folder(spark, "stream_null_monitor", source)
    return read_keyed(spark, os.path.join(folder, "alerts"), MONITOR_SCHEMA, ["window_start"])


GUARD_SCHEMA = "l_orderkey bigint, l_linenumber int, l_extendedprice double, _ingested_at timestamp_ntz, suggested_price double"


def stream_currency_guard(spark: SparkSession, source: str, folder: str | None = None,
                          threshold: float = 1_000_000, factor: float = 100.0) -> DataFrame:
    """Route line items priced above `threshold` to quarantine; pass the rest on.

    Stateless: each batch is split in two, passed rows appended to the staged
    line table and quarantined rows, with a suggested price, to the
    quarantine table.
    """
    folder = folder or _folder(spark, "stream_currency_guard", source)
    pass_root, quarantine_root = os.path.join(folder, "passed"), os.path.join(folder, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        hot = F.coalesce(F.col("l_extendedprice") > threshold, F.lit(False))
        write_batch(batch.filter(~hot), pass_root, batch_id)
        write_batch(batch.filter(hot).select(
            "l_orderkey", "l_linenumber", "l_extendedprice", "_ingested_at",
            (F.col("l_extendedprice") / F.lit(factor)).alias("suggested_price")), quarantine_root, batch_id)

    run_available(read_stream(spark, source, "raw_lineitems"), os.path.join(folder, "_checkpoint"), handle)
    return read_appended(spark, quarantine_root, GUARD_SCHEMA)


def stream_currency_passed(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    from plumbline.sources.tables import SCHEMAS
    folder = folder or _folder(spark, "stream_currency_guard", source)
    return read_appended(spark, os.path.join(folder, "passed"), SCHEMAS["raw_lineitems"])


FINDING_SCHEMA = (
    "finding_id bigint, run_id bigint, check_type string, table_name string, column_name string, "
    "severity string, metric_value double, affected_rows bigint, raised_at timestamp_ntz, detail string"
)


def stream_findings_dedupe(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Upsert arriving findings by finding_id with severity trimmed and upper-cased."""
    folder = folder or _folder(spark, "stream_findings_dedupe", source)
    root = os.path.join(folder, "findings")

    def handle(batch: DataFrame, batch_id: int) -> None:
        clean = batch.withColumn("severity", F.upper(F.trim("severity"))).dropDuplicates(["finding_id"])
        write_batch(clean, root, batch_id)

    run_available(read_stream(spark, source, "findings"), os.path.join(folder, "_checkpoint"), handle)
    return read_keyed(spark, root, FINDING_SCHEMA, ["finding_id"])
