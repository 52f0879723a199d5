"""Alerts for hours in which far fewer rows arrive than usual, raised while the load runs."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbline.functions.exprs import ratio_half_even
from plumbline.sources.storage import job_folder, list_names
from plumbline.sources.tables import read_stream
from plumbline.streaming.sinks import write_batch

TABLES = ("raw_orders", "raw_lineitems", "raw_customers")
ALERTS = "table_name string, window_start timestamp_ntz, rows bigint, usual_rows double, ratio double, severity string"
WARNING_BELOW, CRITICAL_BELOW = 0.5, 0.1


def volume_alerts(counts: DataFrame) -> DataFrame:
    """Hours with less than half of the usual rows, from `table_name`, `window_start` and `rows`.

    Every table is judged up to the latest hour of any table, so one that has fallen silent counts
    as 0 while others still arrive. Usual is the median of the same hour on earlier days. There is one
    row per table and hour, so sorting an hour of the day is bounded by the calendar.
    """
    latest = counts.agg(F.max("window_start").alias("latest"))
    judged = counts.groupBy("table_name").agg(F.min("window_start").alias("first")).crossJoin(F.broadcast(latest))
    hours = judged.select("table_name", F.explode(F.expr("sequence(first, latest, interval 1 hour)")).alias("window_start"))
    rows = hours.join(counts, ["table_name", "window_start"], "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    earlier = Window.partitionBy("table_name", F.hour("window_start")).orderBy("window_start").rowsBetween(
        Window.unboundedPreceding, -1)
    before = rows.withColumn("_before", F.array_sort(F.collect_list("rows").over(earlier))).where("size(_before) > 0")
    middle = lambda down: F.get("_before", F.expr(f"cast((size(_before) - {down}) div 2 as int)"))
    usual = before.withColumn("usual_rows", (middle(1) + middle(0)) / F.lit(2.0))
    graded = usual.where("usual_rows >= 1").withColumn("ratio", ratio_half_even("rows", "usual_rows"))
    severity = F.when(F.col("ratio") < CRITICAL_BELOW, "CRITICAL").otherwise("WARNING")
    return graded.where(F.col("ratio") < WARNING_BELOW).select(
        "table_name", "window_start", "rows", "usual_rows", "ratio", severity.alias("severity"))


def stream_load_volume_alerts(spark: SparkSession, source: str, folder: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Count arriving rows per table and hour and keep a table of alerts current.

    The three streams share one query, and with it the clock. Its state is one count per table and hour,
    from which every batch writes the alert table anew: late rows withdraw an alert that they answer, and a batch that
    is repeated after a stop gives the same table. Returns the alerts after all that has arrived.
    """
    folder = folder or job_folder(spark, "stream_load_volume_alerts", source)
    alerts = os.path.join(folder, "alerts")
    streams = [read_stream(spark, source, t, max_files_per_trigger).select(F.lit(t).alias("table_name"), "_ingested_at")
               for t in TABLES]
    counts = reduce(DataFrame.unionByName, streams).groupBy("table_name", F.window("_ingested_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        hours = batch.select("table_name", F.col("w.start").cast("timestamp_ntz").alias("window_start"), "rows")
        write_batch(volume_alerts(hours), alerts, batch_id)

    query = counts.writeStream.outputMode("complete").foreachBatch(handle).option(
        "checkpointLocation", os.path.join(folder, "_checkpoint")).trigger(availableNow=True).start()
    query.awaitTermination()
    batches = list_names(spark, alerts)
    if not batches:
        return spark.createDataFrame([], ALERTS)
    return spark.read.schema(ALERTS).parquet(os.path.join(alerts, batches[-1]))
