"""Exactly-once table sinks for `foreachBatch`.

A micro-batch is written to its own folder named by its batch id, replacing
that folder whole. When a query restarts after a stop, Spark replays the last
uncommitted batch with the same id and the same rows, so the replay
overwrites its own earlier attempt and nothing is lost or doubled.

A keyed table is the set of such batch folders read back as one table,
keeping the latest row per key (by an ordering column, then by batch id).
Plain append tables are read back whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.sources.tables import path_exists


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id:012d}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows as its own folder (replacing an earlier attempt)."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_appended(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All rows written under `root`, without the batch column."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema + ", batch long").parquet(root).drop("batch")


def read_keyed(spark: SparkSession, root: str, schema: str, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """Latest row per key across all batches: greatest `order` columns, then batch id."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema + ", batch long").parquet(root)
    cols = [c for c in df.columns if c != "batch"]
    rest = [c for c in cols if c not in keys]
    rank = F.struct(*[F.col(c) for c in (order or [])], F.col("batch"), *[F.col(c) for c in rest])
    g = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in rest]), rank).alias("__v"))
    return g.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in rest]).select(*cols)


def run_available(stream: DataFrame, checkpoint: str, handler, name: str | None = None) -> None:
    """Process everything available now through `handler`, checkpointed, then stop."""
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    q = w.start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()
