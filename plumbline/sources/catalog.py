"""The layered catalog: raw, staging and marts namespaces under the shared folder.

Every write of a table makes a new version in a folder of its own and registers
the table on it once the version is finished. So a stopped write leaves the
table as it was, and a new session finds the last finished version whatever its
catalog remembers. Older versions stay until their owner clears them.
"""

from __future__ import annotations

import logging
import os
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.sources.storage import list_names, shared_root, touch
from plumbline.sources.tables import delivered_table, path_exists

log = logging.getLogger(__name__)

LAYERS = ("raw", "staging", "marts")
DROPPED = "-dropped"


def warehouse_root(spark: SparkSession) -> str:
    return os.path.join(shared_root(spark), "warehouse")


def create_layers(spark: SparkSession, layers=LAYERS) -> None:
    """Create the layer namespaces if absent, located in the shared folder."""
    root = warehouse_root(spark)
    for layer in layers:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{os.path.join(root, layer + '.db')}'")


def _register(spark: SparkSession, layer: str, name: str, path: str) -> DataFrame:
    create_layers(spark, [layer])
    spark.sql(f"DROP TABLE IF EXISTS {layer}.{name}")
    spark.catalog.createTable(f"{layer}.{name}", path=path, source="parquet")
    return spark.table(f"{layer}.{name}")


def write_table(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Replace `layer.name` with `df` and return the written table."""
    spark = df.sparkSession
    path = os.path.join(warehouse_root(spark), f"{layer}.db", name, f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    df.write.parquet(path)
    return _register(spark, layer, name, path)


def _last_version(spark: SparkSession, layer: str, name: str) -> str | None:
    """The folder of the last finished version of `layer.name`, unless it was dropped since."""
    folder = os.path.join(warehouse_root(spark), f"{layer}.db", name)
    for version in reversed(list_names(spark, folder)):
        if version.endswith(DROPPED):
            return None
        if path_exists(spark, os.path.join(folder, version, "_SUCCESS")):
            return os.path.join(folder, version)
    return None


def find_table(spark: SparkSession, layer: str, name: str) -> DataFrame | None:
    """The last finished version of `layer.name`, also one of an earlier session."""
    path = _last_version(spark, layer, name)
    return _register(spark, layer, name, path) if path else None


def table_folder(spark: SparkSession, layer: str, name: str) -> str:
    """Where the files of the last finished version of `layer.name` lie."""
    path = _last_version(spark, layer, name)
    if path is None:
        raise FileNotFoundError(f"{layer}.{name}")
    return path


def refresh_table(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """`layer.name` with files that were added to its folder."""
    return _register(spark, layer, name, table_folder(spark, layer, name))


def drop_table(spark: SparkSession, layer: str, name: str) -> None:
    """Drop `layer.name` for this and later sessions. A mark hides its files; they stay until their owner clears them."""
    spark.sql(f"DROP TABLE IF EXISTS {layer}.{name}")
    if _last_version(spark, layer, name):
        touch(spark, os.path.join(warehouse_root(spark), f"{layer}.db", name, f"{time.time_ns():020d}{DROPPED}"))


def load_raw_layer(spark: SparkSession, data_dir: str, tables) -> DataFrame:
    """Load each delivered table into the raw layer and report recounted rows.

    Column names are lower-cased. A table whose file is missing, or whose own
    schema lacks, renames or retypes a declared column, fails alone. The
    report has one row per table and a TOTAL row.
    """
    create_layers(spark)
    rows = []
    for name in tables:
        try:
            df = delivered_table(spark, data_dir, name)
            written = write_table(df, "raw", name)
            n = written.count()
            rows.append((name, n, n > 0))
        except Exception:  # a failed table must not stop the others
            log.exception("%s was not loaded", name)
            rows.append((name, None, False))
    total = sum(r[1] or 0 for r in rows)
    rows.append(("TOTAL", total, all(r[2] for r in rows)))
    return spark.createDataFrame(rows, "table_name string, rows_loaded long, loaded boolean")


def file_stats(df: DataFrame) -> DataFrame:
    """Row count, stored bytes and latest modification time of a file-backed table.

    Bytes are summed over the distinct files the rows came from, using the
    file metadata every parquet row carries; no column data is read.
    """
    per_file = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").groupBy(
        "file_path").agg(F.count(F.lit(1)).alias("n"), F.max("file_size").alias("size"),
                         F.max("file_modification_time").alias("mtime"))
    return per_file.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("bytes"),
        F.max("mtime").cast("timestamp_ntz").alias("last_altered"),
    )


def table_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    frames = [file_stats(df).select(F.lit(n).alias("table_name"), "row_count", "bytes", "last_altered",
                                    F.lit("BASE TABLE").alias("table_type")) for n, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), frames)


def column_defs(tables: dict[str, DataFrame]) -> DataFrame:
    """Column definitions in position order, from the schema each table has."""
    spark = next(iter(tables.values())).sparkSession
    rows = [
        (name, i + 1, f.name.lower(), f.dataType.simpleString(), bool(f.nullable))
        for name, df in tables.items() for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string, is_nullable boolean")
