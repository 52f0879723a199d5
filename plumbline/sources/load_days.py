"""Rows and checksum of each load day of a delivered table, kept between runs.

A load is all rows with the same date in the load-time column. Its number of rows and the
sum of their hashes tell whether it is new or has changed. Both are sums over files, so
they are kept per file, and a run reads only files that are new or were written again.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.sources.storage import list_names
from plumbline.sources.tables import path_exists

FILE = ["path", "length", "modified"]
FILE_DAYS = "path string, length long, modified timestamp, load_day date, n long, checksum decimal(38,0)"


def row_hash(df: DataFrame, *first: Column) -> Column:
    """Hash of a whole row; a hash of values alone passes over nulls, so their places are hashed too.

    Values hashed `first` give another hash of the same row, independent of the one without them.
    """
    return F.xxhash64(*first, *df.columns, *[F.col(c).isNull() for c in df.columns])


def plain_path(path: str) -> Column:
    """A file's path without its file system, and decoded, since Spark writes it in more than one way."""
    bare = F.regexp_replace(path, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.coalesce(F.try_url_decode(F.replace(bare, F.lit("+"), F.lit("%2B"))), bare)


def write_version(df: DataFrame, folder: str) -> None:
    """Keep `df` as the newest version in `folder`; a stopped write leaves the one before."""
    df.write.parquet(os.path.join(folder, f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"))


def last_version(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The newest finished version in `folder`, empty if there is none."""
    for name in reversed(list_names(spark, folder)):
        if path_exists(spark, os.path.join(folder, name, "_SUCCESS")):
            return spark.read.schema(schema).parquet(os.path.join(folder, name))
    return spark.createDataFrame([], schema)


def file_days(table: DataFrame, path: str, folder: str, day_column: str = "_ingested_at") -> DataFrame:
    """Rows and checksum of every load day in every file under `path`, which `table` reads.

    What earlier runs found out is taken from `folder` and kept there. The list of files
    comes to the driver, as it does for every read of the table.
    """
    spark = table.sparkSession
    files = spark.read.format("binaryFile").load(path).select("path", "length", F.col("modificationTime").alias("modified"))
    before = last_version(spark, folder, FILE_DAYS)
    new = [r.path for r in files.join(before.select(*FILE).distinct(), FILE, "left_anti").collect()]
    gone = not before.join(files, FILE, "left_anti").isEmpty()
    if not new and not gone:
        return before
    found = before.join(files, FILE, "left_semi").select(*before.columns)
    if new:
        rows = spark.read.schema(table.schema).parquet(*new)
        counted = rows.select(F.col("_metadata.file_path").alias("_file"), F.to_date(day_column).alias("load_day"),
                              row_hash(rows).cast("decimal(20,0)").alias("_hash"))
        counted = counted.groupBy("_file", "load_day").agg(F.count(F.lit(1)).alias("n"), F.sum("_hash").alias("checksum"))
        listed = files.where(F.col("path").isin(new)).select("*", plain_path("path").alias("_plain"))
        found = found.unionByName(counted.join(listed, plain_path("_file") == F.col("_plain")).select(
            *FILE, "load_day", "n", F.col("checksum").cast("decimal(38,0)").alias("checksum")))
    write_version(found, folder)
    return last_version(spark, folder, FILE_DAYS)


def of_days(df: DataFrame, days: list, day_column: str = "_ingested_at") -> DataFrame:
    """The rows of these load days; None stands for rows without a load time."""
    known = sorted(d for d in days if d is not None)
    at = F.col(day_column)
    # The range lets the scan pass over files and row groups of other days.
    within = F.to_date(at).isin(known) & (at >= F.lit(known[0])) & (at < F.date_add(F.lit(known[-1]), 1)) if known else F.lit(False)
    return df.where(within | at.isNull() if None in days else within)


def load_days(table: DataFrame, path: str, folder: str) -> DataFrame:
    """`load_day`, `n` and `checksum` of every load day; rows without a load time are a day of their own."""
    return file_days(table, path, folder).groupBy("load_day").agg(
        F.sum("n").alias("n"), F.sum("checksum").cast("decimal(38,0)").alias("checksum"))
