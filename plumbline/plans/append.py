"""Appending delivered rows to the tables of the raw layer, load day by load day.

A table that the raw layer already has gets only what it lacks: whole load days, and of
days that have grown the rows delivered since. Which rows those are follows from comparing
contents, so a stopped run needs no clearing up: the next one appends what is still missing.
"""

from __future__ import annotations

import logging
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbline.sources.catalog import find_table, refresh_table, table_folder, write_table
from plumbline.sources.load_days import load_days, of_days
from plumbline.sources.storage import job_folder
from plumbline.sources.tables import RAW_TABLES, delivered_table, table_path

log = logging.getLogger(__name__)

ROWS_AT_ONCE = 500_000_000
REPORT = "table_name string, load_date date, rows_appended long, rows_total long"


def _together(days: list[tuple], most: int) -> list[list]:
    """Neighbouring days (day, rows) in order, as many at once as hold at most `most` rows."""
    groups, held = [], most + 1
    for day, n in days:
        if held + n > most:
            groups.append([])
            held = 0
        groups[-1].append(day)
        held += n
    return groups


def append_loads(spark: SparkSession, data_dir: str, name: str, rows_at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """Bring `raw.<name>` up to date with the delivered table and return it.

    Load days are appended in the order of their dates, at most `rows_at_once` rows (but a
    whole day) in one write. A table that holds other rows than the delivered ones, since it was
    repaired or loaded from elsewhere, is written anew.
    """
    delivered = delivered_table(spark, data_dir, name)
    current = find_table(spark, "raw", name)
    if current is None:
        current = write_table(delivered.limit(0), "raw", name)
    folder = table_folder(spark, "raw", name)
    known = job_folder(spark, "load_days", table_path(data_dir, name))
    came = load_days(delivered, table_path(data_dir, name), os.path.join(known, "delivered"))
    held = load_days(current, folder, os.path.join(known, "held"))
    # One row per load day: bounded by the calendar.
    days = came.select("load_day", F.col("n").alias("came"), F.col("checksum").alias("is")).join(
        held.select(F.col("load_day").alias("_day"), F.col("n").alias("held"), F.col("checksum").alias("was")),
        F.col("load_day").eqNullSafe(F.col("_day")), "full").where("came is null or held is null or came != held or is != was")
    days = sorted(days.collect(), key=lambda r: (r.load_day is not None, r.load_day))
    grown = [r.load_day for r in days if r.held is not None]
    if grown:
        more = of_days(delivered, grown).exceptAll(of_days(current, grown))
        if any(r.came is None for r in days) or sum(r.came - r.held for r in days if r.held is not None) != more.count():
            log.warning("raw.%s holds rows that were not delivered and is written anew", name)
            return write_table(delivered, "raw", name)
    new = {r.load_day for r in days}.difference(grown)
    for some in _together([(r.load_day, r.came) for r in days], rows_at_once):
        parts = [of_days(delivered, [d for d in some if d in new])] if new.intersection(some) else []
        old = [d for d in some if d not in new]
        if old:
            parts.append(of_days(delivered, old).exceptAll(of_days(current, old)))
        reduce(DataFrame.unionByName, parts).write.mode("append").parquet(folder)
        current = refresh_table(spark, "raw", name)
    return current


def append_raw_loads(spark: SparkSession, data_dir: str, tables=RAW_TABLES) -> DataFrame:
    """Append new loads to every raw-layer table and report the rows of each load, counted in what was written.

    A table that can't be read or written is left out of the report and stops no other.
    """
    reports = [spark.createDataFrame([], REPORT)]
    for name in tables:
        try:
            written = append_loads(spark, data_dir, name)
        except Exception:  # a failed table must not stop the others
            log.exception("%s was not appended", name)
            continue
        so_far = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        days = written.groupBy(F.to_date("_ingested_at").alias("load_date")).agg(F.count(F.lit(1)).alias("rows_appended"))
        reports.append(days.select(F.lit(name).alias("table_name"), "load_date", "rows_appended",
                                   F.sum("rows_appended").over(so_far).alias("rows_total")))
    return reduce(DataFrame.unionByName, reports)
