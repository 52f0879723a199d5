"""Intermediate tables in the cluster's shared folder, and gapless numbering.

A staged table cuts the lineage of an iterative job and is read back from
storage after an executor is lost, instead of being computed again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.sources.storage import shared_root


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh folder under the shared root and return the written table.

    The folder stays as long as results may be read from it; whoever owns the
    shared folder clears `staged/` when no job runs.
    """
    path = f"{shared_root(df.sparkSession)}/staged/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, groups: list[str], order: list[str], name: str) -> DataFrame:
    """Add `name`: 0, 1, 2, ... without gaps inside each group.

    A group is dealt into as many parts as the session has shuffle partitions
    and numbered part by part, so a group holding most rows is never sorted in
    one task. `df` is read twice; pass a staged table if it is costly.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = dealt.groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
        F.col("_part").alias("_p"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
    )
    same = F.col("_part") == F.col("_p")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    inside = Window.partitionBy(*groups, "_part").orderBy(*order)
    return (
        dealt.join(starts, same)
        .withColumn(name, F.col("_start") + F.row_number().over(inside) - 1)
        .select(*df.columns, name)
    )


def ranked(df: DataFrame, groups: list[str], order: list[str | Column], name: str, size: str) -> DataFrame:
    """Add `name`, each row's place in `order` within its group from 0, and `size`, the group's rows.

    Rows are sorted in ranges over all tasks, so a group that holds most of them spreads over
    many. Only the number of rows of each group in each range is summed up. `df` is read twice,
    once to find the ranges; pass a staged table if it is costly.
    """
    by = [*map(F.col, groups), *[F.col(o) if isinstance(o, str) else o for o in order]]
    placed = staged(df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id()),
                    "ranked")
    part = F.shiftright("_at", 33)
    counts = placed.groupBy(*groups, part.alias("_part")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*groups)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], F.col("_part"),
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias(size))
    same = part == F.col("_part")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return placed.join(starts, same).withColumn(name, F.col("_at") + F.col("_shift")).select(*df.columns, name, size)
