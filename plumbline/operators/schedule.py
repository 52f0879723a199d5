"""Earliest times in a graph of groups without cycles: rebuild waves and the critical path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def earliest_times(groups: DataFrame, between: DataFrame) -> DataFrame:
    """`group_id`, `starts` and `ends`, if each group takes its `seconds` and waits for all that feed it.

    Each step takes the groups that none of those left feeds, so there are as many steps as the
    longest chain has groups. `between` holds the edges as `src`, `dst`.
    """
    left = groups.select("group_id", F.col("seconds").cast("long").alias("seconds"), F.lit(0).cast("long").alias("starts")).checkpoint()
    edges = between.select("src", "dst").checkpoint()
    done = left.select("group_id", "starts", F.col("seconds").alias("ends")).limit(0)
    while not left.isEmpty():
        fed = edges.select(F.col("dst").alias("group_id")).distinct()
        ready = left.join(fed, "group_id", "left_anti").select("group_id", "starts", (F.col("starts") + F.col("seconds")).alias("ends")).checkpoint()
        if ready.isEmpty():
            raise ValueError("the graph of groups has a cycle")
        done = done.unionByName(ready)
        passed = edges.join(ready.select(F.col("group_id").alias("src"), "ends"), "src").groupBy(
            F.col("dst").alias("group_id")).agg(F.max("ends").alias("_at"))
        left = left.join(ready, "group_id", "left_anti").join(passed, "group_id", "left").select(
            "group_id", "seconds", F.greatest("starts", F.coalesce("_at", F.lit(0))).alias("starts")).checkpoint()
        edges = edges.join(ready.select(F.col("group_id").alias("src")), "src", "left_anti").select("src", "dst").checkpoint()
    return done


def critical_path(groups: DataFrame, between: DataFrame) -> DataFrame:
    """`group_id`, `starts`, `ends` and `slack`: how much longer a group could take without delaying the end of all."""
    times = earliest_times(groups, between)
    # The same search against the edges: what a group and all that waits for it take at least.
    rest = earliest_times(groups, between.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    total = times.agg(F.max("ends").alias("total"))
    return times.join(rest.select("group_id", F.col("ends").alias("_rest")), "group_id").crossJoin(F.broadcast(total)).select(
        "group_id", "starts", "ends", (F.col("total") - F.col("starts") - F.col("_rest")).alias("slack"))
