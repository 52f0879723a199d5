"""Exact continuous percentiles without gathering a column into one task.

Spark's exact `percentile` keeps every distinct value of a group in one
aggregation buffer. Here the exact answer comes in two bounded passes:

1. `percentile_approx` brackets each wanted rank: the values at ranks
   q - d and q + d (d a few times the sketch's rank error).
2. One aggregate counts the values below, equal to each end of the bracket,
   and collects only the values strictly inside it, which are at most about
   4 n / accuracy, however skewed the column is. A group of at most
   `accuracy` values is bracketed from its min to its max instead. The exact order statistics
   are then read off that short sorted list.

Percentiles interpolate linearly between the closest ranks, positions
h = q * (n - 1), as SQL `percentile_cont` does.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ACCURACY = 1_000_000
MIN_ACCURACY = 10_000
# Wanted number of values collected per bracket.
BRACKET_TARGET = 4_000


def accuracy_for(rows: int) -> int:
    """Sketch accuracy that keeps each bracket near BRACKET_TARGET values."""
    want = math.ceil(4 * max(rows, 1) / BRACKET_TARGET)
    return int(min(MAX_ACCURACY, max(MIN_ACCURACY, want)))


def _pick(sorted_inner: Column, n_below: Column, n_lo: Column, n_hi: Column, lo: Column, hi: Column, rank: Column) -> Column:
    """Value at 0-based rank among the sorted values in [lo, hi].

    The list is lo repeated n_lo times, then the inner values, then hi
    repeated n_hi times; ranks are offset by n_below.
    """
    p = rank - n_below
    inner_n = F.size(sorted_inner).cast("long")
    return (
        F.when(p < n_lo, lo)
        .when(p < n_lo + inner_n, F.element_at(sorted_inner, (p - n_lo + 1).cast("int")))
        .otherwise(hi)
    )


def exact_percentiles(
    df: DataFrame,
    value: str,
    qs: list[float],
    group_cols: list[str] | None = None,
    rows_hint: int | None = None,
    extra_aggs: list[Column] | None = None,
    second_aggs: list[Column] | None = None,
) -> DataFrame:
    """Exact percentiles of non-null `value`, per group.

    Returns group columns, `n` (non-null values), any `extra_aggs` over the
    values `_v`, any `second_aggs` (over `_v` and the results of `extra_aggs`),
    and one column `p_<i>` per entry of `qs` (null when a group has no values).
    """
    group_cols = list(group_cols or [])
    v = F.col(value).cast("double")
    src = df.select(*group_cols, v.alias("_v")).filter(F.col("_v").isNotNull())
    if rows_hint is None:
        rows_hint = src.count()
    acc = accuracy_for(rows_hint)
    d = 2.0 / acc
    probes: list[float] = []
    for q in qs:
        probes += [max(0.0, q - d), min(1.0, q + d)]
    first = src.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", probes, acc).alias("_b"),
        F.min("_v").alias("_mn"),
        F.max("_v").alias("_mx"),
        *(extra_aggs or []),
    )
    # A group of at most `acc` values is bracketed whole (min to max): the
    # sketch's rank margin only covers the wanted rank once n exceeds acc.
    small = F.col("n") <= acc
    carried = [c for c in first.columns if c not in (*group_cols, "_b", "_mn", "_mx")]
    bounds = first.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group_cols)], *carried,
        *[F.when(small, F.col("_mn")).otherwise(F.col("_b")[2 * i]).alias(f"_lo{i}") for i in range(len(qs))],
        *[F.when(small, F.col("_mx")).otherwise(F.col("_b")[2 * i + 1]).alias(f"_hi{i}") for i in range(len(qs))],
    )
    # The bounds table has one row per group; AQE broadcasts it when small.
    if group_cols:
        same = reduce(and_, [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group_cols)])
        joined = src.join(bounds, same)
    else:
        joined = src.crossJoin(F.broadcast(bounds))
    aggs = [F.first(c).alias(c) for c in carried if c != "n"] + list(second_aggs or [])
    kept = [*group_cols, *carried]
    for i in range(len(qs)):
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        x = F.col("_v")
        aggs += [
            F.count_if(x < lo).alias(f"_nb{i}"),
            F.count_if(x == lo).alias(f"_nl{i}"),
            F.count_if((x == hi) & (hi > lo)).alias(f"_nh{i}"),
            F.collect_list(F.when((x > lo) & (x < hi), x)).alias(f"_in{i}"),
            F.first(lo).alias(f"_lo{i}"),
            F.first(hi).alias(f"_hi{i}"),
        ]
    out = joined.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), *aggs)
    kept += [c for c in out.columns if c not in kept and not c.startswith("_")]
    cols = []
    for i, q in enumerate(qs):
        n = F.col("n")
        h = F.lit(q) * (n - 1).cast("double")
        k1 = F.floor(h).cast("long")
        k2 = F.ceil(h).cast("long")
        s = F.array_sort(F.col(f"_in{i}"))
        args = (F.col(f"_nb{i}"), F.col(f"_nl{i}"), F.col(f"_nh{i}"), F.col(f"_lo{i}"), F.col(f"_hi{i}"))
        v1 = _pick(s, *args, k1)
        v2 = _pick(s, *args, k2)
        val = F.when(n > 0, v1 + (h - k1.cast("double")) * (v2 - v1))
        cols.append(val.alias(f"p_{i}"))
    return out.select(*kept, *cols)
