"""Profiles of whole tables: counts, nulls, freshness, distributions, cardinality.

Each profile reads a table once: every per-column measure of a table is one
aggregate (partial aggregation map-side, one tiny final task), widened into
long rows with `unpivot`. Several tables become one union plan, so Spark runs
their scans in a single job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.exprs import (
    DEFAULT_AS_OF, as_of_literal, hours_crossed, percent,
)
from plumbline.operators.quantiles import exact_percentiles
from plumbline.sources.load_days import row_hash


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union of frames built alike (same columns in the same order)."""
    return reduce(lambda a, b: a.union(b), frames)


def row_count_frame(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), F.col("row_count"))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of every table, repeats and nulls included."""
    return union_all([row_count_frame(n, df) for n, df in tables.items()])


def null_counts(name: str, df: DataFrame, loaded_at: str | None = None) -> DataFrame:
    """(table_name, column_name, total_rows, null_count), one pass over the table.

    With `loaded_at` each row also has `last_loaded`, the table's latest load time.
    """
    cols = df.columns
    last = [F.max(loaded_at).alias("last_loaded")] if loaded_at else []
    wide = df.agg(
        *last,
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    return wide.select(
        F.lit(name).alias("table_name"),
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col("__total").alias("total_rows"),
                     F.col(f"n{i}").alias("null_count"), *["last_loaded"] * len(last))
            for i, c in enumerate(cols)
        ])),
    )


def null_stats(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count and percentage (rounded to 2, halves up) of every column."""
    counts = union_all([null_counts(n, df) for n, df in tables.items()])
    return counts.select(
        "table_name", "column_name", "total_rows", "null_count",
        percent("null_count", "total_rows").alias("null_pct"),
    )


def last_loaded(name: str, df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.max(column).alias("last_loaded")).select(
        F.lit(name).alias("table_name"), F.lit(column).alias("loaded_at_column"), "last_loaded")


def loaded_at_columns(tables: dict[str, DataFrame], expectations: DataFrame) -> dict[str, str]:
    """The column of each expected table that tells when its rows were loaded."""
    named = expectations.select("table_name", "loaded_at_column").where("loaded_at_column is not null").collect()
    return {r["table_name"]: r["loaded_at_column"] for r in named if r["table_name"] in tables}


def freshness(tables: dict[str, DataFrame], expectations: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Last load time and hour boundaries crossed to `as_of`, per expected table.

    The expectations list names each table's loaded-at column; its rows are
    few and fixed, so they are read on the driver to choose which columns
    each table's aggregate reads.
    """
    wanted = loaded_at_columns(tables, expectations)
    if not wanted:
        spark = expectations.sparkSession
        return spark.createDataFrame([], "table_name string, loaded_at_column string, last_loaded timestamp_ntz, hours_stale long")
    loaded = union_all([last_loaded(t, tables[t], c) for t, c in wanted.items()])
    return loaded.withColumn("hours_stale", hours_crossed("last_loaded", as_of_literal(as_of)))


def inspect_tables(tables: dict[str, DataFrame], as_of: str = DEFAULT_AS_OF, high_null_pct: float = 10.0,
                   loaded_at: str = "_ingested_at") -> DataFrame:
    """Rows, columns, columns over `high_null_pct` % nulls, staleness, per table.

    Row count, null counts and the latest load time share one aggregate.
    """
    frames = []
    for name, df in tables.items():
        cols = df.columns
        wide = df.agg(
            F.count(F.lit(1)).alias("__total"),
            F.max(loaded_at).alias("__last"),
            *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
        )
        pct = [(c, percent(F.col(f"n{cols.index(c)}"), F.col("__total"))) for c in sorted(cols)]
        high = F.filter(
            F.array(*[F.when(p > high_null_pct, F.lit(c)) for c, p in pct]),
            lambda x: x.isNotNull(),
        )
        hours = hours_crossed(F.col("__last"), as_of_literal(as_of))
        frames.append(wide.select(
            F.lit(name).alias("table_name"),
            F.col("__total").alias("row_count"),
            F.lit(len(cols)).alias("column_count"),
            high.alias("high_null_columns"),
            hours.alias("hours_stale"),
            (hours > 24).alias("is_stale"),
        ))
    return union_all(frames)


def distinct_counts(name: str, df: DataFrame) -> DataFrame:
    """Exact distinct non-null values of every column.

    Each column is grouped by itself: a narrow scan whose repeats collapse
    map-side, where one aggregate over all columns would copy every row once
    per column.
    """
    return union_all([
        df.groupBy(F.col(c).alias("__v")).agg(F.count(F.lit(1)).alias("__m")).agg(
            F.coalesce(F.sum("__m"), F.lit(0)).cast("long").alias("total_rows"),
            F.count("__v").alias("distinct_count"),
        ).select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "total_rows", "distinct_count")
        for c in df.columns
    ])


def column_cardinality(tables: dict[str, DataFrame]) -> DataFrame:
    counts = union_all([distinct_counts(n, df) for n, df in tables.items()])
    return counts.withColumn(
        "distinct_ratio", F.try_divide(F.col("distinct_count").cast("double"), F.col("total_rows").cast("double")))


def approx_distinct_profile(tables: dict[str, DataFrame], log_entries: int = 14) -> DataFrame:
    """Estimated distinct non-null values of every column, from one scan per table.

    A theta sketch of 2^`log_entries` hashes is exact until it is full; beyond
    that its standard error is 2^(-`log_entries` / 2), under 1 % here.
    """
    frames = []
    for name, df in tables.items():
        cols = df.columns
        # The sketch takes few types and skips empty strings, so it is fed hashes.
        hashes = [F.when(F.col(c).isNotNull(), F.xxhash64(c)) for c in cols]
        wide = df.agg(
            F.count(F.lit(1)).alias("__total"),
            *[F.theta_sketch_estimate(F.theta_sketch_agg(h, log_entries)).alias(f"a{i}") for i, h in enumerate(hashes)],
        )
        frames.append(wide.select(
            F.lit(name).alias("table_name"),
            F.inline(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col("__total").alias("total_rows"),
                         F.col(f"a{i}").cast("long").alias("approx_distinct"))
                for i, c in enumerate(cols)
            ])),
        ))
    return union_all(frames)


def duplicate_report(name: str, df: DataFrame) -> DataFrame:
    """Exact repeated rows and repeated values of the first column.

    Equal rows are grouped (distinct rows with their multiplicity), those by
    key, and the keys are summed up: one scan. Both groupings combine
    map-side, so many rows with one key or none never meet in one task.
    Rows are told apart by their key and 128 bits of hashes, so the shuffle
    moves those instead of whole rows. Two different rows among a trillion
    share them with a chance of about 1e-15.
    """
    key = df.columns[0]
    hashes = df.select(F.col(key).alias("__k"), row_hash(df).alias("__a"), row_hash(df, F.lit(1)).alias("__b"))
    distinct_rows = hashes.groupBy("__k", "__a", "__b").agg(F.count(F.lit(1)).alias("__m"))
    per_key = distinct_rows.groupBy("__k").agg(
        F.sum("__m").alias("rows"), F.count(F.lit(1)).alias("variants"))
    is_key = F.col("__k").isNotNull()

    def total(value):
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    return per_key.agg(
        total("rows").alias("total_rows"),
        total("variants").alias("distinct_rows"),
        total(F.when(~is_key, F.col("rows"))).alias("null_keys"),
        F.count_if(is_key & (F.col("rows") > 1)).alias("repeated_keys"),
        F.count_if(is_key & (F.col("variants") > 1)).alias("conflicting_keys"),
    ).select(
        F.lit(name).alias("table_name"), "total_rows", "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
        F.lit(key).alias("key_column"), "null_keys", "repeated_keys", "conflicting_keys",
    )


def duplicate_reports(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([duplicate_report(n, df) for n, df in tables.items()])


STAT_COLUMNS = ["value_count", "min_val", "max_val", "avg_val", "stddev_val", "p50", "p95", "p99"]


def column_stats(name: str, df: DataFrame, column: str) -> DataFrame:
    """Count, min, max, mean, sample stddev and exact p50/p95/p99 of non-null values."""
    v = F.col("_v")
    stats = exact_percentiles(
        df.select(F.col(column).cast("double").alias("_v")), "_v", [0.5, 0.95, 0.99],
        extra_aggs=[F.min(v).alias("min_val"), F.max(v).alias("max_val"), F.avg(v).alias("avg_val"),
                    F.stddev_samp(v).alias("stddev_val")],
    )
    return stats.select(
        F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
        F.col("n").alias("value_count"), "min_val", "max_val", "avg_val", "stddev_val",
        F.col("p_0").alias("p50"), F.col("p_1").alias("p95"), F.col("p_2").alias("p99"),
    )


def approx_column_stats(name: str, df: DataFrame, column: str, accuracy: int = 10_000) -> DataFrame:
    """As `column_stats`, percentiles from one sketch pass (rank error <= 1/accuracy)."""
    v = F.col(column).cast("double")
    nn = df.select(v.alias("_v")).filter(F.col("_v").isNotNull())
    agg = nn.agg(
        F.count(F.lit(1)).alias("value_count"),
        F.min("_v").alias("min_val"), F.max("_v").alias("max_val"), F.avg("_v").alias("avg_val"),
        F.stddev_samp("_v").alias("stddev_val"),
        F.percentile_approx("_v", [0.5, 0.95, 0.99], accuracy).alias("_p"),
    )
    return agg.select(
        F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
        "value_count", "min_val", "max_val", "avg_val", "stddev_val",
        F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"), F.col("_p")[2].alias("p99"),
    )
