"""Detectors: null spikes, staleness, row-ratio fanout or loss, outliers, skew, orphans.

Each detector is a thin grading step over a profile; thresholds are keyword
arguments. Comparisons use the rounded metric, as the graded reports show it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.exprs import (
    DEFAULT_AS_OF, as_of_literal, hours_crossed, null_spike_severity, percent,
    ratio_half_even, round_half_even, round_half_up, staleness_severity,
)
from plumbline.operators.profile import null_counts, union_all
from plumbline.operators.quantiles import exact_percentiles


def null_anomalies(tables: dict[str, DataFrame], warn: float = 5.0, critical: float = 20.0) -> DataFrame:
    """Columns whose rounded null share exceeds `warn` percent."""
    return grade_nulls(union_all([null_counts(n, df) for n, df in tables.items()]), warn, critical)


def grade_nulls(counts: DataFrame, warn: float = 5.0, critical: float = 20.0) -> DataFrame:
    """The columns of a null count whose rounded share exceeds `warn` percent."""
    pct = F.coalesce(percent("null_count", "total_rows"), F.lit(0.0))
    graded = counts.withColumn("null_pct", pct).filter(F.col("null_pct") > warn)
    affected = F.bround(
        F.col("total_rows").cast("decimal(20,0)") * F.col("null_pct").cast("decimal(7,2)") / F.lit(100), 0
    ).cast("long")
    return graded.select(
        "table_name", "column_name", "total_rows", "null_count", "null_pct",
        F.when(F.col("null_pct") > critical, "CRITICAL").otherwise("WARNING").alias("severity"),
        affected.alias("affected_rows"),
    )


def staleness(fresh: DataFrame, warn: int = 24, critical: int = 48) -> DataFrame:
    """Grade a freshness report (table_name, last_loaded, hours_stale)."""
    hours = F.coalesce(F.col("hours_stale"), F.lit(0)).cast("long")
    return fresh.select(
        "table_name", "last_loaded", hours.alias("hours_stale"),
        (hours > warn).alias("is_stale"),
        staleness_severity(hours, warn, critical).alias("severity"),
    )


def grade_ratio(source_rows, derived_rows, fanout: float = 1.5, fanout_critical: float = 3.0,
                loss: float = 0.5, loss_critical: float = 0.1):
    """(ratio, anomaly_type, severity) columns for a pair of row counts."""
    ratio = ratio_half_even(derived_rows, source_rows)
    zero = F.col(source_rows) == 0 if isinstance(source_rows, str) else source_rows == 0
    anomaly = (
        F.when(zero, "ERROR").when(ratio > fanout, "FANOUT").when(ratio < loss, "DATA_LOSS")
    )
    severity = (
        F.when(zero, "ERROR")
        .when(ratio > fanout, F.when(ratio > fanout_critical, "CRITICAL").otherwise("WARNING"))
        .when(ratio < loss, F.when(ratio < loss_critical, "CRITICAL").otherwise("WARNING"))
        .otherwise("OK")
    )
    return F.when(~zero, ratio), anomaly, severity


def row_ratio(pairs: list[tuple[str, str]], counts: DataFrame) -> DataFrame:
    """Graded row ratio of each (source, derived) pair, from a row-count table."""
    spark = counts.sparkSession
    p = spark.createDataFrame(pairs, "source_table string, derived_table string")
    s = counts.select(F.col("table_name").alias("source_table"), F.col("row_count").alias("source_rows"))
    d = counts.select(F.col("table_name").alias("derived_table"), F.col("row_count").alias("derived_rows"))
    # The count table has one row per table: both joins are against a handful of rows.
    j = p.join(F.broadcast(s), "source_table").join(F.broadcast(d), "derived_table")
    ratio, anomaly, severity = grade_ratio(F.col("source_rows"), F.col("derived_rows"))
    return j.select(
        "source_table", "derived_table", "source_rows", "derived_rows",
        ratio.alias("ratio"), anomaly.alias("anomaly_type"), severity.alias("severity"),
    )


def outlier_report(name: str, df: DataFrame, column: str, sigmas: float = 5.0, ratio_limit: float = 50.0) -> DataFrame:
    """Distribution, count beyond `sigmas` standard deviations and max/median ratio.

    The pass that picks the exact percentiles also counts the outliers, against the
    mean and standard deviation found by the pass before it.
    """
    v = F.col("_v")
    stats = exact_percentiles(
        df.select(F.col(column).cast("double").alias("_v")), "_v", [0.5, 0.95, 0.99],
        extra_aggs=[F.min(v).alias("min_val"), F.max(v).alias("max_val"),
                    F.avg(v).alias("avg"), F.stddev_samp(v).alias("sd")],
        second_aggs=[F.count_if(F.abs(v - F.col("avg")) > F.lit(sigmas) * F.col("sd")).alias("outlier_count")],
    )
    med = F.col("p_0")
    ratio = F.when((med > 0), round_half_up(F.col("max_val") / med, 1)).otherwise(F.lit(0.0))
    out = stats.select(
        F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
        F.col("n").alias("total_rows"), "min_val", "max_val",
        round_half_up("avg", 2).alias("avg_val"), round_half_up("sd", 2).alias("stddev_val"),
        med.alias("median_val"), F.col("p_1").alias("p95_val"), F.col("p_2").alias("p99_val"),
        F.col("outlier_count").cast("long").alias("outlier_count"),
        ratio.alias("max_to_median_ratio"),
    )
    anomaly = (F.col("outlier_count") > 0) | (F.col("max_to_median_ratio") > ratio_limit)
    return out.withColumn("has_anomaly", anomaly).withColumn(
        "severity", F.when(anomaly, "CRITICAL").otherwise("OK"))


def null_rate_by_load_day(name: str, df: DataFrame, column: str, loaded_at: str = "_ingested_at") -> DataFrame:
    """Null share of a column per load day, graded like null spikes."""
    g = df.groupBy(F.to_date(F.col(loaded_at)).alias("load_date")).agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col(column).isNull()).alias("null_rows"))
    pct = percent("null_rows", "total_rows")
    return g.select(
        F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "load_date",
        "total_rows", "null_rows", pct.alias("null_pct"), null_spike_severity(pct).alias("severity"),
    )


def key_skew(name: str, df: DataFrame, columns: list[str], min_share: float = 0.01) -> DataFrame:
    """Exact per-key row counts holding at least `min_share` of the table's rows.

    Each key column is a grouped count with map-side partial aggregation, so
    a hot key is combined in every task before the shuffle.
    """
    total = df.agg(F.count(F.lit(1)).alias("__n"))
    frames = []
    for c in columns:
        g = df.filter(F.col(c).isNotNull()).groupBy(F.col(c).alias("key_value")).agg(
            F.count(F.lit(1)).alias("row_count"))
        frames.append(g.crossJoin(F.broadcast(total)).filter(F.col("row_count") >= F.lit(min_share) * F.col("__n"))
                      .select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                              F.col("key_value").cast("long"), "row_count",
                              (F.col("row_count") / F.col("__n")).alias("share")))
    return union_all(frames)


def orphan_keys(child_name: str, child: DataFrame, child_key: str,
                parent_name: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows of `child` whose non-null key has no row in `parent`.

    Parent keys are made distinct first, then an anti join; Spark broadcasts
    the parent key set only when its measured size is under the broadcast
    threshold, else sort-merges (with AQE splitting skewed child keys).
    """
    keys = parent.select(F.col(parent_key).alias("__k")).filter(F.col("__k").isNotNull()).distinct()
    c = child.select(F.col(child_key).alias("__c"))
    totals = c.agg(F.count(F.lit(1)).alias("child_rows"), F.count_if(F.col("__c").isNull()).alias("null_keys"))
    orphans = c.filter(F.col("__c").isNotNull()).join(keys, F.col("__c") == F.col("__k"), "left_anti")
    per_key = orphans.groupBy("__c").agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_keys"))
    return totals.crossJoin(per_key).select(
        F.lit(f"{child_name}.{child_key}").alias("child"), F.lit(f"{parent_name}.{parent_key}").alias("parent"),
        "child_rows", "null_keys", "orphan_rows", "orphan_keys")


def load_staleness(load_log: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per table: last successful load, hours since, failures since, graded."""
    # Repeated rows share a load_id: the max and the distinct count below
    # are unaffected by them, so no dedupe shuffle is needed.
    loads = load_log
    last = loads.groupBy("table_name").agg(
        F.max(F.when((F.col("status") == "SUCCESS"), F.col("finished_at"))).alias("last_success"))
    failed = loads.filter(F.col("status") == "FAILED").select("table_name", "load_id", "started_at")
    since = (
        failed.join(last, "table_name")
        .filter(F.col("last_success").isNull() | (F.col("started_at") > F.col("last_success")))
        .groupBy("table_name").agg(F.count_distinct("load_id").alias("failures_since"))
    )
    hours = hours_crossed("last_success", as_of_literal(as_of))
    out = last.join(since, "table_name", "left").select(
        "table_name", "last_success", hours.alias("hours_stale"),
        F.coalesce(F.col("failures_since"), F.lit(0)).cast("long").alias("failures_since"),
    )
    return out.withColumn("severity", F.when(
        F.col("last_success").isNull() | (F.col("hours_stale") > 48), "CRITICAL"
    ).when(F.col("hours_stale") > 24, "WARNING").otherwise("OK"))
