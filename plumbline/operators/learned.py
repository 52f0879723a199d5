"""Models learned from the load log: volume anomalies and failure risk.

Both are fitted with grouped aggregates, so training is one pass whose state
is a few numbers per table; scoring joins those numbers back by table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.operators.quantiles import exact_percentiles

# Scale of the median absolute deviation that makes it estimate a normal
# standard deviation.
MAD_TO_SIGMA = 1.4826


def volume_anomalies(load_log: DataFrame, max_share: float = 0.05, min_loads: int = 5,
                     threshold: float = 3.5) -> DataFrame:
    """Robust z-score of each successful load's volume on a log scale.

    Per table the model is the median of its loads' rows and the median absolute
    deviation (MAD) of log(1 + rows) around log(1 + median), both exact.
    anomaly_score = |log(1 + rows) - log(1 + median)| / (1.4826 * MAD), so a load
    farther from the median on the log scale never scores lower. A load is
    flagged when its score exceeds `threshold` and it is among the top
    `max_share` of its table's loads by score (ties kept together, never
    pushing the flagged count past the share); tables with fewer than
    `min_loads` loads flag nothing.
    """
    loads = load_log.filter((F.col("status") == "SUCCESS") & F.col("rows_loaded").isNotNull()).dropDuplicates(
        ["load_id"]).select("load_id", "table_name", "rows_loaded", F.log1p(F.col("rows_loaded").cast("double")).alias("lv"))
    med = exact_percentiles(loads, "rows_loaded", [0.5], group_cols=["table_name"]).select(
        "table_name", F.col("n").alias("loads"), F.col("p_0").alias("median_rows"), F.log1p("p_0").alias("median_lv"))
    dev = loads.join(med, "table_name").withColumn("ad", F.abs(F.col("lv") - F.col("median_lv")))
    mad = exact_percentiles(dev, "ad", [0.5], group_cols=["table_name"]).select(
        "table_name", F.col("p_0").alias("mad"))
    scored = dev.join(mad, "table_name").withColumn(
        "scale", F.greatest(F.lit(MAD_TO_SIGMA) * F.col("mad"), F.lit(1e-9))
    ).withColumn("anomaly_score", F.col("ad") / F.col("scale"))
    # Rank within a table: how many loads score at least as high. The window
    # is per table (bounded by that table's loads), ordered by score.
    w = Window.partitionBy("table_name").orderBy(F.col("anomaly_score").desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    scored = scored.withColumn("at_least", F.count(F.lit(1)).over(w))
    allowed = F.floor(F.col("loads") * F.lit(max_share))
    flag = (F.col("loads") >= min_loads) & (F.col("anomaly_score") > threshold) & (F.col("at_least") <= allowed)
    return scored.select(
        "load_id", "table_name", "rows_loaded",
        F.greatest("median_rows", F.lit(1.0)).alias("expected_rows"),
        "anomaly_score", flag.alias("is_anomaly"),
    )


def failure_risk(load_log: DataFrame, prior_strength: float = 20.0) -> DataFrame:
    """Risk that the next load of a table at an hour of day fails.

    A hierarchical empirical-Bayes rate: the global failure rate is the
    prior of each table's rate, and each table's rate is the prior of its
    per-hour rates, each shrunk with `prior_strength` pseudo-loads. Finished
    loads count (SUCCESS, PARTIAL, FAILED); RUNNING loads have no outcome.
    """
    loads = load_log.dropDuplicates(["load_id"]).filter(F.col("status").isin("SUCCESS", "PARTIAL", "FAILED")).select(
        "table_name", F.hour("started_at").alias("hour_of_day"),
        (F.col("status") == "FAILED").cast("int").alias("failed"))
    glob = loads.agg(F.avg("failed").alias("global_rate"))
    tables = loads.groupBy("table_name").agg(F.count(F.lit(1)).alias("t_n"), F.sum("failed").alias("t_f"))
    tables = tables.crossJoin(F.broadcast(glob)).withColumn(
        "table_rate", (F.col("t_f") + F.lit(prior_strength) * F.col("global_rate")) / (F.col("t_n") + F.lit(prior_strength)))
    cells = loads.groupBy("table_name", "hour_of_day").agg(
        F.count(F.lit(1)).alias("loads"), F.sum("failed").cast("long").alias("failures"))
    out = cells.join(tables.select("table_name", "table_rate"), "table_name").withColumn(
        "failure_risk",
        (F.col("failures") + F.lit(prior_strength) * F.col("table_rate")) / (F.col("loads") + F.lit(prior_strength)))
    return out.select(
        "table_name", F.col("hour_of_day").cast("int"), F.col("loads").cast("long"), "failures",
        "table_rate", "failure_risk",
        F.when(F.col("failure_risk") >= 0.5, "HIGH").when(F.col("failure_risk") >= 0.2, "MEDIUM").otherwise("LOW").alias("risk_level"),
    )
