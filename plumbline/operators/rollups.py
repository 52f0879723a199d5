"""Roll-ups of the quality metadata: findings, diagnosis call logs, load logs.

Repeated log rows are exact copies sharing their id, so every roll-up counts
distinct ids or drops copies by id before summing; all are grouped aggregates
with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.exprs import elapsed_seconds, norm_severity, percent, token_cost
from plumbline.operators.quantiles import exact_percentiles


def distinct_findings(findings: DataFrame) -> DataFrame:
    return findings.dropDuplicates(["finding_id"])


def findings_summary(findings: DataFrame) -> DataFrame:
    sev = norm_severity("severity")
    return findings.agg(
        F.count_distinct("finding_id").alias("total_findings"),
        F.count_distinct(F.when(sev == "CRITICAL", F.col("finding_id"))).alias("critical"),
        F.count_distinct(F.when(sev == "WARNING", F.col("finding_id"))).alias("warning"),
    )


def findings_by_severity(findings: DataFrame) -> DataFrame:
    sev = F.coalesce(norm_severity("severity"), F.lit("UNKNOWN"))
    return distinct_findings(findings).groupBy(sev.alias("severity")).agg(
        F.count(F.lit(1)).alias("finding_count"))


def affected_by_type(findings: DataFrame) -> DataFrame:
    sev = F.coalesce(norm_severity("severity"), F.lit("UNKNOWN"))
    return distinct_findings(findings).groupBy("check_type", sev.alias("severity")).agg(
        F.count(F.lit(1)).alias("finding_count"),
        F.coalesce(F.sum("affected_rows"), F.lit(0)).cast("long").alias("affected_rows"))


def distinct_calls(calls: DataFrame) -> DataFrame:
    return calls.dropDuplicates(["call_id"])


def call_cost(calls: DataFrame) -> DataFrame:
    llm = distinct_calls(calls.filter(F.col("kind") == "llm"))
    return llm.select("call_id", "run_id", "input_tokens", "output_tokens",
                      token_cost("input_tokens", "output_tokens").alias("cost_usd"))


def run_totals(calls: DataFrame) -> DataFrame:
    """Per run: call counts by kind and token totals over llm calls (calls deduplicated)."""
    is_llm = F.col("kind") == "llm"
    g = calls.groupBy("run_id").agg(
        F.count_if(is_llm).alias("llm_calls"),
        F.count_if(F.col("kind") == "tool").alias("tool_calls"),
        F.coalesce(F.sum(F.when(is_llm, F.col("input_tokens"))), F.lit(0)).cast("long").alias("input_tokens"),
        F.coalesce(F.sum(F.when(is_llm, F.col("output_tokens"))), F.lit(0)).cast("long").alias("output_tokens"),
        F.min("started_at").alias("started_at"),
        F.greatest(F.max("ended_at"), F.max("started_at")).alias("__end"),
        F.count_if(F.col("status") != "ok").alias("errors"),
        F.max("_received_at").alias("last_received"),
    )
    return g.withColumn("cost_usd", token_cost("input_tokens", "output_tokens"))


def run_rollup(calls: DataFrame, findings: DataFrame) -> DataFrame:
    t = run_totals(distinct_calls(calls))
    f = findings.groupBy("run_id").agg(F.count_distinct("finding_id").alias("findings"))
    return t.join(f, "run_id", "left").select(
        "run_id", "llm_calls", "tool_calls", "input_tokens", "output_tokens", "cost_usd", "started_at",
        elapsed_seconds("started_at", "__end").alias("elapsed_s"),
        F.col("errors").cast("long"), F.coalesce("findings", F.lit(0)).cast("long").alias("findings"),
    )


def tool_usage(calls: DataFrame) -> DataFrame:
    """Per tool: calls, failures, and duration statistics with an exact p95."""
    tools = distinct_calls(calls.filter(F.col("kind") == "tool"))
    counts = tools.groupBy("tool_name").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("status") != "ok").alias("failed"))
    dur = elapsed_seconds("started_at", "ended_at")
    durations = tools.filter(F.col("ended_at").isNotNull() & (F.col("ended_at") >= F.col("started_at"))).select(
        "tool_name", dur.alias("d"))
    # Null tool names form their own group: carry them through the joins with a marker.
    durations = durations.withColumn("__g", F.coalesce(F.col("tool_name"), F.lit("\u0000null")))
    stats = exact_percentiles(durations, "d", [0.95], group_cols=["__g"],
                              extra_aggs=[F.avg("_v").alias("avg_s"), F.max("_v").alias("max_s")])
    counts = counts.withColumn("__g", F.coalesce(F.col("tool_name"), F.lit("\u0000null")))
    return counts.join(stats, "__g", "left").select(
        "tool_name", "calls", "failed", percent("failed", "calls").alias("fail_pct"),
        "avg_s", "max_s", F.col("p_0").alias("p95_s"))


def daily_token_spend(calls: DataFrame) -> DataFrame:
    per_call = distinct_calls(calls.filter(F.col("kind") == "llm")).select(
        F.to_date("started_at").alias("day"), "model",
        F.coalesce("input_tokens", F.lit(0)).alias("i"), F.coalesce("output_tokens", F.lit(0)).alias("o"),
        token_cost("input_tokens", "output_tokens").cast("decimal(20,6)").alias("c"))
    return per_call.groupBy("day", "model").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("i").cast("long").alias("input_tokens"),
        F.sum("o").cast("long").alias("output_tokens"), F.sum("c").cast("double").alias("cost_usd"))


def distinct_loads(load_log: DataFrame) -> DataFrame:
    return load_log.dropDuplicates(["load_id"])


def load_history(load_log: DataFrame) -> DataFrame:
    s = F.col("status")
    g = distinct_loads(load_log).groupBy("layer", "table_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(s == "SUCCESS").alias("succeeded"),
        F.count_if(s == "FAILED").alias("failed"),
        F.count_if(s == "PARTIAL").alias("partial"),
        F.coalesce(F.sum(F.when(s.isin("SUCCESS", "PARTIAL"), F.col("rows_loaded"))), F.lit(0)).cast("long").alias("rows_loaded"),
        F.max(F.when(s == "SUCCESS", F.col("finished_at"))).alias("last_success"),
    )
    return g.withColumn("success_pct", percent("succeeded", "attempts"))


def build_rollup(load_log: DataFrame) -> DataFrame:
    s = F.col("status")
    g = distinct_loads(load_log).groupBy("build_id").agg(
        F.count(F.lit(1)).alias("loads"), F.count_if(s == "FAILED").alias("failed"),
        F.count_if(s == "RUNNING").alias("running"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("long").alias("rows_loaded"),
        F.min("started_at").alias("first_start"), F.max("finished_at").alias("last_finish"),
    )
    return g.withColumn("complete", (F.col("failed") == 0) & (F.col("running") == 0))
