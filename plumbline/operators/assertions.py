"""Data-quality assertions, one result row each.

Rows: (assertion, table_name, column_name, failing_rows, passed) plus any
measure the assertion reports. Each is one aggregate over its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.exprs import DEFAULT_AS_OF, as_of_literal, elapsed_hours


def _result(agg: DataFrame, assertion: str, table: str, column: str | None) -> DataFrame:
    return agg.select(
        F.lit(assertion).alias("assertion"), F.lit(table).alias("table_name"),
        F.lit(column).cast("string").alias("column_name"),
        F.col("failing_rows").cast("long"), (F.col("failing_rows") == 0).alias("passed"),
    )


def not_null(df: DataFrame, table: str, column: str) -> DataFrame:
    """Rows whose column is null."""
    return _result(df.agg(F.count_if(F.col(column).isNull()).alias("failing_rows")), "not_null", table, column)


def unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Distinct non-null values held by two or more rows.

    A grouped count with map-side partial aggregation, so a hot value is
    summed in each task before the shuffle.
    """
    dup = (
        df.select(F.col(column).alias("__k")).filter(F.col("__k").isNotNull())
        .groupBy("__k").agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("failing_rows"))
    )
    return _result(dup, "unique", table, column)


def not_null_proportion(df: DataFrame, table: str, column: str, at_least: float = 0.95) -> DataFrame:
    agg = df.agg(F.count(F.lit(1)).alias("n"), F.count(F.col(column)).alias("present"))
    proportion = F.try_divide(F.col("present").cast("double"), F.col("n").cast("double"))
    return agg.select(
        F.lit("not_null_proportion").alias("assertion"), F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"), proportion.alias("proportion"),
        (F.col("n") - F.col("present")).cast("long").alias("failing_rows"),
        F.coalesce(proportion >= at_least, F.lit(False)).alias("passed"),
    )


def equal_rowcount(model: DataFrame, compare: DataFrame, table: str) -> DataFrame:
    m = model.agg(F.count(F.lit(1)).alias("model_rows"))
    c = compare.agg(F.count(F.lit(1)).alias("compare_rows"))
    j = m.crossJoin(c)
    failing = F.abs(F.col("model_rows") - F.col("compare_rows"))
    return j.select(
        F.lit("equal_rowcount").alias("assertion"), F.lit(table).alias("table_name"),
        F.lit(None).cast("string").alias("column_name"), "model_rows", "compare_rows",
        failing.alias("failing_rows"), (failing == 0).alias("passed"),
    )


def accepted_range(df: DataFrame, table: str, column: str, min_value: float = 0, max_value: float = 200000) -> DataFrame:
    """Non-null values outside [min_value, max_value]; nulls pass."""
    c = F.col(column)
    agg = df.agg(F.count_if(c.isNotNull() & ((c < min_value) | (c > max_value))).alias("failing_rows"))
    return _result(agg, "accepted_range", table, column)


def freshness_check(fresh: DataFrame, expectations: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Warn or error by the expected table's hour limits since its last load."""
    limits = expectations.filter(
        F.col("warn_after_hours").isNotNull() & F.col("error_after_hours").isNotNull()
    ).select("table_name", "warn_after_hours", "error_after_hours")
    j = fresh.join(limits, "table_name")
    age = elapsed_hours("last_loaded", as_of_literal(as_of))
    status = (
        F.when(F.col("last_loaded").isNull(), "error")
        .when(age > F.col("error_after_hours"), "error")
        .when(age > F.col("warn_after_hours"), "warn")
        .otherwise("pass")
    )
    return j.select(
        "table_name", F.col("last_loaded").alias("max_loaded_at"), age.alias("age_hours"),
        status.alias("status"), (status == "pass").alias("passed"),
    )
