"""What a log of repeated events says over time: incidents from findings, freshness from loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.exprs import norm_name
from plumbline.operators.asof import nearest_value

CHECK = ["table_name", "check_type", "column_name"]


def finding_incidents(findings: DataFrame) -> DataFrame:
    """One row per incident: a check's findings from the first that is not OK to the next OK.

    Findings that the same OK closes are one incident, so no finding needs to know the one
    before it. An OK raised at the same time as other findings comes after them.
    """
    severity = F.upper(F.trim("severity"))
    known = findings.dropDuplicates(["finding_id"]).select(
        norm_name("table_name").alias("table_name"), "check_type", "column_name", severity.alias("severity"),
        "affected_rows", "raised_at").where(severity.isin("CRITICAL", "WARNING", "OK"))
    is_ok = F.col("severity") == "OK"
    # Findings of one moment count as one row from here on.
    moments = known.groupBy(*CHECK, "raised_at").agg(
        F.max(F.when(is_ok, F.col("raised_at"))).alias("ok_at"), F.count_if(~is_ok).alias("findings"),
        F.min(F.when(~is_ok, F.col("severity"))).alias("severity"),
        F.max(F.when(~is_ok, F.col("affected_rows"))).alias("affected_rows"))
    closed = nearest_value(moments, CHECK, "raised_at", "ok_at", "closed_at", later=True)
    return closed.where("findings > 0").groupBy(*CHECK, "closed_at").agg(
        F.min("raised_at").alias("opened_at"), F.sum("findings").alias("findings"),
        F.min("severity").alias("severity"),  # CRITICAL comes before WARNING
        F.max("affected_rows").alias("max_affected_rows")).select(
        *CHECK, "opened_at", "closed_at", "findings", "severity", "max_affected_rows")


HOUR = 3600 * 1_000_000


def freshness_sla(load_log: DataFrame, warn_hours: float = 12, error_hours: float = 24) -> DataFrame:
    """Per table and day: the freshness of the table at each load and at the day's end.

    The age is the time since the latest successful load that had finished. Days run from a table's
    first load to the last load in the whole log, also those without loads.
    """
    loads = load_log.dropDuplicates(["load_id"]).select("table_name", "started_at", "finished_at", "status")
    moment = loads.select("table_name", F.col("started_at").alias("at"), F.lit(True).alias("is_load"))
    last = loads.agg(F.max(F.to_date("started_at")).alias("last_day"))
    days = loads.groupBy("table_name").agg(F.min(F.to_date("started_at")).alias("first_day")).crossJoin(F.broadcast(last))
    days = days.select("table_name", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    ends = days.select("table_name", F.date_add("day", 1).cast("timestamp_ntz").alias("at"), F.lit(False).alias("is_load"))
    success = loads.where("status = 'SUCCESS' and finished_at is not null").select(
        "table_name", F.col("finished_at").alias("at"), F.lit(None).cast("boolean").alias("is_load"),
        F.col("finished_at").alias("loaded_at"))
    none = F.lit(None).cast("timestamp_ntz").alias("loaded_at")
    rows = moment.union(ends).select("*", none).union(success)
    checked = nearest_value(rows, ["table_name"], "at", "loaded_at", "latest").where("is_load is not null")
    age = F.expr("timestampdiff(microsecond, latest, at)").cast("double") / HOUR

    def status(hours: Column) -> Column:
        return F.when(hours.isNull() | (hours > error_hours), "error").when(hours > warn_hours, "warn").otherwise("pass")

    # The end of a day is the next midnight, but counts for the day before it.
    day = F.when(F.col("is_load"), F.to_date("at")).otherwise(F.date_sub(F.to_date("at"), 1))
    graded = checked.select("table_name", day.alias("day"), "is_load", age.alias("age"), status(age).alias("status"))
    loads_with = lambda s: F.count_if(F.col("is_load") & (F.col("status") == s))
    return graded.groupBy("table_name", "day").agg(
        F.count_if("is_load").alias("loads"), loads_with("pass").alias("passed_loads"),
        loads_with("warn").alias("warn_loads"), loads_with("error").alias("error_loads"),
        F.max(F.when(F.col("is_load"), F.col("age"))).alias("max_age_hours"),
        F.max(F.when(~F.col("is_load"), F.col("status"))).alias("day_end_status"))
