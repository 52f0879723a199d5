"""Daily revenue as reported against revenue rebuilt from repaired orders and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.exprs import money
from plumbline.operators.faults import repair_currency
from plumbline.plans.models import net_price
from plumbline.sources.tables import read_table

SUM = "decimal(26,2)"


def restate_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Reported and restated net revenue per order date, and by how much the day was overstated.

    Reported revenue counts every delivered pair of order row and line row. Restated revenue counts each order
    once, on the date of its latest row, and each line once, with its latest row and a price repaired by
    the currency rule. Both are summed per order key before orders and lines meet, so the join moves
    one row per key and repeated rows never multiply.
    """
    keyed = lines.where("l_orderkey is not null")
    net = money(net_price("l_extendedprice", "l_discount"))
    reported = keyed.select("l_orderkey", net.alias("net")).groupBy("l_orderkey").agg(F.sum("net").cast(SUM).alias("reported"))
    # The greatest struct is the latest row; of several, the one with the highest price, null only if all are null.
    latest = repair_currency(keyed).select("l_orderkey", "l_linenumber", "_ingested_at", net.alias("net")).groupBy(
        "l_orderkey", "l_linenumber").agg(F.max(F.struct("_ingested_at", "net")).alias("line"))
    restated = latest.groupBy("l_orderkey").agg(F.sum("line.net").cast(SUM).alias("restated"))
    dates = orders.where("o_orderkey is not null").groupBy("o_orderkey", F.to_date("o_orderdate").alias("order_date")).agg(
        F.count(F.lit(1)).cast("decimal(11,0)").alias("times"), F.max("_ingested_at").alias("loaded"))
    per_order = dates.groupBy("o_orderkey").agg(
        F.collect_list(F.struct("order_date", "times")).alias("rows"), F.max(F.struct("loaded", "order_date")).alias("last"))
    joined = per_order.join(reported.join(restated, "l_orderkey"), F.col("o_orderkey") == F.col("l_orderkey"))
    none = F.lit(0).cast(SUM)
    each = F.transform("rows", lambda r: F.struct(
        r["order_date"].alias("order_date"), (F.coalesce("reported", none) * r["times"]).alias("reported"), none.alias("restated")))
    own = F.array(F.struct(F.col("last.order_date").alias("order_date"), (none * F.lit(1).cast("decimal(11,0)")).alias("reported"),
                           F.coalesce("restated", none).alias("restated")))
    days = joined.select(F.inline(F.concat(each, own))).groupBy("order_date").agg(
        F.sum("reported").alias("reported"), F.sum("restated").alias("restated"))
    return days.select("order_date", F.col("reported").cast("double").alias("reported_revenue"),
                       F.col("restated").cast("double").alias("restated_revenue"),
                       (F.col("reported") - F.col("restated")).cast("double").alias("overstated"))


def restated_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each day's reported revenue was off."""
    return restate_revenue(read_table(spark, data_dir, "raw_orders"), read_table(spark, data_dir, "raw_lineitems"))
