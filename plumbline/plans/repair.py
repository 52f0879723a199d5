"""Repair of damaged orders and line items, in order, and a rebuild of the marts from the result.

The delivered tables are only read. The repaired rows become tables of their own, which also
say what was done to each row, so the report is counted in what was written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.operators.faults import PRICE_THRESHOLD, repair_currency, upstream_order_totals
from plumbline.plans.build import build_models
from plumbline.plans.scan import run_source_tests
from plumbline.sources.catalog import write_table
from plumbline.sources.tables import read_table

ORDERS = "raw_orders_repaired"
LINES = "raw_lineitems_repaired"
# A load day is bad when more than one row in this many is damaged (5 %).
BAD_ONE_IN = 20


def repaired_lines(lines: DataFrame) -> DataFrame:
    """The latest row of each order line, with inflated prices divided by 100 once.

    Of rows with the same load time the one with the highest price stays. Rows without an order
    key are dropped. `was_inflated` marks changed prices.
    """
    first = ["_ingested_at", "l_extendedprice"]
    keys = ["l_orderkey", "l_linenumber"]
    rest = [c for c in lines.columns if c not in (*first, *keys)]
    latest = lines.where("l_orderkey is not null").groupBy(*keys).agg(F.max(F.struct(*first, *rest)).alias("_row"))
    kept = latest.select(*[c if c in keys else F.col(f"_row.{c}").alias(c) for c in lines.columns])
    inflated = F.coalesce(F.col("l_extendedprice") > PRICE_THRESHOLD, F.lit(False))
    return repair_currency(kept.withColumn("was_inflated", inflated))


def repaired_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each different order row once, with a missing price filled from the order's repaired lines.

    `copies` is how often the row was delivered; `had_price` tells filled prices from delivered ones.
    """
    once = orders.groupBy(*orders.columns).agg(F.count(F.lit(1)).alias("copies"))
    filled = once.join(upstream_order_totals(lines), F.col("o_orderkey") == F.col("l_orderkey"), "left")
    price = F.coalesce("o_totalprice", "upstream_total").alias("o_totalprice")
    return filled.select(*[price if c == "o_totalprice" else c for c in orders.columns], "copies",
                         F.col("o_totalprice").isNotNull().alias("had_price"))


def _by_day(rows: DataFrame, **faults: tuple[Column, Column, Column]) -> DataFrame:
    """Per fault and load day the rows received, damaged and remaining; one aggregate for all faults."""
    names = ("received", "damaged", "remaining")
    days = rows.groupBy(F.to_date("_ingested_at").alias("load_day")).agg(
        *[c.cast("long").alias(f"{fault}_{name}") for fault, counts in faults.items() for name, c in zip(names, counts)])
    return days.select("load_day", F.inline(F.array(*[
        F.struct(F.lit(fault).alias("fault"), *[F.col(f"{fault}_{name}").alias(name) for name in names]) for fault in faults])))


def repair_report(lines: DataFrame, fixed_orders: DataFrame, fixed_lines: DataFrame) -> DataFrame:
    """One row per fault: damaged rows, those still damaged after the repair, and the load days that are bad.

    `lines` are the delivered line items; the other two are the repaired tables.
    """
    n = F.count(F.lit(1))
    # Grouping leaves one row each, so no repeated row remains.
    none = F.lit(0)
    inflated = F.count_if(F.col("l_extendedprice") > PRICE_THRESHOLD)
    # Lines that were dropped are those delivered without those kept.
    days = reduce(DataFrame.unionByName, [
        _by_day(lines, REPEATED_LINES=(n, n, none)),
        _by_day(fixed_lines, REPEATED_LINES=(none, -n, none), CURRENCY_BUG=(n, F.count_if("was_inflated"), inflated)),
        _by_day(fixed_orders, REPEATED_ORDERS=(F.sum("copies"), F.sum(F.col("copies") - 1), none),
                NULL_INJECTION=(n, F.count_if(~F.col("had_price")), F.count_if(F.col("o_totalprice").isNull())))])
    days = days.groupBy("fault", "load_day").agg(*[F.sum(c).alias(c) for c in ("received", "damaged", "remaining")])
    found = days.groupBy("fault").agg(
        F.sum("damaged").alias("damaged_rows"), F.sum("remaining").alias("remaining_rows"),
        F.array_sort(F.collect_list(F.when(F.col("damaged") * BAD_ONE_IN > F.col("received"), F.col("load_day")))).alias("bad_load_days"))
    # Empty tables have no load days, but every fault is reported.
    faults = lines.sparkSession.createDataFrame(
        [(f, 0, 0, []) for f in ("REPEATED_ORDERS", "REPEATED_LINES", "CURRENCY_BUG", "NULL_INJECTION")],
        "fault string, damaged_rows long, remaining_rows long, bad_load_days array<date>")
    return found.unionByName(faults).groupBy("fault").agg(
        F.sum("damaged_rows").alias("damaged_rows"), F.sum("remaining_rows").alias("remaining_rows"),
        F.flatten(F.collect_list("bad_load_days")).alias("bad_load_days"))


def repair_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair copies of raw orders and line items, rebuild and test what depends on them, and report each fault.

    The marts and the source tests' results are written from the repaired tables. A model that can't
    be built raises, as the report would otherwise speak of marts that are still damaged.
    """
    orders, lines, customers = (read_table(spark, data_dir, t) for t in ("raw_orders", "raw_lineitems", "raw_customers"))
    fixed_lines = write_table(repaired_lines(lines), "raw", LINES)
    fixed_orders = write_table(repaired_orders(orders, fixed_lines), "raw", ORDERS)
    tables = {"raw_orders": fixed_orders.select(*orders.columns), "raw_lineitems": fixed_lines.select(*lines.columns),
              "raw_customers": customers}
    failed = [r.model for r in build_models(spark, data_dir, tables).where("row_count is null").collect()]
    if failed:
        raise RuntimeError(f"not rebuilt from the repaired tables: {', '.join(failed)}")
    run_source_tests(spark, data_dir, tables=tables)
    return repair_report(lines, fixed_orders, fixed_lines)
