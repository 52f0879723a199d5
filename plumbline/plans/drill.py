"""A drill of the fault detectors: plant every fault, detect it, reset it, and detect again.

It runs on copies; the delivered tables are only read.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.exprs import DEFAULT_AS_OF, as_of_literal, hours_crossed, percent, round_half_up
from plumbline.operators import faults
from plumbline.plans.models import fanout_fact
from plumbline.sources.catalog import drop_table, write_table
from plumbline.sources.tables import read_table

log = logging.getLogger(__name__)

FROZEN = "drill_frozen_customers"
FANNED_OUT = "drill_fanned_out_orders"
REPORT = "stage string, fault string, metric double, threshold double, status string"


def _attempt(what: str, step: Callable, otherwise=None):
    """The result of a step, or `otherwise` if it fails, so that other faults go on."""
    try:
        return step()
    except Exception:
        log.exception("%s failed", what)
        return otherwise


def _measure(frame: DataFrame, metric) -> tuple[int, float | None]:
    return tuple(frame.agg(F.count(F.lit(1)), metric.cast("double")).first())


def detect(stage: str, orders: DataFrame, lines: DataFrame, frozen: DataFrame | None, fanned_out: DataFrame | None,
           as_of: str) -> list[tuple]:
    """One row per fault rule over the given copies; a rule that can't be evaluated is UNKNOWN."""

    def graded(fault: str, threshold: float, measured: tuple[int, float | None]) -> tuple:
        n, metric = measured[0], measured[1] or 0.0
        return stage, fault, metric, threshold, "UNKNOWN" if not n else "ACTIVE" if metric > threshold else "CLEAN"

    def fanout() -> tuple:
        if fanned_out is None:
            return stage, "FANOUT_JOIN", None, 1.5, "UNKNOWN"
        n = orders.count()
        ratio = round_half_up(F.count(F.lit(1)).cast("double") / F.lit(float(n or 1)), 2)
        return graded("FANOUT_JOIN", 1.5, (n, _measure(fanned_out, ratio)[1]))

    rules = {
        ("NULL_INJECTION", 5.0): lambda: graded("NULL_INJECTION", 5.0, _measure(
            orders, percent(F.count_if(F.col("o_totalprice").isNull()), F.count(F.lit(1))))),
        ("STALE_TABLE", 0.0): lambda: (stage, "STALE_TABLE", 0.0, 0.0, "CLEAN") if frozen is None else graded(
            "STALE_TABLE", 0.0, _measure(frozen, hours_crossed(F.max("_ingested_at"), as_of_literal(as_of)))),
        ("FANOUT_JOIN", 1.5): fanout,
        ("CURRENCY_BUG", 10_000_000.0): lambda: graded("CURRENCY_BUG", 10_000_000.0, _measure(lines, F.max("l_extendedprice"))),
    }
    return [_attempt(f"detecting {fault}", rule, (stage, fault, None, threshold, "UNKNOWN"))
            for (fault, threshold), rule in rules.items()]


def fault_drill(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """What the fault rules say before, with all four faults planted, and after their reset.

    Nulls stay after the reset, since only a new load brings the values back. The frozen copy and the fanned-out
    orders are written as tables and dropped again.
    """
    orders, lines, customers = (read_table(spark, data_dir, t) for t in ("raw_orders", "raw_lineitems", "raw_customers"))
    report = detect("before", orders, lines, None, None, as_of)
    orders = _attempt("planting nulls", lambda: faults.plant_nulls(orders), orders)
    frozen = _attempt("freezing customers", lambda: write_table(faults.stale_copy(customers), "raw", FROZEN))
    fanned_out = _attempt("fanning out orders", lambda: write_table(fanout_fact(orders, lines), "marts", FANNED_OUT))
    planted = _attempt("planting currency", lambda: faults.plant_currency(lines), lines)
    report += detect("planted", orders, planted, frozen, fanned_out, as_of)
    reset = _attempt("resetting prices", lambda: faults.repair_currency_keyed(planted), planted)
    if frozen is not None:
        frozen = _attempt("dropping the frozen copy", lambda: drop_table(spark, "raw", FROZEN), frozen)
    if fanned_out is not None:
        fanned_out = _attempt("dropping fanned-out orders", lambda: drop_table(spark, "marts", FANNED_OUT), fanned_out)
    report += detect("reset", orders, reset, frozen, fanned_out, as_of)
    return spark.createDataFrame(report, REPORT)
