"""Runnable jobs: each takes a SparkSession and the folder of delivered tables.

Every job reads whole tables from `data_dir` (`<table>.parquet`) and returns
a DataFrame; jobs that persist tables or stream progress keep them under the
session's `spark.checkpoint.dir`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.exprs import DEFAULT_AS_OF
from plumbline.operators import assertions as A
from plumbline.operators import condense as CD
from plumbline.operators import detect as D
from plumbline.operators import faults as FT
from plumbline.operators import history as H
from plumbline.operators import learned as L
from plumbline.operators import lineage as G
from plumbline.operators import profile as P
from plumbline.operators import reconcile as RC
from plumbline.operators import rollups as R
from plumbline.operators import versions as V
from plumbline.operators.dedupe import latest_per_key
from plumbline.operators.heavy_keys import heavy_keys
from plumbline.plans import models as M
from plumbline.plans import scan as S
from plumbline.plans.build import build_models as _build_models
from plumbline.sources import catalog as C
from plumbline.sources.tables import ALL_TABLES, DATA_TABLES, RAW_TABLES, path_exists, read_table, read_tables, table_path

log = logging.getLogger(__name__)


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------- models
stg_orders = M.stg_orders
stg_lineitems = M.stg_lineitems
stg_customers = M.stg_customers
fct_orders = M.fct_orders
mart_revenue = M.mart_revenue
fct_orders_fanout = M.fct_orders_fanout
rebuild_line_grain = M.rebuild_line_grain
order_summary = M.order_summary
build_models = _build_models


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivered version of each order line (repeats and superseded corrections removed)."""
    li = _t(spark, data_dir, "raw_lineitems")
    return latest_per_key(li.filter(F.col("l_orderkey").isNotNull()), ["l_orderkey", "l_linenumber"], "_ingested_at")


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each customer with its period of validity and the orders that came in under it."""
    return V.customer_history(_t(spark, data_dir, "raw_customers"), _t(spark, data_dir, "raw_orders"))


# ------------------------------------------------------- catalog, inventory
def load_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.load_raw_layer(spark, data_dir, DATA_TABLES)


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.table_inventory(read_tables(spark, data_dir, ALL_TABLES))


def column_defs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns as delivered: read from each file's own schema, not from the declared one."""
    return C.column_defs({n: spark.read.parquet(table_path(data_dir, n)) for n in ALL_TABLES})


def _layers(spark, data_dir) -> dict[str, dict[str, DataFrame]]:
    """Tables of each layer that can be read; a layer that cannot is left out."""
    out = {}
    try:
        if all(path_exists(spark, f"{data_dir}/{t}.parquet") for t in RAW_TABLES):
            out["RAW"] = read_tables(spark, data_dir, RAW_TABLES)
    except Exception:  # an unreadable layer contributes nothing
        pass
    try:
        mo = M.models(spark, data_dir)
        out["STAGING"] = {k: mo[k] for k in ("stg_orders", "stg_lineitems", "stg_customers")}
        out["MARTS"] = {k: mo[k] for k in ("fct_orders", "mart_revenue")}
    except Exception:  # an unreadable layer contributes nothing
        pass
    return out


def layer_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = [P.row_count_frame(t, df).select(F.lit(layer).alias("layer"), "table_name", "row_count")
              for layer, tables in _layers(spark, data_dir).items() for t, df in tables.items()]
    if not frames:
        return spark.createDataFrame([], "layer string, table_name string, row_count long")
    return P.union_all(frames)


def layer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per layer: tables, rows and stored megabytes (lazy layers store nothing)."""
    frames = []
    for layer, tables in _layers(spark, data_dir).items():
        for t, df in tables.items():
            if layer == "RAW":
                frames.append(C.file_stats(df).select(F.lit(layer).alias("layer"), "row_count", "bytes"))
            else:
                frames.append(P.row_count_frame(t, df).select(F.lit(layer).alias("layer"), "row_count",
                                                               F.lit(0).cast("long").alias("bytes")))
    allr = P.union_all(frames) if frames else spark.createDataFrame([], "layer string, row_count long, bytes long")
    return allr.groupBy("layer").agg(
        F.count(F.lit(1)).alias("table_count"), F.sum("row_count").cast("long").alias("total_rows"),
        (F.sum("bytes") / 1024.0 / 1024.0).alias("total_mb"))


# -------------------------------------------------------------- profiles
def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.row_counts(read_tables(spark, data_dir, ALL_TABLES))


def null_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.null_stats(read_tables(spark, data_dir, ALL_TABLES))


def freshness(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return P.freshness(read_tables(spark, data_dir, DATA_TABLES), _t(spark, data_dir, "expectations"), as_of)


def inspect_table(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return P.inspect_tables(read_tables(spark, data_dir, RAW_TABLES), as_of)


STAT_TARGETS = [("raw_lineitems", "l_extendedprice"), ("raw_lineitems", "l_quantity"),
                ("raw_orders", "o_totalprice"), ("raw_customers", "c_acctbal")]


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.union_all([P.column_stats(t, _t(spark, data_dir, t), c) for t, c in STAT_TARGETS])


def approx_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.union_all([P.approx_column_stats(t, _t(spark, data_dir, t), c) for t, c in STAT_TARGETS])


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.column_cardinality(read_tables(spark, data_dir, DATA_TABLES))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_distinct_profile(read_tables(spark, data_dir, DATA_TABLES))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_reports(read_tables(spark, data_dir, DATA_TABLES))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table and load day, whether all rows of the source files arrived, and the files to load again."""
    return RC.reconcile_loads(_t(spark, data_dir, "load_files"), _t(spark, data_dir, "load_log"),
                              read_tables(spark, data_dir, RAW_TABLES))


# ------------------------------------------------------------- detectors
def null_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.null_anomalies(read_tables(spark, data_dir, DATA_TABLES))


def staleness(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return D.staleness(freshness(spark, data_dir, as_of))


def row_count_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    o = _t(spark, data_dir, "raw_orders")
    li = _t(spark, data_dir, "raw_lineitems")
    counts = P.union_all([
        P.row_count_frame("raw_orders", o),
        S.join_row_count(o, "o_orderkey", li, "l_orderkey").select(F.lit("fct_orders_fanout").alias("table_name"), "row_count"),
    ])
    r = D.row_ratio([("raw_orders", "fct_orders_fanout")], counts)
    return r.withColumn("has_anomaly", F.coalesce(F.col("anomaly_type").isin("FANOUT", "DATA_LOSS"), F.lit(False)))


layer_row_ratios = S.layer_row_ratios


def statistical_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.union_all([
        D.outlier_report("raw_lineitems", _t(spark, data_dir, "raw_lineitems"), "l_extendedprice"),
        D.outlier_report("raw_orders", _t(spark, data_dir, "raw_orders"), "o_totalprice"),
    ])


def null_rate_by_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.union_all([
        D.null_rate_by_load_day("raw_orders", _t(spark, data_dir, "raw_orders"), "o_totalprice"),
        D.null_rate_by_load_day("raw_lineitems", _t(spark, data_dir, "raw_lineitems"), "l_extendedprice"),
    ])


def key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.union_all([
        D.key_skew("raw_lineitems", _t(spark, data_dir, "raw_lineitems"), ["l_suppkey", "l_orderkey", "l_partkey"]),
        D.key_skew("raw_orders", _t(spark, data_dir, "raw_orders"), ["o_custkey"]),
    ])


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.union_all([
        heavy_keys("raw_lineitems", _t(spark, data_dir, "raw_lineitems"), ["l_suppkey", "l_orderkey", "l_partkey"]),
        heavy_keys("raw_orders", _t(spark, data_dir, "raw_orders"), ["o_custkey"]),
    ])


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    li, o = _t(spark, data_dir, "raw_lineitems"), _t(spark, data_dir, "raw_orders")
    c, s = _t(spark, data_dir, "raw_customers"), _t(spark, data_dir, "raw_suppliers")
    return P.union_all([
        D.orphan_keys("raw_lineitems", li, "l_orderkey", "raw_orders", o, "o_orderkey"),
        D.orphan_keys("raw_orders", o, "o_custkey", "raw_customers", c, "c_custkey"),
        D.orphan_keys("raw_lineitems", li, "l_suppkey", "raw_suppliers", s, "s_suppkey"),
    ])


def load_staleness(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return D.load_staleness(_t(spark, data_dir, "load_log"), as_of)


full_scan = S.full_scan
fault_status = S.fault_status
validate_min_rows = S.validate_min_rows
run_source_tests = S.run_source_tests
quarantine_orders = S.quarantine_orders


# ------------------------------------------------------------ assertions
def assert_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    o, li, c = (_t(spark, data_dir, t) for t in ("raw_orders", "raw_lineitems", "raw_customers"))
    return P.union_all([
        A.not_null(o, "raw_orders", "o_totalprice"), A.not_null(o, "raw_orders", "o_custkey"),
        A.not_null(li, "raw_lineitems", "l_orderkey"), A.not_null(c, "raw_customers", "c_custkey"),
        A.not_null(fct_orders(spark, data_dir), "fct_orders", "order_key"),
    ])


def assert_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.union_all([
        A.unique(_t(spark, data_dir, "raw_orders"), "raw_orders", "o_orderkey"),
        A.unique(_t(spark, data_dir, "raw_customers"), "raw_customers", "c_custkey"),
        A.unique(stg_customers(spark, data_dir), "stg_customers", "customer_key"),
    ])


def assert_not_null_proportion(spark: SparkSession, data_dir: str, at_least: float = 0.95) -> DataFrame:
    return A.not_null_proportion(_t(spark, data_dir, "raw_orders"), "raw_orders", "o_totalprice", at_least)


def assert_equal_rowcount(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.equal_rowcount(fct_orders(spark, data_dir), stg_lineitems(spark, data_dir), "fct_orders")


def assert_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.accepted_range(_t(spark, data_dir, "raw_lineitems"), "raw_lineitems", "l_extendedprice", 0, 200000)


def assert_freshness(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return A.freshness_check(freshness(spark, data_dir, as_of), _t(spark, data_dir, "expectations"), as_of)


# ------------------------------------------------------ faults and repairs
def fault_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.plant_nulls(_t(spark, data_dir, "raw_orders"))


def fault_stale_copy(spark: SparkSession, data_dir: str, cutoff: int = 10000) -> DataFrame:
    """Frozen copy of the current customers up to `cutoff`; planting it again replaces it."""
    return C.write_table(FT.stale_copy(_t(spark, data_dir, "raw_customers"), cutoff=cutoff), "raw", "customers_frozen")


LINE_FAULT_COLUMNS = ["l_orderkey", "l_linenumber", "l_suppkey", "l_quantity", "l_extendedprice", "l_discount",
                      "l_tax", "_ingested_at"]


def fault_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.plant_currency(_t(spark, data_dir, "raw_lineitems")).select(*LINE_FAULT_COLUMNS)


def repair_currency_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.repair_currency_keyed(_t(spark, data_dir, "raw_lineitems")).select(
        "l_orderkey", "l_linenumber", "l_extendedprice", "_ingested_at", "repaired")


def repair_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold repair, written in place of the raw layer's line items and verified there.

    Prices that are still above the threshold are logged; a second pass would divide them again.
    """
    written = C.write_table(FT.repair_currency(_t(spark, data_dir, "raw_lineitems")), "raw", "raw_lineitems")
    left = FT.currency_verify(written).first()["above_threshold"]
    if left:
        log.warning("%s line prices are still above the threshold after the repair", left)
    return written.select(*LINE_FAULT_COLUMNS)


def currency_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.currency_verify(FT.repair_currency(_t(spark, data_dir, "raw_lineitems")))


def currency_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.currency_preview(_t(spark, data_dir, "raw_lineitems"))


def currency_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.currency_diagnosis(_t(spark, data_dir, "raw_lineitems"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.null_profile(_t(spark, data_dir, "raw_orders"))


def null_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.null_sample(_t(spark, data_dir, "raw_orders"))


def null_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.null_backfill(_t(spark, data_dir, "raw_orders"), FT.upstream_order_totals(dedupe_by_key(spark, data_dir)))


def null_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders flagged by price presence; kept and quarantined rows written apart."""
    C.create_layers(spark)
    flagged = FT.null_quarantine(_t(spark, data_dir, "raw_orders"))
    kept = C.write_table(flagged.filter(~F.col("quarantined")), "staging", "orders_priced")
    held = C.write_table(flagged.filter(F.col("quarantined")), "staging", "orders_price_quarantine")
    return kept.unionByName(held).select("o_orderkey", "o_custkey", "o_totalprice", "o_orderdate", "_ingested_at", "quarantined")


# --------------------------------------------------------------- lineage
def _edges(spark, data_dir):
    return _t(spark, data_dir, "lineage_edges")


def lineage_upstream(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.upstream(_edges(spark, data_dir))


def lineage_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.downstream(_edges(spark, data_dir))


def lineage_full(spark: SparkSession, data_dir: str, target: str = "RAW.ORDERS") -> DataFrame:
    return G.both_directions(_edges(spark, data_dir), target)


def lineage_dag(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.dag(_edges(spark, data_dir))


def lineage_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.depth(_edges(spark, data_dir))


def lineage_closure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.closure_counts(_edges(spark, data_dir))


def lineage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.cycles(_edges(spark, data_dir))


def finding_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _t(spark, data_dir, "findings")
    crit = f.filter(F.upper(F.trim("severity")) == "CRITICAL").groupBy(
        F.upper(F.trim("table_name")).alias("table_name")).agg(F.count_distinct("finding_id").alias("critical_findings"))
    reach = G.reach_counts(_edges(spark, data_dir), crit.select(F.col("table_name").alias("node")))
    return crit.join(reach, crit.table_name == reach.node, "left").select(
        "table_name", "critical_findings",
        F.coalesce("downstream_count", F.lit(0)).cast("long").alias("downstream_count"),
        F.coalesce("terminal_count", F.lit(0)).cast("long").alias("terminal_count"))


def stale_upstream_impact(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    stale = load_staleness(spark, data_dir, as_of).filter(F.col("severity") == "CRITICAL").select(
        F.upper(F.trim("table_name")).alias("node")).distinct()
    r = G.reach(G.clean_edges(_edges(spark, data_dir)), stale).filter(F.col("source") != F.col("node"))
    return r.groupBy("node").agg(F.count_distinct("source").alias("stale_ancestors"),
                                 F.min("distance").cast("int").alias("nearest_distance"))


def rebuild_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables to load or build again after failed loads, in waves that respect the dependencies."""
    return CD.rebuild_plan(_t(spark, data_dir, "load_log"), _edges(spark, data_dir))


def root_cause_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every table with a critical finding, the flagged tables upstream where the trouble began."""
    return CD.root_causes(_t(spark, data_dir, "findings"), _edges(spark, data_dir))


def build_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long a full rebuild takes at least, and which tables decide it."""
    return CD.build_critical_path(_t(spark, data_dir, "load_log"), _edges(spark, data_dir))


def triage_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """All open incidents in the order in which to fix them."""
    return CD.triage_queue(_t(spark, data_dir, "findings"), _edges(spark, data_dir))


def lineage_edge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table pairs whose dependency is declared from one side only or in different ways."""
    return CD.edge_conflicts(_edges(spark, data_dir))


# --------------------------------------------------------------- roll-ups
def finding_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated findings as incidents: when each opened and closed and how bad it became."""
    return H.finding_incidents(_t(spark, data_dir, "findings"))


def freshness_sla_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and day, whether the table was fresh at each load and at the day's end."""
    return H.freshness_sla(_t(spark, data_dir, "load_log"))


def findings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.findings_summary(_t(spark, data_dir, "findings"))


def findings_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.findings_by_severity(_t(spark, data_dir, "findings"))


def affected_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.affected_by_type(_t(spark, data_dir, "findings"))


def call_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.call_cost(_t(spark, data_dir, "agent_calls"))


def run_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.run_rollup(_t(spark, data_dir, "agent_calls"), _t(spark, data_dir, "findings"))


def tool_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.tool_usage(_t(spark, data_dir, "agent_calls"))


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.load_history(_t(spark, data_dir, "load_log"))


def build_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.build_rollup(_t(spark, data_dir, "load_log"))


def daily_token_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_token_spend(_t(spark, data_dir, "agent_calls"))


# ---------------------------------------------------------------- learned
def learned_volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.volume_anomalies(_t(spark, data_dir, "load_log"))


def learned_load_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.failure_risk(_t(spark, data_dir, "load_log"))
