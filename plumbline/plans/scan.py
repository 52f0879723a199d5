"""Multi-table scans: full anomaly scan, fault rules, layer ratios, validations."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.exprs import DEFAULT_AS_OF, as_of_literal, hours_crossed, percent, round_half_up
from plumbline.operators import assertions as A
from plumbline.operators.detect import grade_nulls, row_ratio, staleness
from plumbline.operators.profile import loaded_at_columns, null_counts, row_count_frame, union_all
from plumbline.plans import models as m
from plumbline.sources.catalog import create_layers, write_table
from plumbline.sources.storage import ensure_checkpoint_dir
from plumbline.sources.tables import DATA_TABLES, RAW_TABLES, path_exists, read_table, read_tables, table_path


log = logging.getLogger(__name__)


def join_row_count(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Rows of the inner equi-join, without building it.

    Each side is counted per key first (map-side partial aggregation), then
    the per-key counts are multiplied and summed: the same number the join
    would produce, at the cost of two grouped counts.
    """
    lc = left.filter(F.col(left_key).isNotNull()).groupBy(F.col(left_key).alias("__k")).agg(F.count(F.lit(1)).alias("__l"))
    rc = right.filter(F.col(right_key).isNotNull()).groupBy(F.col(right_key).alias("__k")).agg(F.count(F.lit(1)).alias("__r"))
    return lc.join(rc, "__k").agg(F.coalesce(F.sum(F.col("__l") * F.col("__r")), F.lit(0)).cast("long").alias("row_count"))


def model_row_counts(spark: SparkSession, data_dir: str, names=None) -> DataFrame:
    """Row counts of raw tables and models, in one union; only `names` are counted.

    The fact's count is the join count of staged orders and lines (the
    customer side is one row per key and never multiplies rows), so it is
    computed from per-key counts rather than from the joined rows.
    """
    mo = m.models(spark, data_dir)
    raw = ("raw_orders", "raw_lineitems", "raw_customers")
    names = set(names or raw + tuple(mo))
    frames = [row_count_frame(t, read_table(spark, data_dir, t)) for t in raw if t in names]
    frames += [row_count_frame(t, mo[t]) for t in ("stg_orders", "stg_lineitems", "stg_customers", "mart_revenue")
               if t in names]
    if "fct_orders" in names:
        frames.append(join_row_count(mo["stg_orders"], "order_key", mo["stg_lineitems"], "order_key").select(
            F.lit("fct_orders").alias("table_name"), "row_count"))
    return union_all(frames)


LAYER_PAIRS = [
    ("raw_orders", "stg_orders"), ("raw_lineitems", "stg_lineitems"), ("raw_customers", "stg_customers"),
    ("stg_orders", "fct_orders"), ("stg_lineitems", "fct_orders"), ("stg_customers", "fct_orders"),
    ("fct_orders", "mart_revenue"),
]


def layer_row_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_ratio(LAYER_PAIRS, model_row_counts(spark, data_dir))


SCAN_PAIRS = [("raw_orders", "fct_orders"), ("raw_lineitems", "fct_orders"), ("raw_customers", "stg_customers")]


def full_scan(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Null spikes and staleness of every data table, fanout or loss of declared pairs.

    One aggregate per table gives its rows, nulls and latest load; all three kinds of findings are
    graded from that summary of one row per column, which is checkpointed.
    """
    ensure_checkpoint_dir(spark)
    tables = read_tables(spark, data_dir, DATA_TABLES)
    loaded_at = loaded_at_columns(tables, read_table(spark, data_dir, "expectations"))
    never = F.lit(None).cast("timestamp_ntz").alias("last_loaded")
    summary = union_all([null_counts(n, df, loaded_at[n]) if n in loaded_at else null_counts(n, df).select("*", never)
                         for n, df in tables.items()]).checkpoint()
    nulls = grade_nulls(summary).select(
        F.lit("NULL_SPIKE").alias("type"), "table_name", "column_name", F.lit("null_pct").alias("metric"),
        F.col("null_pct").alias("value"), "severity", "affected_rows")
    per_table = summary.groupBy("table_name").agg(F.max("total_rows").alias("row_count"), F.max("last_loaded").alias("last_loaded"))
    fresh = per_table.where(F.col("table_name").isin(list(loaded_at))).withColumn(
        "hours_stale", hours_crossed("last_loaded", as_of_literal(as_of)))
    stale = staleness(fresh).select(
        F.lit("STALE").alias("type"), "table_name", F.lit(None).cast("string").alias("column_name"),
        F.lit("hours_stale").alias("metric"), F.col("hours_stale").cast("double").alias("value"), "severity",
        F.lit(None).cast("long").alias("affected_rows"))
    derived = {t for pair in SCAN_PAIRS for t in pair}.difference(tables)
    counts = per_table.select("table_name", "row_count").union(model_row_counts(spark, data_dir, derived))
    ratios = row_ratio(SCAN_PAIRS, counts).select(
        F.lit("ROW_RATIO").alias("type"), F.concat_ws("->", "source_table", "derived_table").alias("table_name"),
        F.lit(None).cast("string").alias("column_name"), F.lit("ratio").alias("metric"),
        F.col("ratio").alias("value"), "severity",
        F.abs(F.col("derived_rows") - F.col("source_rows")).alias("affected_rows"))
    return nulls.unionByName(stale).unionByName(ratios)


def fault_status(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Evaluate the four planted-fault rules: ACTIVE, CLEAN or UNKNOWN."""
    rules = []  # (fault, threshold, metric frame with columns n, metric)

    def available(name):
        return path_exists(spark, table_path(data_dir, name))

    if available("raw_orders"):
        o = read_table(spark, data_dir, "raw_orders")
        rules.append(("NULL_INJECTION", 5.0, o.agg(
            F.count(F.lit(1)).alias("n"),
            percent(F.count_if(F.col("o_totalprice").isNull()), F.count(F.lit(1))).alias("metric"))))
    if available("raw_customers"):
        c = read_table(spark, data_dir, "raw_customers")
        rules.append(("STALE_TABLE", 0.0, c.agg(
            F.count(F.lit(1)).alias("n"),
            hours_crossed(F.max("_ingested_at"), as_of_literal(as_of)).cast("double").alias("metric"))))
    if available("raw_orders") and available("raw_lineitems"):
        o = read_table(spark, data_dir, "raw_orders")
        li = read_table(spark, data_dir, "raw_lineitems")
        n_o = o.agg(F.count(F.lit(1)).alias("n"))
        j = join_row_count(o, "o_orderkey", li, "l_orderkey")
        n_l = li.agg(F.count(F.lit(1)).alias("nl"))
        rules.append(("FANOUT_JOIN", 1.5, n_o.crossJoin(j).crossJoin(n_l).select(
            F.least("n", "nl").alias("n"),
            round_half_up(F.try_divide(F.col("row_count").cast("double"), F.col("n").cast("double")), 2).alias("metric"))))
    if available("raw_lineitems"):
        li = read_table(spark, data_dir, "raw_lineitems")
        rules.append(("CURRENCY_BUG", 10_000_000.0, li.agg(
            F.count(F.lit(1)).alias("n"), F.max("l_extendedprice").alias("metric"))))
    frames = [
        f.select(F.lit(name).alias("fault"), F.coalesce(F.col("metric").cast("double"), F.lit(0.0)).alias("metric"),
                 F.lit(th).alias("threshold"), F.col("n"))
        for name, th, f in rules
    ]
    known = {r[0] for r in rules}
    missing = [(f, 0.0, th, 0) for f, th in (("NULL_INJECTION", 5.0), ("STALE_TABLE", 0.0),
                                             ("FANOUT_JOIN", 1.5), ("CURRENCY_BUG", 10_000_000.0)) if f not in known]
    if missing:
        frames.append(spark.createDataFrame(missing, "fault string, metric double, threshold double, n long"))
    allr = union_all(frames)
    status = F.when(F.col("n") == 0, "UNKNOWN").when(F.col("metric") > F.col("threshold"), "ACTIVE").otherwise("CLEAN")
    return allr.select("fault", "metric", "threshold", status.alias("status"))


def validate_min_rows(spark: SparkSession, data_dir: str, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Each expected table: exists, row count, minimum, passed. `tables` are those that exist, by default the delivered ones."""
    exp = read_table(spark, data_dir, "expectations")
    if tables is None:
        tables = {t: read_table(spark, data_dir, t) for t in DATA_TABLES if path_exists(spark, table_path(data_dir, t))}
    counts = union_all([row_count_frame(t, df) for t, df in tables.items()]) if tables else \
        spark.createDataFrame([], "table_name string, row_count long")
    j = exp.join(counts, F.lower(exp.table_name) == counts.table_name, "left")
    exists = counts.table_name.isNotNull()
    return j.select(
        exp.table_name, "layer", exists.alias("exists"), "row_count", "min_rows",
        (exists & F.coalesce(F.col("row_count") >= F.col("min_rows"), F.lit(False))).alias("passed"))


SOURCE_TESTS = [
    ("not_null", "raw_orders", "o_orderkey"), ("not_null", "raw_orders", "o_custkey"),
    ("not_null", "raw_orders", "o_totalprice"), ("not_null", "raw_lineitems", "l_orderkey"),
    ("not_null", "raw_customers", "c_custkey"), ("unique", "raw_orders", "o_orderkey"),
    ("unique", "raw_customers", "c_custkey"),
]


TEST_RESULTS = "assertion string, table_name string, column_name string, failing_rows long, passed boolean"


def run_source_tests(spark: SparkSession, data_dir: str, tests=SOURCE_TESTS,
                     tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run declared not-null and unique tests; write them as a test-results table.

    All tests are one union plan (one job). If that fails, each test runs by itself, and one whose
    table can't be read reports no count and fails without stopping the others.
    """

    def results(some) -> DataFrame:
        read = lambda table: tables[table] if tables else read_table(spark, data_dir, table)
        check = {"not_null": A.not_null, "unique": A.unique}
        return union_all([check[assertion](read(table), table, column) for assertion, table, column in some])

    create_layers(spark)
    try:
        return write_table(results(tests), "marts", "source_test_results")
    except Exception:
        log.exception("the source tests run one by one")
    rows = []
    for test in tests:
        try:
            rows += results([test]).collect()
        except Exception:  # an unreadable table fails its own test only
            log.exception("%s %s.%s could not run", *test)
            rows.append((*test, None, False))
    return write_table(spark.createDataFrame(rows, TEST_RESULTS), "marts", "source_test_results")


QUARANTINE_COLUMNS = ["o_orderkey", "o_custkey", "o_totalprice", "o_orderdate", "_ingested_at"]


def classify_orders(orders: DataFrame) -> DataFrame:
    """Every order row with the first source rule it breaks (null when none).

    Key multiplicity comes from a grouped count joined back on the key, so
    each key's rows are counted map-side; null keys never enter the join.
    """
    mult = orders.filter(F.col("o_orderkey").isNotNull()).groupBy("o_orderkey").agg(F.count(F.lit(1)).alias("__n"))
    j = orders.join(mult, "o_orderkey", "left")
    reason = (
        F.when(F.col("o_orderkey").isNull(), "null_order_key")
        .when(F.col("o_custkey").isNull(), "null_customer_key")
        .when(F.col("o_totalprice").isNull(), "null_total_price")
        .when(F.col("__n") > 1, "duplicate_order_key")
    )
    return j.withColumn("reason", reason).drop("__n")


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw orders: accepted rows to the staged-orders input, the rest quarantined."""
    create_layers(spark)
    classified = classify_orders(read_table(spark, data_dir, "raw_orders"))
    schema_cols = read_table(spark, data_dir, "raw_orders").columns
    write_table(classified.filter(F.col("reason").isNull()).select(*schema_cols), "staging", "orders_accepted")
    q = write_table(classified.filter(F.col("reason").isNotNull()).select("reason", *QUARANTINE_COLUMNS),
                    "staging", "orders_quarantine")
    return q
