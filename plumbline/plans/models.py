"""RAW -> STAGING -> MARTS models of the order-analytics warehouse.

Staged models are lazy relations; the line-grain order fact and the daily
revenue mart are the persisted marts. Money is carried as exact two-decimal
decimals through the arithmetic and the sums, and leaves as doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.exprs import money, round_half_up
from plumbline.operators.dedupe import latest_per_key
from plumbline.sources.tables import read_table


# ---------------------------------------------------------------- staging

def stage_orders(raw_orders: DataFrame) -> DataFrame:
    """Rename, cast the order date, add year, month and a status label."""
    o = raw_orders.filter(F.col("o_orderkey").isNotNull())
    order_date = F.col("o_orderdate").cast("date")
    status = F.col("o_orderstatus")
    label = (
        F.when(status == "F", "FULFILLED")
        .when(status == "O", "OPEN")
        .when(status == "P", "PARTIAL")
        .otherwise("UNKNOWN")
    )
    return o.select(
        F.col("o_orderkey").alias("order_key"),
        F.col("o_custkey").alias("customer_key"),
        status.alias("order_status"),
        F.col("o_totalprice").alias("total_price_usd"),
        order_date.alias("order_date"),
        F.col("o_orderpriority").alias("order_priority"),
        F.col("o_clerk").alias("clerk_id"),
        F.col("o_shippriority").alias("ship_priority"),
        F.col("o_comment").alias("order_comment"),
        F.year(order_date).alias("order_year"),
        F.month(order_date).alias("order_month"),
        label.alias("order_status_label"),
    )


def net_price(price, discount):
    """price * (1 - discount), exact on two-decimal inputs, rounded to cents."""
    return round_half_up(money(price) * (F.lit(1) - money(discount)), 2)


def gross_price(price, discount, tax):
    """price * (1 - discount) * (1 + tax), exact, rounded to cents."""
    return round_half_up(money(price) * (F.lit(1) - money(discount)) * (F.lit(1) + money(tax)), 2)


def stage_lineitems(raw_lineitems: DataFrame) -> DataFrame:
    """Rename, cast dates, add net and gross price."""
    li = raw_lineitems.filter(F.col("l_orderkey").isNotNull())
    return li.select(
        F.col("l_orderkey").alias("order_key"),
        F.col("l_partkey").alias("part_key"),
        F.col("l_suppkey").alias("supplier_key"),
        F.col("l_linenumber").alias("line_number"),
        F.col("l_quantity").alias("quantity"),
        F.col("l_extendedprice").alias("extended_price"),
        F.col("l_discount").alias("discount_pct"),
        F.col("l_tax").alias("tax_pct"),
        F.col("l_returnflag").alias("return_flag"),
        F.col("l_linestatus").alias("line_status"),
        F.col("l_shipdate").cast("date").alias("ship_date"),
        F.col("l_commitdate").cast("date").alias("commit_date"),
        F.col("l_receiptdate").cast("date").alias("receipt_date"),
        F.col("l_shipinstruct").alias("ship_instructions"),
        F.col("l_shipmode").alias("ship_mode"),
        net_price("l_extendedprice", "l_discount").alias("net_price"),
        gross_price("l_extendedprice", "l_discount", "l_tax").alias("gross_price"),
    )


CUSTOMER_COLUMNS = [
    ("c_custkey", "customer_key"),
    ("c_name", "customer_name"),
    ("c_address", "customer_address"),
    ("c_nationkey", "nation_key"),
    ("c_phone", "phone_number"),
    ("c_acctbal", "account_balance"),
    ("c_mktsegment", "market_segment"),
    ("c_comment", "customer_comment"),
]


def latest_customer_rows(raw_customers: DataFrame) -> DataFrame:
    """One delivered row per non-null customer key: the latest loaded version."""
    return latest_per_key(
        raw_customers.select(*[c for c, _ in CUSTOMER_COLUMNS], "_ingested_at").filter(F.col("c_custkey").isNotNull()),
        ["c_custkey"], "_ingested_at")


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    """One row per customer key with renamed columns."""
    return latest_customer_rows(raw_customers).select(
        *[F.col(src).alias(dst) for src, dst in CUSTOMER_COLUMNS]
    )


def stage_customer_attributes(raw_customers: DataFrame, wanted: list[str]) -> DataFrame:
    """Key and `wanted` columns of the staged customers, reading only those from the raw table."""
    columns = [(src, dst) for src, dst in CUSTOMER_COLUMNS if dst in ("customer_key", *wanted)]
    raw = raw_customers.select(*[c for c, _ in columns], "_ingested_at").filter(F.col("c_custkey").isNotNull())
    return latest_per_key(raw, ["c_custkey"], "_ingested_at").select(*[F.col(src).alias(dst) for src, dst in columns])


# ------------------------------------------------------------------ marts

FCT_COLUMNS = [
    "order_key", "customer_key", "line_number", "part_key", "supplier_key", "order_date",
    "order_year", "order_month", "order_status", "order_status_label", "order_priority",
    "clerk_id", "quantity", "extended_price", "discount_pct", "tax_pct", "net_price",
    "gross_price", "ship_date", "ship_mode", "customer_name", "market_segment",
    "account_balance",
]


FCT_CUSTOMER_COLUMNS = ["customer_name", "market_segment", "account_balance"]


def order_lines(stg_orders: DataFrame, stg_lineitems: DataFrame) -> DataFrame:
    """Orders x lines on the order key, both sides shuffled once on it."""
    o = stg_orders.select(
        "order_key", "customer_key", "order_date", "order_year", "order_month",
        "order_status", "order_status_label", "order_priority", "clerk_id",
    )
    li = stg_lineitems.select(
        "order_key", "line_number", "part_key", "supplier_key", "quantity", "extended_price",
        "discount_pct", "tax_pct", "net_price", "gross_price", "ship_date", "ship_mode",
    )
    return o.join(li, "order_key", "inner")


def order_fact(stg_orders: DataFrame, stg_lineitems: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Line-grain fact: order lines with their customer attached.

    The customer side has one row per key and joins on customer_key; adaptive
    execution broadcasts it when its measured size is small enough.
    """
    c = stg_customers.select("customer_key", *FCT_CUSTOMER_COLUMNS)
    return order_lines(stg_orders, stg_lineitems).join(c, "customer_key", "left").select(*FCT_COLUMNS)


def revenue_lines(stg_orders: DataFrame, stg_lineitems: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """The order lines with the one customer attribute that the revenue mart groups by."""
    segments = stage_customer_attributes(raw_customers, ["market_segment"])
    return order_lines(stg_orders, stg_lineitems).join(segments, "customer_key", "left")


MART_KEYS = ["order_date", "order_year", "order_month", "market_segment", "order_status_label"]


def revenue_mart(fct: DataFrame) -> DataFrame:
    """Daily revenue by date, year, month, segment and status label."""
    net = money("net_price")
    orders = F.count_distinct("order_key")
    return fct.groupBy(*MART_KEYS).agg(
        orders.alias("order_count"),
        F.count(F.lit(1)).alias("lineitem_count"),
        F.sum("quantity").alias("total_quantity"),
        round_half_up(F.sum(money("extended_price")), 2).alias("gross_revenue"),
        round_half_up(F.sum(net), 2).alias("net_revenue"),
        round_half_up(F.sum(money("gross_price")), 2).alias("total_revenue_with_tax"),
        round_half_up(F.try_divide(F.sum(net), F.count(net).cast("decimal(20,0)")), 2).alias("avg_lineitem_value"),
        round_half_up(F.try_divide(F.sum(net), orders.cast("decimal(20,0)")), 2).alias("revenue_per_order"),
    )


def fanout_fact(raw_orders: DataFrame, raw_lineitems: DataFrame) -> DataFrame:
    """Raw orders joined to all their raw lines: the fanned-out fact."""
    o = raw_orders.select("o_orderkey", "o_custkey", "o_totalprice", "o_orderdate")
    li = raw_lineitems.select("l_orderkey", "l_linenumber", "l_extendedprice", "l_quantity")
    return o.join(li, o.o_orderkey == li.l_orderkey, "inner").select(
        "o_orderkey", "o_custkey", "o_totalprice", "o_orderdate",
        "l_linenumber", "l_extendedprice", "l_quantity",
    )


def line_grain_rebuild(raw_orders: DataFrame, raw_lineitems: DataFrame) -> DataFrame:
    """The order fact rebuilt straight from RAW at line grain (nine columns)."""
    o = raw_orders.select("o_orderkey", "o_custkey", "o_orderdate", "o_orderstatus")
    li = raw_lineitems.select("l_orderkey", "l_linenumber", "l_extendedprice", "l_quantity", "l_discount")
    return o.join(li, o.o_orderkey == li.l_orderkey, "inner").select(
        F.col("o_orderkey").alias("order_key"),
        F.col("o_custkey").alias("customer_key"),
        F.col("o_orderdate").alias("order_date"),
        F.col("o_orderstatus").alias("order_status"),
        F.col("l_linenumber").alias("line_number"),
        F.col("l_extendedprice").alias("extended_price"),
        F.col("l_quantity").alias("quantity"),
        F.col("l_discount").alias("discount_pct"),
        net_price("l_extendedprice", "l_discount").alias("net_price"),
    )


def order_grain_summary(raw_orders: DataFrame, raw_lineitems: DataFrame) -> DataFrame:
    """Order-grain summary: line count, gross and net revenue per order.

    Lines are pre-aggregated per order key before the join, so the join moves
    one row per order instead of one per line; repeated order rows then
    multiply the per-order partials exactly as the pairwise join would.
    """
    per_order = raw_lineitems.filter(F.col("l_orderkey").isNotNull()).groupBy("l_orderkey").agg(
        F.count("l_linenumber").alias("n_lines"),
        F.sum(money("l_extendedprice")).alias("gross"),
        F.sum(money("l_extendedprice") * (F.lit(1) - money("l_discount"))).alias("net"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    o = raw_orders.select("o_orderkey", "o_custkey", "o_orderdate")
    joined = o.join(per_order, o.o_orderkey == per_order.l_orderkey, "inner")
    return joined.groupBy(
        F.col("o_orderkey").alias("order_key"),
        F.col("o_custkey").alias("customer_key"),
        F.col("o_orderdate").alias("order_date"),
    ).agg(
        F.sum("n_lines").cast("long").alias("line_item_count"),
        F.sum("gross").cast("double").alias("gross_revenue"),
        F.sum("net").cast("double").alias("net_revenue"),
    )


# ------------------------------------------------------------------- jobs

def _raw(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_orders(_raw(spark, data_dir, "raw_orders"))


def stg_lineitems(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_lineitems(_raw(spark, data_dir, "raw_lineitems"))


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_customers(_raw(spark, data_dir, "raw_customers"))


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = stage_customer_attributes(_raw(spark, data_dir, "raw_customers"), FCT_CUSTOMER_COLUMNS)
    return order_fact(stg_orders(spark, data_dir), stg_lineitems(spark, data_dir), customers)


def mart_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_mart(revenue_lines(
        stg_orders(spark, data_dir), stg_lineitems(spark, data_dir), _raw(spark, data_dir, "raw_customers")))


def fct_orders_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return fanout_fact(_raw(spark, data_dir, "raw_orders"), _raw(spark, data_dir, "raw_lineitems"))


def rebuild_line_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_grain_rebuild(_raw(spark, data_dir, "raw_orders"), _raw(spark, data_dir, "raw_lineitems"))


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_grain_summary(_raw(spark, data_dir, "raw_orders"), _raw(spark, data_dir, "raw_lineitems"))


def models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five models over one set of raw tables, sharing their scans."""
    so = stg_orders(spark, data_dir)
    sl = stg_lineitems(spark, data_dir)
    sc = stg_customers(spark, data_dir)
    mart = revenue_mart(revenue_lines(so, sl, _raw(spark, data_dir, "raw_customers")))
    return {"stg_orders": so, "stg_lineitems": sl, "stg_customers": sc, "fct_orders": fct_orders(spark, data_dir),
            "mart_revenue": mart}
