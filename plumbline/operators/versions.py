"""Versions of a keyed record with their periods of validity, and what happened under each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.operators.asof import nearest_value
from plumbline.sources.load_days import row_hash
from plumbline.sources.storage import ensure_checkpoint_dir

SINCE_EVER = "0001-01-01 00:00:00"


def record_versions(rows: DataFrame, key: str, at: str) -> DataFrame:
    """The rows that change something, with `valid_to`: the time of the key's next change, or null.

    Rows without a key are left out. Of rows with the same key and time only the greatest counts,
    compared column by column, null lowest. A row opens a version if it is its key's first or
    differs from the one before in any column but the time. Rows are compared by 128 bits of hashes,
    so that none is carried whole to the next one. Versions are checkpointed, as their ends are
    looked up among themselves.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    values = [c for c in rows.columns if c not in (key, at)]
    one = rows.where(F.col(key).isNotNull()).groupBy(key, at).agg(F.max(F.struct(*values)).alias("_row")).select(key, at, "_row.*")
    content = one.select(*values)
    look = F.struct(at, row_hash(content).alias("a"), row_hash(content, F.lit(1)).alias("b"))
    changes = nearest_value(one.withColumn("_look", look), [key], at, "_look", "_last", strictly=True).where(
        "_last is null or _last.a <> _look.a or _last.b <> _look.b")
    opened = changes.select(key, at, *values, F.col("_last").isNull().alias("is_first")).checkpoint()
    ended = nearest_value(opened, [key], at, at, "valid_to", later=True, strictly=True)
    return ended.select(key, at, *values, "valid_to", "is_first")


def customer_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every version of each customer, and how many different orders came in while it was valid.

    Orders that came before a customer's first version count under that one.
    """
    versions = record_versions(customers, "c_custkey", "_ingested_at").withColumnRenamed("_ingested_at", "valid_from")
    opens = versions.select("c_custkey", F.when(F.col("is_first"), F.lit(SINCE_EVER).cast("timestamp_ntz")).otherwise(
        F.col("valid_from")).alias("at"), F.struct("valid_from").alias("version"))
    came = orders.where("o_orderkey is not null and o_custkey is not null").select(
        F.col("o_custkey").alias("c_custkey"), F.col("_ingested_at").alias("at"), "o_orderkey")
    events = opens.unionByName(came, allowMissingColumns=True)
    placed = nearest_value(events, ["c_custkey"], "at", "version", "under").where("o_orderkey is not null and under is not null")
    counted = placed.groupBy(F.col("c_custkey").alias("_key"), F.col("under.valid_from").alias("_from")).agg(
        F.count_distinct("o_orderkey").alias("order_count"))
    return versions.join(counted, (F.col("c_custkey") == F.col("_key")) & F.col("valid_from").eqNullSafe(F.col("_from")), "left").select(
        F.col("c_custkey").alias("customer_key"), F.col("c_name").alias("customer_name"), F.col("c_nationkey").alias("nation_key"),
        F.col("c_acctbal").alias("account_balance"), F.col("c_mktsegment").alias("market_segment"), "valid_from", "valid_to",
        F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"))
