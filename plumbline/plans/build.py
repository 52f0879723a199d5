"""Build the layered models in dependency order and persist the marts.

Staged models are registered as temporary views (lazy relations); the order
fact and the revenue mart are written as tables of the marts layer, stamped
with their build time, replacing any earlier build. A model whose inputs
failed is skipped; the others still build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.plans import models as m
from plumbline.sources.catalog import create_layers, write_table
from plumbline.sources.tables import read_table

# model -> (layer, models it reads)
MODEL_GRAPH = {
    "stg_orders": ("staging", []),
    "stg_lineitems": ("staging", []),
    "stg_customers": ("staging", []),
    "fct_orders": ("marts", ["stg_orders", "stg_lineitems", "stg_customers"]),
    "mart_revenue": ("marts", ["fct_orders"]),
}


def build_order(graph=MODEL_GRAPH) -> list[str]:
    """Models sorted so each comes after the models it reads."""
    done: list[str] = []
    while len(done) < len(graph):
        ready = [k for k, (_, deps) in graph.items() if k not in done and all(d in done for d in deps)]
        if not ready:
            raise ValueError("model graph has a cycle")
        done += sorted(ready)
    return done


def build_models(spark: SparkSession, data_dir: str, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Build all models and report their rows; raw tables come from `tables` if given, else as delivered."""
    raw = lambda name: tables[name] if tables else read_table(spark, data_dir, name)
    create_layers(spark)
    built: dict[str, DataFrame] = {}
    report = []

    def define(name: str) -> DataFrame:
        if name == "stg_orders":
            return m.stage_orders(raw("raw_orders"))
        if name == "stg_lineitems":
            return m.stage_lineitems(raw("raw_lineitems"))
        if name == "stg_customers":
            return m.stage_customers(raw("raw_customers"))
        if name == "fct_orders":
            return m.order_fact(built["stg_orders"], built["stg_lineitems"], built["stg_customers"])
        if name == "mart_revenue":
            return m.revenue_mart(built["fct_orders"])
        raise KeyError(name)

    for name in build_order():
        layer, deps = MODEL_GRAPH[name]
        if any(d not in built for d in deps):
            report.append((name, layer, None))
            continue
        try:
            df = define(name)
            if layer == "staging":
                df.createOrReplaceTempView(name)
                built[name] = spark.table(name)
            else:
                stamped = df.withColumn("_built_at", F.current_timestamp().cast("timestamp_ntz"))
                written = write_table(stamped, "marts", name)
                built[name] = written.drop("_built_at")
            report.append((name, layer, built[name].count()))
        except Exception:  # a failed model skips only its dependants
            report.append((name, layer, None))
    return spark.createDataFrame(report, "model string, layer string, row_count long")
