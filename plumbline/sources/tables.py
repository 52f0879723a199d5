"""Declared schemas of the delivered tables and how to read them.

Every job reads its inputs by path through `read_table`, with the declared
schema, so no schema inference runs and Catalyst can push filters and column
pruning into the parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared schema of each delivered table, column names in lower case.
SCHEMAS: dict[str, str] = {
    "raw_orders": (
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
        "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING, o_clerk STRING, o_shippriority INT, "
        "o_comment STRING, _ingested_at TIMESTAMP_NTZ"
    ),
    "raw_lineitems": (
        "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, l_quantity DOUBLE, "
        "l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, l_returnflag STRING, "
        "l_linestatus STRING, l_shipdate TIMESTAMP_NTZ, l_commitdate TIMESTAMP_NTZ, "
        "l_receiptdate TIMESTAMP_NTZ, l_shipinstruct STRING, l_shipmode STRING, l_comment STRING, "
        "_ingested_at TIMESTAMP_NTZ"
    ),
    "raw_customers": (
        "c_custkey BIGINT, c_name STRING, c_address STRING, c_nationkey INT, c_phone STRING, "
        "c_acctbal DOUBLE, c_mktsegment STRING, c_comment STRING, _ingested_at TIMESTAMP_NTZ"
    ),
    "raw_suppliers": (
        "s_suppkey BIGINT, s_name STRING, s_address STRING, s_nationkey INT, s_phone STRING, "
        "s_acctbal DOUBLE, s_comment STRING, _ingested_at TIMESTAMP_NTZ"
    ),
    "lineage_edges": (
        "edge_id BIGINT, src STRING, dst STRING, declared_by STRING, declared_at TIMESTAMP_NTZ"
    ),
    "load_log": (
        "load_id BIGINT, build_id BIGINT, layer STRING, table_name STRING, started_at TIMESTAMP_NTZ, "
        "finished_at TIMESTAMP_NTZ, status STRING, rows_loaded BIGINT, bytes_loaded BIGINT, "
        "error_message STRING"
    ),
    "agent_calls": (
        "call_id BIGINT, run_id BIGINT, seq INT, kind STRING, tool_name STRING, model STRING, "
        "started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, status STRING, input_tokens BIGINT, "
        "output_tokens BIGINT, args STRING, _received_at TIMESTAMP_NTZ"
    ),
    "findings": (
        "finding_id BIGINT, run_id BIGINT, check_type STRING, table_name STRING, column_name STRING, "
        "severity STRING, metric_value DOUBLE, affected_rows BIGINT, raised_at TIMESTAMP_NTZ, "
        "detail STRING"
    ),
    "expectations": (
        "table_name STRING, layer STRING, min_rows BIGINT, loaded_at_column STRING, "
        "warn_after_hours INT, error_after_hours INT"
    ),
    "load_files": (
        "file_id BIGINT, load_id BIGINT, raw_table STRING, load_day TIMESTAMP_NTZ, file_path STRING, row_count BIGINT"
    ),
}

# The raw layer: order-analytics loads.
RAW_TABLES = ("raw_orders", "raw_lineitems", "raw_customers", "raw_suppliers")
# The eight data tables: raw loads plus the quality metadata.
DATA_TABLES = RAW_TABLES + ("lineage_edges", "load_log", "agent_calls", "findings")
# Every delivered table, including the fixed expectations list.
ALL_TABLES = DATA_TABLES + ("expectations",)

# Time column of each table that records when its rows were loaded.
LOADED_AT = {
    "raw_orders": "_ingested_at",
    "raw_lineitems": "_ingested_at",
    "raw_customers": "_ingested_at",
    "raw_suppliers": "_ingested_at",
    "lineage_edges": "declared_at",
    "load_log": "started_at",
    "agent_calls": "_received_at",
    "findings": "raised_at",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one delivered table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))


def delivered_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The delivered table with the declared columns, checked against the schema its files have.

    Upper-case column names count as lower-case ones. Raises if the file is missing or a declared
    column is missing or of another type.
    """
    path = table_path(data_dir, name)
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    delivered = {c.lower(): t for c, t in spark.read.parquet(path).dtypes}
    wrong = [f.name for f in schema_of(name) if delivered.get(f.name.lower()) != f.dataType.simpleString()]
    if wrong:
        raise ValueError(f"{name}: columns that are missing or of another type: {', '.join(wrong)}")
    return read_table(spark, data_dir, name)


def read_tables(spark: SparkSession, data_dir: str, names=ALL_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a single-file table.

    The stream source needs a directory or a glob; a one-character glob on the
    last letter matches exactly the one file (or directory) named `path`.
    """
    if path.endswith(".parquet"):
        return path[:-1] + "[t]"
    return path


def read_stream(spark: SparkSession, data_dir_or_path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a delivered table as a file stream with its declared schema.

    `data_dir_or_path` is either the folder holding `<name>.parquet` or a
    folder into which files of that table arrive.
    """
    path = data_dir_or_path
    single = table_path(data_dir_or_path, name)
    if path_exists(spark, single):
        path = stream_path(single)
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
