"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with
their columns; the last returns the packed pieces. Stages are written to the
shared folder and read back, so each starts from finished files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm.mixing import mix_sources
from plumbline.llm.near_duplicates import near_duplicates
from plumbline.llm.packing import pack_documents
from plumbline.llm.queries import scored_toxicity, table, tokenizer_file
from plumbline.llm.repeated_passages import remove_repeated_passages
from plumbline.llm.staging import staged
from plumbline.llm.toxicity import LIKELY


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not likely to be toxic."""
    return scored_toxicity(spark, docs, folder).where(F.col("p_toxic") < LIKELY).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    dropped = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, docs["doc_id"] == F.col("_dropped"), "left_anti")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those left without text go."""
    cleaned = remove_repeated_passages(docs.withColumn("_had_text", F.length("text") > 0))
    left = cleaned.where("_had_text is null or not _had_text or text != ''").drop("_had_text")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample with flatter shares of sources, languages and topics."""
    return mix_sources(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens as pieces of training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json").decode())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("mixing", mix_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder`."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
