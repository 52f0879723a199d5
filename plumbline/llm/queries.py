"""The corpus operators as jobs over a folder of tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm.fewest_sequences import pack_into_fewest
from plumbline.llm.fingerprints import fingerprint_edits
from plumbline.llm.importance import resample
from plumbline.llm.language_id import identify_languages, train
from plumbline.llm.manifest import audit_copy
from plumbline.llm.mixing import mix_sources, text_topic
from plumbline.llm.near_duplicates import near_duplicates
from plumbline.llm.packing import pack_documents
from plumbline.llm.page_text import main_text
from plumbline.llm.repeated_passages import remove_repeated_passages
from plumbline.llm.shards import shard_documents
from plumbline.llm.similar_vectors import similar_vectors
from plumbline.llm.toxicity import LIKELY, score_toxicity, train_chain

SHARDS = 16


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's definition from `folder`, or from the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of near-equal bytes, alike in language, source and length."""
    found = shard_documents(table(spark, folder, "documents"), shards=SHARDS)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without menus, adverts and other furniture."""
    return main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(documents.where(~held_out), tokenizer_file("piece_bpe_32k.model"))
    found = identify_languages(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def scored_toxicity(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """`documents` with the chance of being junk (p_junk) and toxic (p_toxic), learned from the labels."""
    labels = table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return score_toxicity(documents, train_chain(documents, labels, ["junk", "toxic"]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document and whether it is rejected for it."""
    scored = scored_toxicity(spark, table(spark, folder, "documents"), folder)
    return scored.select("doc_id", "p_junk", "p_toxic", (F.col("p_toxic") >= LIKELY).alias("toxic"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json").decode())


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages that an earlier document has."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a half-replaced copy, with their likeness."""
    return fingerprint_edits(table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A sample of the documents with flatter shares of sources, languages and topics."""
    found = mix_sources(table(spark, folder, "documents"))
    return found.select("doc_id", "source", "lang", text_topic(F.coalesce("text", F.lit(""))).alias("topic"), "chance")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates(table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its links to others at cosine 0.95 or more."""
    return similar_vectors(table(spark, folder, "embeddings"))


def fewest_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of as few sequences of at most 2048 tokens as can be found."""
    return pack_into_fewest(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json").decode())


def audited_documents(documents: DataFrame) -> DataFrame:
    """Every document's place in the manifest of all, and whether its `received_text` still belongs there."""
    found = audit_copy(documents, ["doc_id", "source", "lang", "n_chars", "text"], "source", "doc_id",
                       {"text": "received_text"})
    return found.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the twentieth drawn for it."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
