"""Cutting a corpus into shards of near-equal bytes with a K-d tree over metadata.

Each document is a point: its language, source and length, each scaled to 0..1.
Starting from one node with all documents, every node is cut at the weighted
median of its widest dimension until the leaves hold the target bytes. So a
shard holds documents alike in their metadata, and all shards are the same size.

Medians are found without sorting: a dimension's order is one integer, and the
bytes per value of its leading bits show where the median lies, 12 bits more in
each pass over all nodes at once. Documents with equal metadata are ordered by
the hash of their text, so equal texts stay together unless a cut must go
through them; such a cut goes by doc_id.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.llm.staging import numbered, staged

DIMENSIONS = ["at_lang", "at_source", "at_length"]
COORDINATE_BITS = 12
TEXT_BITS = 24
ID_BITS = 24
PASS_BITS = 12
KEY_BITS = COORDINATE_BITS + TEXT_BITS + ID_BITS
#: A cut may miss the median by this share of a node's bytes to keep equal texts together.
TOLERANCE = 0.005


def _hashed_bits(column: Column | str, bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(column), 64 - bits)


def points(documents: DataFrame) -> DataFrame:
    """doc_id, size and text_crc32 of each document, and its place in each dimension.

    Documents with equal texts share one place: that of their smallest language and source.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    top = 1 << COORDINATE_BITS
    # 40 doublings cover every length a string can have.
    length = F.least(F.lit(top - 1), (F.log2(F.length(text) + 1.0) * (top / 40)).cast("long"))
    own = staged(
        documents.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
            *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")],
            length.alias("at_length"),
        ),
        "sizes")
    shared = own.groupBy("text_hash").agg(
        *[_hashed_bits(F.min(c), COORDINATE_BITS).alias(f"at_{c}") for c in ("lang", "source")])
    return own.join(shared, "text_hash").select(
        "doc_id", "size", "text_crc32", *DIMENSIONS,
        (F.shiftleft(F.shiftrightunsigned("text_hash", 64 - TEXT_BITS), ID_BITS) + _hashed_bits("doc_id", ID_BITS)).alias("tie"))


def _picked(values: dict[int, int], node: Column) -> Column:
    """The value of each row's node, from one small value per node."""
    return F.element_at(F.array(*[F.lit(values.get(i, 0)).cast("long") for i in range(max(values) + 1)]), node + 1)


def _order(widest: dict[int, int]) -> Column:
    """A row's place in the order of its node's widest dimension."""
    dimension = _picked(widest, F.col("node"))
    at = F.element_at(F.array(*DIMENSIONS), dimension.cast("int") + 1)
    return F.shiftleft(at, TEXT_BITS + ID_BITS) + F.col("tie")


def _medians(nodes: DataFrame, order: Column) -> dict[int, int]:
    """For each node the first order value that belongs to its upper half."""
    ordered = nodes.select("node", "size", order.alias("order"))
    low, below, half, done = {}, {}, {}, {}
    for bits in range(PASS_BITS, KEY_BITS + 1, PASS_BITS):
        rest = KEY_BITS - bits
        rows = ordered
        if low:
            inside = F.shiftright("order", rest + PASS_BITS) == _picked({n: v >> (rest + PASS_BITS) for n, v in low.items()}, F.col("node"))
            rows = ordered.where(inside)
        cells = rows.groupBy("node", F.shiftright("order", rest).alias("cell")).agg(F.sum("size").alias("size"))
        upto = Window.partitionBy("node").orderBy("cell")
        cells = cells.withColumn("upto", F.sum("size").over(upto))
        if not low:
            half = {r["node"]: r["total"] / 2 for r in cells.groupBy("node").agg(F.sum("size").alias("total")).collect()}
        wanted = {n: math.ceil(half[n] - below.get(n, 0)) for n in half}
        found = cells.where(F.col("upto") >= _picked(wanted, F.col("node"))).groupBy("node").agg(
            F.min(F.struct("cell", "size", "upto")).alias("c")).select("node", "c.*").collect()
        for r in found:
            n, before = r["node"], below.get(r["node"], 0) + r["upto"] - r["size"]
            low[n], below[n] = r["cell"] << rest, before
            # The cut takes the nearer border of the median's text if that is close enough, else of its document.
            under, over = half[n] - before, before + r["size"] - half[n]
            close = bits == COORDINATE_BITS + TEXT_BITS and min(under, over) <= 2 * half[n] * TOLERANCE
            if n not in done and (close or bits == KEY_BITS):
                done[n] = (r["cell"] + (over < under)) << rest
    return done


def shard_documents(documents: DataFrame, target_bytes: int | None = None, shards: int | None = None) -> DataFrame:
    """Deal the documents of `doc_id`, `text`, `lang`, `source` into shards of at most about `target_bytes`.

    Instead of the bytes a number of shards may be given, which is rounded up
    to a power of two. Returns doc_id, size (UTF-8 bytes and one), text_crc32,
    shard (from 0) and slot (0, 1, ... without gaps in each shard), one row per
    input row. Nulls in any column count as empty; rows without doc_id are
    dealt like others. Other columns are not read. An empty table gives no rows.
    """
    nodes = staged(points(documents).withColumn("node", F.lit(0)), "points")
    if shards is None:
        total = nodes.agg(F.sum("size")).first()[0] or 0
        shards = max(1, -(-total // target_bytes))
    for _ in range(math.ceil(math.log2(shards))):
        extents = nodes.groupBy("node").agg(*[(F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS]).collect()
        if not extents:
            break
        widest = {r["node"]: max(range(len(DIMENSIONS)), key=lambda i: r[DIMENSIONS[i]]) for r in extents}
        order = _order(widest)
        cut = _picked(_medians(nodes, order), F.col("node"))
        nodes = nodes.withColumn("node", (2 * F.col("node") + (order >= cut).cast("int")).cast("int"))
    leaves = staged(nodes.select("doc_id", "size", "text_crc32", F.col("node").alias("shard")), "leaves")
    return numbered(leaves, ["shard"], ["doc_id"], "slot")
