"""Near-duplicate documents by min-max hashing of word shingles.

A document's set holds its distinct shingles of five consecutive words; a text
with fewer words counts as one shingle, a text without words has none. Two
documents are linked when their sets' Jaccard similarity is at least 0.75.

Each permutation of the hash space yields two signature values, the smallest
and the largest shingle, so a signature costs half the evaluations. Bands of
two permutations (four values) propose candidates: a pair at similarity 0.75
misses all 40 bands with a probability of 3e-7. Candidates whose signatures
agree in less than 55 % of all values (six standard deviations below a similarity
of 0.75) are dismissed; every other one is confirmed on the full sets.

Documents with equal sets are one class from the start. Inside a band's bucket
documents meet a few pivots rather than each other, and only while they belong
to different components. Pivots leave the bucket, each round takes more of them,
and rounds go on until no bucket holds an untested pair from two components. So
a group of copies costs rows in proportion to its size, and no connection is lost.

Documents that share a long passage and little else meet in many buckets without
being similar enough. So after the first round those that are left meet by their
rarest shingles instead: similar sets always share one among the rarest quarter of
each. Where they first meet in that order tells how much they can share at most,
which settles documents with a common passage without comparing their sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.components import connected_components
from plumbline.llm.staging import staged
from plumbline.llm.words import Powers, Words, mix, range_hashes, words_of

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS = 40
LEAST_AGREEMENT = 0.55
PIVOT_GROWTH = 16
WORD_POWERS = Powers(np.uint64(0xD6E8FEB86659FD93))


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, text by text, and where each text's begin."""
    count = np.diff(words.first)
    short = np.minimum(count, size)
    ends_at = np.repeat(words.first[1:], count)
    starts = np.arange(len(words.hashes))
    starts = starts[(starts + np.repeat(short, count)) <= ends_at]
    row = np.searchsorted(words.first, starts, "right") - 1
    found = range_hashes(words.hashes, starts, starts + short[row], WORD_POWERS)
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    return found[new], np.searchsorted(row[new], np.arange(len(count) + 1))


def signatures(found: np.ndarray, first: np.ndarray, bands: int = BANDS) -> tuple[np.ndarray, np.ndarray]:
    """For each text that has shingles, a 64-bit value per band and a byte per signature value."""
    begin = first[:-1][np.diff(first) > 0]
    multipliers = mix(np.arange(1, 2 * bands + 1, dtype=np.uint64)) | np.uint64(1)
    keys, sketch = np.empty((len(begin), bands), np.uint64), np.empty((len(begin), 4 * bands), np.uint8)
    for band in range(bands):
        key = np.full(len(begin), band, np.uint64)
        for i in range(4):
            permuted = found * multipliers[2 * band + i // 2] if i % 2 == 0 else permuted
            value = mix((np.maximum if i % 2 else np.minimum).reduceat(permuted, begin))
            key = mix(key + value)
            sketch[:, 4 * band + i] = value & np.uint64(255)
        keys[:, band] = key
    return keys, sketch


SIGNATURES = "doc_id long, n_shingles long, set_sum long, set_xor long, bands array<long>, sketch binary"


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch.column(1)):
            found, first = shingle_sets(words)
            n, filled = np.diff(first), np.diff(first) > 0
            sums, xors = np.zeros(len(n), np.uint64), np.zeros(len(n), np.uint64)
            offsets = np.concatenate([[0], np.cumsum(np.where(filled, BANDS, 0))]).astype(np.int32)
            values, sketches = np.zeros(0, np.uint64), np.full(len(n), None, object)
            if len(found):
                begin = first[:-1][filled]
                sums[filled] = np.add.reduceat(mix(found), begin)
                xors[filled] = np.bitwise_xor.reduceat(found, begin)
                keys, sketch = signatures(found, first)
                values, sketches[filled] = keys.ravel(), [row.tobytes() for row in sketch]
            ids = batch.column(0).slice(words.rows[0], words.rows[1] - words.rows[0])
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n, pa.int64()), pa.array(sums.view(np.int64)), pa.array(xors.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64))),
                 pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "set_sum", "set_xor", "bands", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch.column(1)):
            found, first = shingle_sets(words)
            ids = batch.column(0).slice(words.rows[0], words.rows[1] - words.rows[0])
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(found.view(np.int64)))
            yield pa.RecordBatch.from_arrays([ids, lists], ["doc_id", "shingles"])


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) whose signatures, in the next two columns, agree in enough values."""
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, 4 * BANDS) for i in (2, 3))
        enough = (left == right).sum(1) >= LEAST_AGREEMENT * 4 * BANDS
        yield batch.select([0, 1]).filter(pa.array(enough))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The `pairs` (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("_b"))
    shared = F.size(F.array_intersect("_a", "_b"))
    union = F.size("_a") + F.size("_b") - shared
    return pairs.join(left, "a").join(right, "b").where(100 * shared >= SIMILAR_PERCENT * union).select("a", "b")


def _by_rare_shingles(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """The documents of `buckets` in new ones, where every two that are similar enough still meet.

    Of n shingles a similar set has at least 75 %, so it has one of any n - 75 % + 1
    of them; if both sets take their first ones in the same order, those have one
    in common. Shingles of a single document come first in that order and
    need no bucket. `rest` counts a document's shingles from the bucket's own on:
    at the first one in common two sets can't share more than the smaller rest.
    """
    documents = buckets.select("rep", "n_shingles", "component").distinct()
    each = sets.join(documents.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi").select(
        F.col("doc_id").alias("rep"), F.explode("shingles").alias("band"))
    met = each.groupBy("band").agg(F.count(F.lit(1)).alias("met")).where("met > 1")
    shared = each.join(met, "band").groupBy("rep").agg(F.sort_array(F.collect_list(F.struct("met", "band"))).alias("shared"))
    n = F.col("n_shingles")
    first = n - F.ceil(n * SIMILAR_PERCENT / 100) + 1
    rarest = F.slice("shared", F.lit(1), F.greatest(F.lit(0), first - (n - F.size("shared"))).cast("int"))
    return documents.join(shared, "rep").select(
        "rep", "n_shingles", "component", F.size("shared").alias("size"), F.posexplode(rarest).alias("at", "b")
    ).select(F.col("b.band").alias("band"), "rep", "n_shingles", (F.col("size") - F.col("at")).cast("long").alias("rest"), "component")


def _undecided(buckets: DataFrame) -> DataFrame:
    """The buckets that hold documents of two components."""
    ends = buckets.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
    return buckets.join(ends.where("lo < hi").select("band"), "band", "left_semi")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group the documents of `doc_id`, `text` into components of near duplicates.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable by
    links) and kept (true for that document), one row per input row. Other
    columns are not read. Texts that are null, empty or without words are
    linked with nothing. Rows without doc_id are their own, with a null
    component, and kept. An empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = staged(texts.mapInArrow(_signatures, SIGNATURES), "signatures")

    set_key = ["n_shingles", "set_sum", "set_xor"]
    some = signed.where("doc_id is not null and n_shingles > 0")
    classes = staged(some.groupBy(*set_key).agg(F.min("doc_id").alias("rep")), "classes")
    reps = staged(
        classes.join(some.select(F.col("doc_id").alias("rep"), "bands", "sketch").dropDuplicates(["rep"]), "rep")
        .select("rep", "n_shingles", "bands", "sketch"), "representatives")
    in_bands = staged(
        reps.select("rep", "n_shingles", F.col("n_shingles").alias("rest"), F.explode("bands").alias("band")), "bands")
    met = in_bands.groupBy("band").agg(F.count(F.lit(1)).alias("met")).where("met > 1").select("band")
    bucketed = staged(in_bands.join(met, "band").withColumn("component", F.col("rep")), "buckets")

    # One pivot for each bucket settles most groups of copies; each round after it takes more.
    sets, tested, parts = None, None, 1
    component = classes.select("rep", F.col("rep").alias("component"))
    while True:
        part = F.pmod(F.xxhash64("rep", F.lit(parts)), F.lit(parts))
        pivots = bucketed.groupBy("band", part.alias("part")).agg(F.min("rep").alias("pivot"))
        heads = pivots.join(
            bucketed.select("band", F.col("rep").alias("pivot"), F.col("n_shingles").alias("pivot_n"),
                            F.col("rest").alias("pivot_rest"),
                            F.col("component").alias("pivot_component")),
            ["band", "pivot"],
        )
        most = F.least("rest", "pivot_rest")
        fits = 100 * most >= SIMILAR_PERCENT * (F.col("n_shingles") + F.col("pivot_n") - most)
        pairs = (
            bucketed.join(heads, "band")
            .where((F.col("component") != F.col("pivot_component")) & fits)
            .select(F.least("rep", "pivot").alias("a"), F.greatest("rep", "pivot").alias("b"))
            .distinct()
        )
        pairs = staged(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"), "candidates")
        tested = pairs if tested is None else tested.union(pairs)
        sketches = [reps.select(F.col("rep").alias(c), F.col("sketch").alias(f"_{c}")) for c in "ab"]
        promising = staged(pairs.join(sketches[0], "a").join(sketches[1], "b").select("a", "b", "_a", "_b")
                           .mapInArrow(_promising, pairs.schema), "promising")
        if sets is None:
            ids = bucketed.select(F.col("rep").alias("doc_id")).distinct()
            sets = staged(texts.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                          .mapInArrow(_sets, "doc_id long, shingles array<long>"), "shingles")
        links = staged(_linked(promising, sets), "linked")

        of = component.select(F.col("rep"), F.col("component"))
        ends = links.join(of.toDF("a", "ca"), "a").join(of.toDF("b", "cb"), "b").select("ca", "cb")
        merged = connected_components(ends).toDF("component", "into")
        component = staged(
            component.join(merged, "component", "left").select("rep", F.coalesce("into", "component").alias("component")),
            "components",
        )
        left = bucketed.drop("component").join(
            pivots.select("band", F.col("pivot").alias("rep")), ["band", "rep"], "left_anti").join(component, "rep")
        bucketed = staged(_undecided(left), "buckets")
        if parts == 1:
            bucketed = staged(_undecided(staged(_by_rare_shingles(bucketed, sets), "rare-shingles")), "buckets")
        if bucketed.isEmpty():
            break
        parts *= PIVOT_GROWTH

    grouped = classes.join(component, "rep").select(*[F.col(k).alias(f"_{k}") for k in set_key], "component")
    same = reduce(lambda x, y: x & y, [F.col(k) == F.col(f"_{k}") for k in set_key])
    return (
        signed.drop("bands", "sketch").join(grouped, same & F.col("doc_id").isNotNull(), "left")
        .withColumn("component_id", F.coalesce("component", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )
