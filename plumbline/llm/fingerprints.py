"""Document fingerprints by locally consistent parsing.

A text's bytes are cut into phrases whose borders depend only on the bytes
nearby: runs of a repeated symbol become one symbol, deterministic coin tossing
turns neighbouring symbols into labels from a small set, and phrases begin at
the labels' local maxima. Phrases get names from their content and are parsed
again, level by level. Equal substrings therefore share all names but those at
their edges, wherever they stand.

The names of the upper levels are kept as the smallest hash in each of 64
bins. The share of equal bins estimates how alike two texts are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.words import BYTE_VALUES, Powers, mix, range_hashes

BINS = 64
LEVELS = 4
LEAST_LEVEL = 2
SLAB_BYTES = 1 << 20
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
PHRASE_POWERS = Powers(np.uint64(0xC2B2AE3D27D4EB4F))
DE_BRUIJN = np.uint64(0x03F79D71B4CB0A89)
BIT_OF = np.zeros(64, np.uint8)
BIT_OF[((np.uint64(1) << np.arange(64, dtype=np.uint64)) * DE_BRUIJN) >> np.uint64(58)] = np.arange(64)


def _previous(values: np.ndarray, first: np.ndarray, at_start: int) -> np.ndarray:
    """Each value's predecessor in its text."""
    before = np.empty_like(values)
    before[1:] = values[:-1]
    before[first] = at_start
    return before


def _starts(begins: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where something begins, and which of them begin a text."""
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, first)


def _parse(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of each text; `first` holds where each (never empty) text begins."""
    changes = names != _previous(names, first, 0)
    changes[first] = True
    starts, first = _starts(changes, first)
    run = np.diff(starts, append=len(names)).astype(np.uint64)
    names = np.where(run > 1, mix(names[starts] + run), names[starts])

    # Coin tossing: the lowest bit that tells a symbol from the one before, and that bit's value.
    differs = names ^ _previous(names, first, 0)
    lowest = BIT_OF[((differs & (~differs + np.uint64(1))) * DE_BRUIJN) >> np.uint64(58)]
    labels = (2 * lowest + ((names >> lowest.astype(np.uint64)) & np.uint64(1)).astype(np.uint8)).astype(np.uint8)
    for _ in range(3):
        before = _previous(labels, first, 0)
        before[first] = labels[first] ^ 1
        lowest = LOWEST_BIT[labels ^ before]
        labels = 2 * lowest + ((labels >> lowest) & 1)

    after = np.zeros_like(labels)
    after[:-1] = labels[1:]
    begins = (labels > _previous(labels, first, 255)) & (labels >= after)
    begins[first] = True
    starts, first = _starts(begins, first)
    return range_hashes(names, starts, np.append(starts[1:], len(names)), PHRASE_POWERS), first


LOWEST_BIT = np.array([(x & -x).bit_length() - 1 if x else 0 for x in range(256)], np.uint8)


def fingerprint_bins(texts: list[bytes]) -> np.ndarray:
    """A row of BINS values for each text; equal texts have equal rows."""
    out = np.full((len(texts), BINS), EMPTY, np.uint64)
    size = np.array([len(t) for t in texts], np.int64)
    rows = np.flatnonzero(size)
    if not len(rows):
        return out
    names = BYTE_VALUES[np.frombuffer(b"".join(texts), np.uint8)]
    first = (np.cumsum(size) - size)[rows]
    flat = out.reshape(-1)
    for level in range(1, LEVELS + 1):
        names, first = _parse(names, first)
        if level >= LEAST_LEVEL:
            row = np.repeat(rows, np.diff(first, append=len(names)))
            hashed = mix(names + np.uint64(level))
            np.minimum.at(flat, row * BINS + (hashed >> np.uint64(58)).astype(np.int64), hashed)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bins among those that either text fills; 1 for two empty texts."""
    filled = (a != EMPTY) | (b != EMPTY)
    n = filled.sum(1)
    return np.where(n > 0, ((a == b) & filled).sum(1) / np.maximum(n, 1), 1.0)


def as_text(bins: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal strings, 16 bits of each bin."""
    short = np.where(bins == EMPTY, np.uint64(0), (bins & np.uint64(0xFFFF))).astype(">u2")
    return [row.tobytes().hex() for row in short]


def _slabs(texts: Iterator[tuple]) -> Iterator[list[tuple]]:
    held, size = [], 0
    for item in texts:
        held.append(item)
        size += len(item[1] or "")
        if size >= SLAB_BYTES:
            yield held
            held, size = held[-1:], 0
    yield held


def with_next(documents: DataFrame) -> DataFrame:
    """The documents in stretches of descending doc_id, each stretch closed by the next one's first document.

    Columns: doc_id, text, stretch, closing. Only the bounds of the stretches,
    a few for each shuffle partition, pass through the driver. The last
    stretch is closed by the very first document.
    """
    spark = documents.sparkSession
    stretches = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = documents.approxQuantile("doc_id", [i / stretches for i in range(1, stretches)], 0.1 / stretches)
    cuts = sorted({int(c) for c in cuts})
    stretch = F.lit(0)
    if cuts:
        bounds = F.array(*[F.lit(c).cast("long") for c in cuts])
        stretch = F.size(F.filter(bounds, lambda c: c < F.col("doc_id")))
    heads = documents.select("doc_id", stretch.alias("stretch")).groupBy("stretch").agg(F.max("doc_id").alias("head"))
    heads = sorted((r["stretch"], r["head"]) for r in heads.collect())
    closes = [(head, heads[(i + 1) % len(heads)][0]) for i, (_, head) in enumerate(heads)]
    closing = F.broadcast(spark.createDataFrame(closes, "doc_id long, closes int"))
    own = documents.withColumn("stretch", stretch).withColumn("closing", F.lit(False))
    copies = documents.join(closing, "doc_id").withColumnRenamed("closes", "stretch").withColumn("closing", F.lit(True))
    return own.unionByName(copies).repartition("stretch").sortWithinPartitions(
        "stretch", "closing", F.desc("doc_id"))


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare.

    In the edited copy the last half of the code points (rounded down) is
    replaced by as many from the start of the next document in descending
    order of doc_id; the first document follows the last. Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next. Null texts count as empty; rows without doc_id are left out;
    of rows with one doc_id each is a document. Other columns are not read.
    """
    texts = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for slab in _slabs(rows):
            plain = [text or "" for _, text, _, _ in slab]
            # A closing row only serves as the neighbour of the row before it.
            at = [i for i in range(len(slab) - 1) if not slab[i][3]]
            if not at:
                continue
            edited = [(plain[i][: len(plain[i]) - len(plain[i]) // 2] + plain[i + 1][: len(plain[i]) // 2]).encode()
                      for i in at]
            own = fingerprint_bins([t.encode() for t in plain])
            changed = fingerprint_bins(edited)
            after = own[[i + 1 for i in at]]
            own = own[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array([slab[i][0] for i in at], pa.int64()), pa.array([len(plain[i]) for i in at], pa.int64()),
                 pa.array([hashlib.sha256(t).hexdigest() for t in edited]), pa.array(as_text(own)),
                 pa.array(as_text(changed)), pa.array(likeness(own, changed)), pa.array(likeness(own, after))],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return with_next(texts).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")
