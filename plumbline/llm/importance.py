"""Drawing the documents that are most like a target corpus, by hashed word runs.

A text's features are its runs of one to three words, each hashed to a bucket. A
bucket gains what the target holds more of it than the documents do, on a log scale; a
document weighs what its features gain. Adding Gumbel noise to the weights and taking the
highest scores draws documents in proportion to their weights, without replacement.

To count the features of a corpus, texts are cut into lines. Equal lines are counted
first, then the features of each distinct line once, times its occurrences. Runs that cross
from one line to the next are counted apart, from the few words around each line's end.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.staging import ranked, staged
from plumbline.llm.words import LOWER, SLAB_BYTES, text_bytes

BUCKETS = 10_000
RUN_WORDS = 3
SHARE_PERCENT = 5
FEWEST_WORDS = 20
SEED = 42
LONG_RUN = 64  # bytes; longer ones are hashed one by one

# Words are made of digits, letters and all characters beyond ASCII.
INSIDE = np.zeros(256, bool)
INSIDE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
NEWLINE = 10


def _crc_steps() -> np.ndarray:
    """What each byte does to a CRC-32, from the polynomial of zlib.crc32."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ np.uint32(0xEDB88320), steps >> 1).astype(np.uint32)
    return steps


CRC_STEPS = _crc_steps()


def crc32_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """CRC-32 of data[start:end] for each pair of bounds, going on from the checksums `before`."""
    found = np.zeros(len(starts), np.uint32) if before is None else before.copy()
    length = ends - starts
    for i in np.flatnonzero(length > LONG_RUN):
        found[i] = zlib.crc32(data[starts[i] : ends[i]], int(found[i]))
    order = np.argsort(-np.where(length > LONG_RUN, 0, length), kind="stable")
    at, length = starts[order], np.where(length > LONG_RUN, 0, length)[order]
    state = ~found[order]
    for k in range(int(length[0]) if len(length) else 0):
        n = int(np.searchsorted(-length, -k))  # how many are longer than k
        state[:n] = CRC_STEPS[(state[:n] ^ data[at[:n] + k]) & 0xFF] ^ state[:n] >> 8
    found[order] = ~state
    return found


class Features:
    """Word runs of some texts: the bucket of each and the text it is in."""

    def __init__(self, data: np.ndarray, cuts: np.ndarray, crossing: bool = False, buckets: int = BUCKETS,
                 known_words: int = 0):
        """`data` holds texts that start at `cuts`; `crossing` takes only runs over a line's end.

        Runs that lie within the first `known_words` words are left out.
        """
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = INSIDE[data]
        edge = inside[1:] != inside[:-1]
        edge[cuts] |= inside[1:][cuts] | inside[:-1][cuts]
        starts = np.flatnonzero(edge[:-1] & inside[1:-1])
        ends = np.flatnonzero(edge[1:] & inside[1:-1]) + 1
        text = np.searchsorted(cuts, starts, "right") - 1
        self.words = np.bincount(text, minlength=len(cuts))
        line = np.searchsorted(np.flatnonzero(data == NEWLINE), starts) if crossing else None
        # The words again, each with a blank before it, so that a run is one range of bytes.
        size = ends - starts + 1
        to = np.cumsum(size)
        joined = np.repeat(starts - 1 - (to - size), size) + np.arange(to[-1] if len(to) else 0)
        joined = LOWER[data[joined]] if len(data) else np.zeros(0, np.uint8)
        joined[to - size] = 32
        first = np.arange(len(starts))
        if crossing:
            near = np.minimum(first + RUN_WORDS - 1, len(first) - 1)
            first = first[(line[near] != line) | (text[near] != text)]
        crc = crc32_ranges(joined, (to - size)[first] + 1, to[first])
        found = []
        for more in range(RUN_WORDS):
            if more:
                whole = first + more < len(text)
                first, crc = first[whole], crc[whole]
                whole = text[first + more] == text[first]
                first, crc = first[whole], crc[whole]
                crc = crc32_ranges(joined, (to - size)[first + more], to[first + more], crc)
            counted = first + more >= known_words
            if crossing:
                counted &= line[first + more] != line[first]
            found.append((text[first[counted]], crc[counted] % np.uint32(buckets)))
        self.text, self.bucket = (np.concatenate(x) for x in zip(*found))


def features_of(column: pa.Array, crossing: bool = False, buckets: int = BUCKETS) -> Iterator[tuple[int, Features]]:
    """The features of each text with the number of the first text they belong to.

    Several texts come at a time; a long one comes alone, in parts that share no feature.
    """
    data, offsets = text_bytes(column)
    row, n = 0, len(offsets) - 1
    while row < n:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLAB_BYTES, "right")) - 1)
        lo, hi = int(offsets[row]), int(offsets[last])
        if hi - lo <= 2 * SLAB_BYTES:
            yield row, Features(data[lo:hi], offsets[row:last] - lo, crossing, buckets)
        else:
            tail, words = np.zeros(0, np.uint8), 0
            while lo < hi:
                to = min(hi, lo + SLAB_BYTES)
                while to < hi and INSIDE[data[to]]:
                    to += 1
                part = np.concatenate([tail, data[lo:to]])
                found = Features(part, np.zeros(1, np.int64), crossing, buckets, known_words=words)
                found.words = found.words - words
                yield row, found
                # The last words go before the next part, with the line ends around them.
                ends = np.flatnonzero(np.diff(INSIDE[part].astype(np.int8), prepend=0) == 1)
                words = min(RUN_WORDS - 1, len(ends))
                tail, lo = part[ends[-words] :] if words else part[:0], to
        row = last


def _count(texts: DataFrame, crossing: bool, buckets: int) -> DataFrame:
    """`bucket`, `n` of all features in `text`, each row counting `times`; one row per bucket and task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            times = batch.column(1).to_numpy()
            for row, found in features_of(batch.column(0), crossing, buckets):
                np.add.at(total, found.bucket, times[row + found.text])
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    return texts.select("text", "times").mapInArrow(run, "bucket long, n long")


def feature_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows of `text` fall into each bucket."""
    whole = texts.select(F.col("text").cast("string").alias("text")).where("text is not null")
    lines = whole.select(F.explode(F.split("text", "\n", -1)).alias("text")).where("text != ''")
    lines = lines.groupBy("text").agg(F.count(F.lit(1)).alias("times"))
    several = whole.where(F.contains("text", F.lit("\n"))).withColumn("times", F.lit(1).cast("long"))
    counted = _count(lines, False, buckets).union(_count(several, True, buckets))
    total = np.zeros(buckets, np.int64)
    for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[r.bucket] = r.n
    return total


def gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a document's weight, in thousandths, with one count added to each."""
    t, s = target.astype(float), source.astype(float)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(documents: DataFrame, gain: np.ndarray) -> DataFrame:
    """`doc_id`, `n_words`, `n_features` and `weight` of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(gain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weight = np.zeros((3, batch.num_rows), np.int64)
            for row, found in features_of(batch.column(1), buckets=len(shared.value)):
                to = slice(row, row + len(found.words))
                words[to] += found.words
                features[to] += np.bincount(found.text, minlength=len(found.words))
                # Sums of whole numbers far below 2^53 are exact as doubles.
                weight[to] += np.bincount(found.text, shared.value[found.bucket], len(found.words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (words, features, weight))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def resample(documents: DataFrame, target: DataFrame, share_percent: int = SHARE_PERCENT, fewest_words: int = FEWEST_WORDS,
             seed: int = SEED, buckets: int = BUCKETS) -> DataFrame:
    """Score every document for its likeness to `target` and draw `share_percent` of those with enough words.

    Returns doc_id, n_features, weight, score and rank: 1, 2, 3, ... for drawn documents from the
    highest score down (ties to the smaller doc_id), null for the others. Null and empty texts
    have no features and weigh 0; repeated rows are scored each; other columns are not read;
    an empty table gives no rows.
    """
    weighed = weigh(documents, gains(feature_counts(target, buckets), feature_counts(documents, buckets)))
    drawn_hash = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn_hash.cast("double") + 0.5) / 4294967296.0)))
    scored = weighed.withColumn("score", F.col("weight") + noise).withColumn("eligible", F.col("n_words") >= fewest_words)
    placed = ranked(staged(scored, "scores"), ["eligible"], [F.desc("score"), "doc_id"], "place", "size")
    drawn = F.col("eligible") & (F.col("place") < F.expr(f"size * {share_percent} div 100"))
    return placed.select("doc_id", "n_features", "weight", "score", F.when(drawn, F.col("place") + 1).alias("rank"))
