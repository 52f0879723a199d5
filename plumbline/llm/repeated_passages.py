"""Removing passages that repeat across documents, by sliding spans of sentences.

Every run of several consecutive sentences that holds at least twenty words is
hashed, and the hashes are joined over all documents. The first document with a
run keeps it; sentences covered by a run that another document had first, or
that the same document has repeated, are removed. Each repeated sentence thus
survives once.

A sentence ends with closing punctuation or a line. A capitalised word also
begins one, so a passage pasted into the middle of a sentence is found from its
own first word. Longer sentences are also cut before the word with the smallest
hash of every eight in a row. These cuts depend on nearby words alone, so equal
passages get equal cuts wherever they stand: every common passage of fifty words
is found, and at most fifteen words at either end of it stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.staging import staged
from plumbline.llm.words import Powers, Words, range_hashes, words_of

SPAN_SENTENCES = 2
SPAN_WORDS = 20
CUT_WORDS = 8
SPAN_POWERS = Powers(np.uint64(0x8CB92BA72F3D8DD7))
CLOSING = np.isin(np.arange(256), list(b".!?"))
QUOTES = np.isin(np.arange(256), list(b"\"')]"))


def sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Index of each sentence's first word, and where each text's sentences begin."""
    n, data = len(words.hashes), words.data
    if not n:
        return np.zeros(0, np.int64), np.zeros(len(words.first), np.int64)
    last, before = data[words.ends - 1], data[np.maximum(words.ends - 2, 0)]
    closes = CLOSING[last] | (QUOTES[last] & CLOSING[before])
    lo, hi = int(words.offsets[0]), int(words.offsets[-1])
    lines = np.searchsorted(words.starts, np.flatnonzero(data[lo:hi] == 10) + lo)
    first, second = data[words.starts], data[np.minimum(words.starts + 1, len(data) - 1)]
    # Capital letters of ASCII and Latin-1, the latter as their two bytes.
    begins = ((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    begins[1:] |= closes[:-1]
    begins[lines[lines < n]] = True
    begins[words.first[:-1][words.first[:-1] < n]] = True
    sentence = np.cumsum(begins)
    here = np.arange(max(n - CUT_WORDS + 1, 0))
    least = here
    for ahead in range(1, CUT_WORDS):
        least = np.where(words.hashes[here + ahead] < words.hashes[least], here + ahead, least)
    begins[least[sentence[here] == sentence[here + CUT_WORDS - 1]]] = True
    start = np.flatnonzero(begins)
    return start, np.searchsorted(start, words.first)


def spans(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first sentence, last sentence and hash of every run that is just long enough.

    Runs grow forward from each sentence and backward from each, so that both
    ends of a repeated passage are covered.
    """
    start, first = sentences(words)
    end = np.append(start[1:], len(words.hashes))
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    here = np.arange(len(start))
    ahead = np.maximum(here + SPAN_SENTENCES - 1, np.searchsorted(end, start + SPAN_WORDS))
    back = np.minimum(here - SPAN_SENTENCES + 1, np.searchsorted(start, end - SPAN_WORDS, "right") - 1)
    runs = np.stack([np.concatenate([here, back]), np.concatenate([ahead, here])])
    runs = runs[:, (runs[0] >= 0) & (runs[1] < len(start))]
    runs = runs[:, row[runs[0]] == row[runs[1]]]
    order = np.lexsort((runs[1], runs[0]))
    runs = runs[:, order]
    new = np.ones(runs.shape[1], bool)
    new[1:] = (runs[:, 1:] != runs[:, :-1]).any(0)
    a, b = runs[:, new]
    return row[a], a - first[row[a]], b - first[row[a]], range_hashes(words.hashes, start[a], end[b], SPAN_POWERS)


FILTER_LOG = 27
HELD = "doc_id long, span long"
PLACED = "doc_id long, version long, run long, span long, again boolean"


def _repeats(row: np.ndarray, first: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Whether the same text has the span before."""
    order = np.lexsort((first, span, row))
    again = np.zeros(len(row), bool)
    again[order[1:]] = (row[order[1:]] == row[order[:-1]]) & (span[order[1:]] == span[order[:-1]])
    return again


def _held_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct spans of each text."""
    for batch in batches:
        for words in words_of(batch.column(1)):
            row, first, _, span = spans(words)
            once = ~_repeats(row, first, span)
            ids = batch.column(0).take(pa.array(row[once] + words.rows[0]))
            yield pa.RecordBatch.from_arrays([ids, pa.array(span[once].view(np.int64))], ["doc_id", "span"])


def _bits(shared: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that holds a bit of every span in `shared`, to leave out most others early."""
    bit = F.col("span").bitwiseAND((1 << FILTER_LOG) - 1) + 1
    parts = shared.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    whole = np.zeros(1 << FILTER_LOG >> 3, np.uint8)
    for r in parts.toLocalIterator():
        whole[(r.part - 1) * 4096 : r.part * 4096] = np.frombuffer(r.bits, np.uint8)
    return whole


def _places(documents: DataFrame, shared: DataFrame) -> DataFrame:
    """Where texts repeat a span of their own or hold one that may be in `shared`."""
    bits = documents.sparkSession.sparkContext.broadcast(_bits(shared))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(2)):
                row, first, last, span = spans(words)
                again = _repeats(row, first, span)
                bit = (span & np.uint64((1 << FILTER_LOG) - 1)).astype(np.int64)
                some = again | (bits.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
                at = pa.array(row[some] + words.rows[0])
                run = first[some].astype(np.int64) << 32 | last[some]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), pa.array(run),
                     pa.array(span[some].view(np.int64)), pa.array(again[some])],
                    ["doc_id", "version", "run", "span", "again"])

    return documents.select("doc_id", F.xxhash64("text").alias("version"), "text").mapInArrow(places, PLACED)


def _without(text: pa.Array, covered: list[list[int]]) -> list[str]:
    """Each text without the sentences that its runs (first << 32 | last) cover."""
    out = []
    for words in words_of(text):
        start, first = sentences(words)
        for i in range(len(first) - 1):
            runs = np.array(covered[words.rows[0] + i], np.int64)
            n = first[i + 1] - first[i]
            change = np.zeros(n + 1, np.int64)
            np.add.at(change, runs >> 32, 1)
            np.add.at(change, (runs & 0xFFFFFFFF) + 1, -1)
            kept = np.concatenate([[False], np.cumsum(change[:-1]) == 0, [False]])
            at = np.append(words.starts[start[first[i] : first[i + 1]]], words.offsets[i + 1])
            from_to = zip(at[np.flatnonzero(kept[1:] & ~kept[:-1])], at[np.flatnonzero(~kept[1:] & kept[:-1])])
            out.append(b"".join(words.data[a:b].tobytes() for a, b in from_to).decode().rstrip())
    return out


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """`documents` with the repeated passages taken out of `text`.

    Returns one row per input row with all its columns; texts without repeated
    passages are unchanged, and a text that others had before in full becomes
    empty. The first document is the one with the smallest doc_id; rows with
    one doc_id count as one document, whose texts keep what they share. Rows whose
    doc_id or text is null are returned as they are.
    """
    ids = F.col("doc_id").cast("long")
    texts = documents.where("doc_id is not null and text is not null").select(ids.alias("doc_id"), "text")
    shared = staged(
        texts.mapInArrow(_held_spans, HELD).groupBy("span").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("other"))
        .where("owner < other").select("span", "owner"),
        "shared-spans")
    # Few spans are shared, so their places are found in a second reading instead of being carried through the first.
    found = staged(_places(texts, shared), "places")
    repeated = found.where("not again").join(shared, "span").where("doc_id > owner").select("doc_id", "version", "run")
    covered = repeated.union(found.where("again").select("doc_id", "version", "run")).groupBy("doc_id", "version").agg(
        F.collect_set("run").alias("_covered")).withColumnsRenamed({"doc_id": "_covered_id", "version": "_version"})
    names = documents.columns
    joined = documents.join(covered, (ids == F.col("_covered_id")) & (F.xxhash64("text") == F.col("_version")), "left").select(
        *[documents[c] for c in names], "_covered")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = names.index("text")
        for batch in batches:
            affected = batch.column(len(names)).is_valid()
            some = batch.filter(affected)
            columns = list(batch.columns[:-1])
            if some.num_rows:
                texts = pa.array(_without(some.column(at), some.column(len(names)).to_pylist()), columns[at].type)
                columns[at] = pc.replace_with_mask(columns[at], affected, texts)
            yield pa.RecordBatch.from_arrays(columns, names)

    return joined.mapInArrow(remove, documents.schema)
