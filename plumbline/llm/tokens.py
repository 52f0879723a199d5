"""Token ids of whole text columns, each distinct unit of text encoded once.

A tokenizer that lower-cases its text and splits it at white space, digits and
punctuation gives a run of letters the same ids wherever it stands. So texts are
cut into such units with array operations, the units are looked up by a 64-bit
hash, and only new ones go through the tokenizer. What a worker process has
learned stays for its later tasks, in tables of bounded size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plumbline.llm.words import BYTE_POWERS, BYTE_VALUES, LOWER, SLAB_BYTES, SPACE, range_hashes, text_bytes

BETWEEN = "<|endoftext|>"
SLOTS_LOG = 21
SLOTS = 1 << SLOTS_LOG
MOST_UNITS = SLOTS * 6 // 10
MOST_IDS = 1 << 24

LETTER, DIGIT, APOSTROPHE, SIGN, OTHER, BLANK = range(6)
KIND = np.full(256, OTHER, np.uint8)
KIND[:128] = SIGN
KIND[[*range(65, 91), *range(97, 123)]] = LETTER
KIND[48:58] = DIGIT
KIND[39] = APOSTROPHE
KIND[SPACE] = BLANK
# Whether a unit ends between two kinds of neighbours. Other scripts stay joined to what is next
# to them, since marks may combine, and an apostrophe to the letters after it.
APART = np.zeros((6, 6), bool)
APART[DIGIT, :OTHER] = APART[:OTHER, DIGIT] = True
APART[LETTER, [APOSTROPHE, SIGN]] = APART[SIGN, LETTER] = True
APART[BLANK] = APART[:, BLANK] = True
APART = APART.ravel()


def units(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the units in `data` start and end; none crosses a position in `cuts`."""
    kind = np.full(len(data) + 2, BLANK, np.uint8)
    kind[1:-1] = KIND[data]
    edge = APART[kind[:-1] * np.uint8(6) + kind[1:]]
    edge[cuts] = True
    solid = kind != BLANK
    return np.flatnonzero(edge[:-1] & solid[1:-1]), np.flatnonzero(edge[1:] & solid[1:-1]) + 1


class UnitEncoder:
    """Encodes texts with a tokenizer that lower-cases and drops white space."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.between = self.tokenizer.token_to_id(BETWEEN)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.table = np.zeros(SLOTS, np.uint64)
        self.start = np.zeros(SLOTS, np.int32)
        self.count = np.zeros(SLOTS, np.int32)
        self.ids = np.zeros(1 << 16, "<u4")
        self.known = self.used = 0

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash in the table, or the free place where it belongs."""
        slots = (hashes >> np.uint64(64 - SLOTS_LOG)).astype(np.int64)
        there = self.table[slots]
        left = np.flatnonzero((there != hashes) & (there != 0))
        while len(left):
            slots[left] = (slots[left] + 1) % SLOTS
            there = self.table[slots[left]]
            left = left[(there != hashes[left]) & (there != 0)]
        return slots

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        joined = [BETWEEN.join(["", *texts[i : i + 1000], ""]) for i in range(0, len(texts), 1000)]
        ids = np.concatenate([np.array(e.ids, "<u4")
                              for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)])
        marks = np.flatnonzero(ids == self.between)
        gap = np.diff(marks)
        inner = np.ones(len(gap), bool)
        inner[np.arange(1, len(joined)) * 1001 - 1] = False  # between the last mark of a string and the next one's first
        start, count = marks[:-1][inner] + 1, gap[inner] - 1
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(2 * len(ids) + self.used, "<u4")])
        self.ids[self.used : self.used + len(ids)] = ids
        left = np.arange(len(hashes))
        while len(left):
            slots = self._slots(hashes[left])
            self.table[slots] = hashes[left]  # of several in one free place, one stays
            placed = self.table[slots] == hashes[left]
            self.start[slots[placed]] = self.used + start[left[placed]]
            self.count[slots[placed]] = count[left[placed]]
            left = left[~placed]
        self.known += len(hashes)
        self.used += len(ids)

    def _encode_slab(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts that `cuts` divides `data` into, and where each text's ids start."""
        starts, ends = units(data, cuts)
        hashes = np.maximum(range_hashes(BYTE_VALUES[LOWER[data]], starts, ends, BYTE_POWERS), 1)
        slots = self._slots(hashes)
        new = np.flatnonzero(self.table[slots] == 0)
        if len(new):
            if self.known + len(new) > MOST_UNITS or self.used > MOST_IDS:
                self.forget()
                new = np.arange(len(hashes))
            fresh, first = np.unique(hashes[new], return_index=True)
            first = new[first]
            raw = data.tobytes()
            self._learn(fresh, [raw[s:e].decode() for s, e in zip(starts[first].tolist(), ends[first].tolist())])
            slots = self._slots(hashes)
        counts = self.count[slots]
        total = np.zeros(len(counts) + 1, np.int64)
        np.cumsum(counts, out=total[1:])
        ids = self.ids[np.repeat(self.start[slots] - total[:-1], counts) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, cuts)]

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; nulls are empty. A text that spells out a special token is encoded whole."""
        data, offsets = text_bytes(column)
        row, n = 0, len(offsets) - 1
        while row < n:
            last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLAB_BYTES, "right")) - 1)
            lo, hi, parts = int(offsets[row]), int(offsets[last]), []
            raw = data[lo:hi].tobytes()
            if any(s in raw for s in self.special):
                for i in range(row, last):
                    text = data[offsets[i] : offsets[i + 1]].tobytes().decode()
                    yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
            elif last > row + 1:
                ids, first = self._encode_slab(data[lo:hi], offsets[row : last + 1] - lo)
                yield from (ids[a:b] for a, b in zip(first[:-1], first[1:]))
            else:
                while lo < hi:
                    to = min(hi, lo + SLAB_BYTES)
                    while to < hi and not SPACE[data[to]]:
                        to += 1
                    parts.append(self._encode_slab(data[lo:to], np.array([0, to - lo]))[0])
                    lo = to
                yield np.concatenate(parts) if parts else np.zeros(0, "<u4")
            row = last


_encoders: dict[int, UnitEncoder] = {}


def encoder(definition: str) -> UnitEncoder:
    """This process's encoder for a tokenizer definition."""
    key = zlib.crc32(definition.encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = UnitEncoder(definition)
    return _encoders[key]


def tokenized_pieces(documents: DataFrame, definition: str, limit: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """Each document's ids and the end id, cut into pieces of at most `limit` tokens.

    One row per piece: doc_id, start (the document's ids before it), length,
    ids_crc32, doc_tokens and, if asked for, the ids. Null texts are empty.
    """
    end = np.array([end_id], "<u4")
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                rows, parts = [], []
                for doc_id, ids in zip(batch.column(0).to_pylist(), known.encode(batch.column(1))):
                    ids = np.concatenate([ids, end])
                    for lo in range(0, len(ids), limit):
                        piece = ids[lo : lo + limit]
                        rows.append((doc_id, lo, len(piece), zlib.crc32(piece), len(ids)))
                        if with_ids:
                            parts.append(piece.view("<i4"))
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays(
                    columns + [pa.array(parts, pa.list_(pa.int32()))] * with_ids,
                    [c.split()[0] for c in schema.split(", ")])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(pieces, schema)
