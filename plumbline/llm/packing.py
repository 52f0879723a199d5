"""Packing documents into training sequences, shortest pack first.

Documents are tokenised, closed with an end id and cut into pieces of at most
the sequence length. Only the histogram of piece lengths reaches the driver:
one count per length, so never more entries than a sequence has tokens. There
the lengths are placed from the longest down, each into the pack with the most
room left, as counts of packing patterns. The patterns are joined back to the
pieces by rank: the n-th piece of a length takes the n-th place the patterns
hold for that length.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plumbline.llm.staging import numbered, staged
from plumbline.llm.tokens import tokenized_pieces

SEQUENCE_TOKENS = 4096
END_ID = 2


def packing_patterns(counts: dict[int, int], limit: int = SEQUENCE_TOKENS) -> list[tuple[int, tuple]]:
    """Patterns as (number of sequences, ((length, how many), ...)) that hold every counted length.

    Starts with as many empty packs as the tokens need at least, and places
    the lengths longest first, each into the shortest packs so far. Packs of
    one pattern are handled as a count, so there are about as many patterns as
    distinct lengths, however many documents there are.
    """
    packs: dict[int, list[tuple[int, tuple]]] = defaultdict(list)  # by the room left
    rooms: list[int] = []

    def put(room: int, n: int, pattern: tuple) -> None:
        if not packs[room]:
            heapq.heappush(rooms, -room)
        packs[room].append((n, pattern))

    if counts:
        put(limit, -(-sum(length * n for length, n in counts.items()) // limit), ())
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            while rooms and not packs[-rooms[0]]:
                heapq.heappop(rooms)
            room = -rooms[0] if rooms else 0
            if room < length:
                put(limit, -(-left // (limit // length)), ())
                continue
            n, pattern = packs[room].pop()
            if n > left:
                packs[room].append((n - left, pattern))
                n = left
            same = pattern[-1][1] if pattern and pattern[-1][0] == length else 0
            put(room - length, n, (*pattern[: len(pattern) - bool(same)], (length, same + 1)))
            left -= n
    return [(n, pattern) for found in packs.values() for n, pattern in found if pattern]


def _places(patterns: list[tuple[int, tuple]]) -> dict[str, np.ndarray]:
    """For each length, which ranks go to which sequences and where in them, sorted by length and rank."""
    rows, sequence, rank = [], 0, defaultdict(int)
    for n, pattern in patterns:
        offset = 0
        for length, times in pattern:
            rows.append((length, rank[length], sequence, offset, times))
            rank[length] += n * times
            offset += length * times
        sequence += n
    columns = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    return dict(zip(("length", "rank", "sequence", "offset", "times"), columns))


def pack_pieces(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces of `length` tokens (1 to `limit`).

    Sequences are numbered from 0 without gaps, and so are the tokens in each.
    `pieces` needs `doc_id` and `start` to tell its rows apart; it is read
    three times, so pass a staged table.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = pieces.sparkSession.sparkContext.broadcast(_places(packing_patterns(counts, limit)))
    ranked = numbered(pieces, ["length"], ["doc_id", "start"], "rank")
    names = ranked.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = places.value
        bounds = np.unique(p["length"])
        first = np.searchsorted(p["length"], bounds)
        for batch in batches:
            length = batch.column(names.index("length")).to_numpy()
            rank = batch.column(names.index("rank")).to_numpy()
            width = int(rank.max()) + 1
            at = np.searchsorted(bounds, length)
            # Ranks beyond this batch's largest are cut off, so length and rank fit one ordered key.
            keys = np.repeat(np.arange(len(bounds)), np.diff([*first, len(p["rank"])])) * (width + 1)
            k = np.searchsorted(keys + np.minimum(p["rank"], width), at * (width + 1) + rank, "right") - 1
            behind = rank - p["rank"][k]
            sequence = p["sequence"][k] + behind // p["times"][k]
            offset = p["offset"][k] + behind % p["times"][k] * length
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence), pa.array(offset)], [*names[:-1], "sequence_id", "offset"])

    schema = ranked.drop("rank").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema)


def pack_documents(documents: DataFrame, definition: str, limit: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                   with_ids: bool = False) -> DataFrame:
    """Tokenise the documents of `doc_id`, `text` and pack them into sequences of at most `limit` tokens.

    `definition` is the JSON text of a tokenizer whose tokens never span white
    space. Returns one row per piece: doc_id, start (the document's tokens
    before it), length, ids_crc32, doc_tokens (with the end id), sequence_id,
    offset, and `ids` if asked for. Null and empty texts are packed as the end
    id alone; repeated rows are packed each; other columns are not read; an
    empty table gives no rows.
    """
    pieces = staged(tokenized_pieces(documents, definition, limit, end_id, with_ids), "pieces")
    return pack_pieces(pieces, limit)
