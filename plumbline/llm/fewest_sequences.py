"""Packing documents into as few training sequences as possible, by a grouping genetic algorithm.

Pieces of documents are dealt at random into blocks of a few thousand. Several
islands search for each block's best packing, each with a population of its own
whose members are whole packings: lists of bins. A child takes well-filled bins
of one parent whole, drops the bins of the other that hold any of their pieces,
and puts displaced pieces where they fit best. Islands run as separate rows; between
epochs each receives its neighbour's best packing. Bins that stay poorly filled are opened again and
their pieces packed together with those of other blocks, so that blocks cost no room.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.llm.staging import staged
from plumbline.llm.tokens import tokenized_pieces

SEQUENCE_TOKENS = 2048
END_ID = 0
BLOCK_PIECES = 4096
ISLANDS = 3
EPOCHS = 3
GENERATIONS = 40
POPULATION = 6
POORLY_FILLED = 32  # a bin is opened again if more than one in so many tokens is free

Bins = list[tuple[int, tuple[int, ...]]]  # the room left in a bin and the pieces in it


def fewest_bins(lengths: np.ndarray, limit: int) -> int:
    """A number of bins that no packing can go below.

    Pieces longer than half a bin never share one; for every `small`, those that leave
    less room than it stay alone and the rest must hold all pieces of at least that length.
    """
    lengths = np.sort(lengths)
    total = np.concatenate([[0], np.cumsum(lengths)])
    half = np.searchsorted(lengths, limit // 2, "right")
    small = np.unique(lengths[:half])
    alone = np.maximum(np.searchsorted(lengths, limit - small, "right"), half)
    shared = total[alone] - total[np.searchsorted(lengths, small)]
    bounds = len(lengths) - alone + np.maximum(alone - half, -(-shared // limit))
    return max(len(lengths) - int(half), -(-int(total[-1]) // limit), int(bounds.max(initial=0)))


def best_fit(lengths: list[int], bins: Bins, loose: list[int], limit: int) -> Bins:
    """`bins` with the `loose` pieces, longest first, each where least room is left."""
    rooms = [room for room, _ in bins]
    members = [list(pieces) for _, pieces in bins]
    by_room: list[list[int]] = [[] for _ in range(limit + 1)]
    some = 0  # bit r is set if a bin has room r
    for b, room in enumerate(rooms):
        by_room[room].append(b)
        some |= 1 << room
    for piece in sorted(loose, key=lengths.__getitem__, reverse=True):
        length = lengths[piece]
        fitting = some >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                some ^= 1 << room
        else:
            b, room = len(rooms), limit
            rooms.append(room)
            members.append([])
        members[b].append(piece)
        rooms[b] = room - length
        by_room[room - length].append(b)
        some |= 1 << room - length
    return [(room, tuple(pieces)) for room, pieces in zip(rooms, members)]


def fitness(bins: Bins) -> tuple[int, int]:
    """Fewer bins are better; of equally many, those whose free room lies in fewer bins."""
    return -len(bins), sum(room * room for room, _ in bins)


def crossover(lengths: list[int], one: Bins, other: Bins, limit: int, rng: random.Random) -> Bins:
    """A child of `one` with some well-filled bins of `other`."""
    filled = sorted(other)[: max(1, len(other) // 2)]
    given = rng.sample(filled, rng.randint(1, max(1, len(filled) // 2)))
    taken = {piece for _, pieces in given for piece in pieces}
    kept = [b for b in one if taken.isdisjoint(b[1])]
    loose = [piece for _, pieces in one if not taken.isdisjoint(pieces) for piece in pieces if piece not in taken]
    return best_fit(lengths, given + kept, loose, limit)


def close_emptiest(lengths: np.ndarray, bins: Bins, limit: int, rng: random.Random) -> Bins:
    """Open the emptiest bins and let each of their pieces take the place of a shorter one that leaves a bin fuller.

    The shorter piece looks for a place in turn; what finds none is put where it fits best.
    """
    order = sorted(bins)
    count = rng.randint(1, min(3, len(order)))
    kept, opened = order[:-count], order[-count:]
    if not kept:
        return bins
    room = np.array([r for r, _ in kept])
    place = np.full(len(lengths), -1)
    for b, (_, pieces) in enumerate(kept):
        place[list(pieces)] = b
    loose = []
    for piece in sorted((p for _, pieces in opened for p in pieces), key=lambda p: -lengths[p]):
        while room.max() < lengths[piece]:
            gain = lengths[piece] - lengths
            gain[(place < 0) | (gain > room[place])] = 0
            shorter = int(gain.argmax())
            if gain[shorter] <= 0:
                break
            place[piece], place[shorter] = place[shorter], -1
            room[place[piece]] -= gain[shorter]
            piece = shorter
        else:
            b = int(np.where(room >= lengths[piece], room, limit + 1).argmin())
            place[piece] = b
            room[b] -= lengths[piece]
            continue
        loose.append(piece)
    members: list[list[int]] = [[] for _ in kept]
    for piece in np.flatnonzero(place >= 0).tolist():
        members[place[piece]].append(piece)
    return best_fit(lengths.tolist(), list(zip(room.tolist(), map(tuple, members))), loose, limit)


def evolve(lengths: list[int], population: list[Bins], limit: int, rng: random.Random, goal: int,
           generations: int = GENERATIONS, size: int = POPULATION) -> list[Bins]:
    """The population after some generations, best first; it ends early with a packing of `goal` bins."""
    sizes = np.array(lengths, np.int64)
    everything = list(range(len(lengths)))
    population = population or [best_fit(lengths, [], everything, limit)]
    while len(population) < size and min(map(len, population)) > goal:
        some = rng.sample(everything, len(everything) // 2)
        rest = set(everything).difference(some)
        population.append(best_fit(lengths, best_fit(lengths, [], some, limit), list(rest), limit))
    population.sort(key=fitness, reverse=True)
    for _ in range(generations):
        if len(population[0]) <= goal:
            break
        one, other = rng.sample(population, 2)
        child = crossover(lengths, one, other, limit, rng)
        population.append(close_emptiest(sizes, child, limit, rng))
        population.sort(key=fitness, reverse=True)
        del population[size:]
    return population


BINS = pa.list_(pa.list_(pa.int32()))


def _evolve_islands(islands: DataFrame, limit: int, spare: int) -> DataFrame:
    """One epoch on every island: its packings, best first, the `bins` of the best and whether it is `done`."""
    schema = "block long, island int, lengths array<int>, population array<array<array<int>>>, bins int, done boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block, island, lengths, before = (column[i].as_py() for column in batch.columns)
                packings = [[(limit - sum(lengths[p] for p in pieces), tuple(pieces)) for pieces in bins] for bins in before]
                goal = fewest_bins(np.array(lengths, np.int64), limit) + spare
                after = evolve(lengths, packings, limit, random.Random(f"{block} {island} {len(before)}"), goal)
                done = len(after[0]) <= goal
                after = [[pieces for _, pieces in bins] for bins in (after[:1] if done else after)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block], pa.int64()), pa.array([island], pa.int32()), pa.array([lengths], pa.list_(pa.int32())),
                     pa.array([after], pa.list_(BINS)), pa.array([len(after[0])], pa.int32()), pa.array([done])],
                    ["block", "island", "lengths", "population", "bins", "done"])

    return islands.select("block", "island", "lengths", "population").mapInArrow(run, schema)


def _best_packings(blocks: DataFrame, limit: int, spare: int) -> DataFrame:
    """For each row of `block`, `lengths` the best packing that its islands find: `block`, `packing`.

    A block is done `spare` bins above the fewest that its lengths could need.
    """
    none = F.expr("cast(array() as array<array<array<int>>>)")
    islands = blocks.withColumn("population", none).withColumn(
        "island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
    ring = Window.partitionBy("block").orderBy("island")
    whole = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    best = F.element_at("population", 1)
    found = blocks.sparkSession.createDataFrame([], "block long, packing array<array<int>>")
    for epoch in range(EPOCHS):
        islands = staged(_evolve_islands(islands, limit, spare), "islands")
        ended = islands.withColumn("ended", F.max("done").over(whole) | F.lit(epoch == EPOCHS - 1))
        found = found.unionByName(ended.where("ended").groupBy("block").agg(
            F.min_by(best, F.struct("bins", "island")).alias("packing")))
        islands = ended.where("not ended").withColumn("guest", F.coalesce(F.lead(best).over(ring), F.first(best).over(whole)))
        islands = islands.withColumn("population", F.concat("population", F.array("guest")))
        if islands.isEmpty():
            break
    return found


def _pack_blocks(pieces: DataFrame, limit: int, spare: int) -> DataFrame:
    """`pieces` with their `bin` in the `block`, their `offset` and the bin's `room`."""
    names = [c for c in pieces.columns if c != "block"]
    blocks = staged(pieces.groupBy("block").agg(F.collect_list(F.struct(*names)).alias("members")), "blocks")
    lengths = blocks.select("block", F.col("members.length").cast("array<int>").alias("lengths"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block, members, packing = batch.column(0)[i].as_py(), batch.column(1)[i].values, batch.column(2)[i].as_py()
                order = np.array([p for pieces in packing for p in pieces])
                length = members.field("length").to_numpy()[order]
                bins = np.repeat(np.arange(len(packing)), [len(pieces) for pieces in packing])
                ends = np.cumsum(length)
                filled = np.bincount(bins, length).astype(np.int64)
                offset = ends - length - (np.cumsum(filled) - filled)[bins]
                columns = [members.field(name).take(pa.array(order)) for name in names]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(np.full(len(order), block)), pa.array(bins), pa.array(offset), pa.array(limit - filled[bins])],
                    [*names, "block", "bin", "offset", "room"])

    schema = pieces.select(*names, "block").schema
    for name in ("bin", "offset", "room"):
        schema = schema.add(name, "long")
    return blocks.join(_best_packings(lengths, limit, spare), "block").mapInArrow(spread, schema)


def pack_fewest(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces of `length` tokens (1 to `limit`).

    Sequence ids are unique but not gapless. `pieces` is read twice and its rows must
    stay as they are, so pass a staged table.
    """
    columns = [*pieces.columns, "sequence_id", "offset"]
    numbered = staged(pieces.withColumn("_row", F.monotonically_increasing_id()), "numbered-pieces")
    packed = numbered.where(F.col("length") == limit).select(
        *pieces.columns, (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    left, turn = numbered.where(F.col("length") < limit), 0
    while n := left.count():
        blocks = math.ceil(n / BLOCK_PIECES)
        dealt = left.withColumn("block", F.pmod(F.xxhash64("_row", F.lit(turn)), F.lit(blocks)))
        spare = int(blocks > 1)  # the emptiest bin of a block is packed again with those of other blocks
        found = staged(_pack_blocks(dealt, limit, spare), "packed-blocks").withColumn(
            "sequence_id", (F.lit(turn).cast("long") * (1 << 56)) + F.col("block") * (1 << 16) + F.col("bin"))
        poor = found.where(F.col("room") > limit // POORLY_FILLED)
        again = blocks > 1 and poor.count() <= n // 2
        packed = packed.unionByName((found.where(F.col("room") <= limit // POORLY_FILLED) if again else found).select(*columns))
        if not again:
            break
        left, turn = poor.select(*numbered.columns), turn + 1
    return packed


def pack_into_fewest(documents: DataFrame, definition: str, limit: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Tokenise the documents of `doc_id`, `text` and pack them into as few sequences of `limit` tokens as can be found.

    `definition` is the JSON text of a tokenizer that lower-cases and drops white space.
    Only documents longer than `limit` are cut. One row per piece: doc_id, piece (from 0),
    start (the document's tokens before it), length, ids_crc32, sequence_id, offset. Null
    and empty texts are packed as the end id alone; repeated rows are packed each; other
    columns are not read; an empty table gives no rows.
    """
    pieces = tokenized_pieces(documents, definition, limit, end_id)
    packed = pack_fewest(pieces.drop("doc_tokens"), limit)
    return packed.withColumn("piece", F.expr(f"cast(start div {limit} as int)")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
