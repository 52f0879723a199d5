"""Near-duplicate embeddings by Euclidean p-stable hashing with exact cosine checks.

Vectors are scaled to length one and projected on random Gaussian directions.
Each table quantises several projections, shifted at random, into one bucket
key; vectors at cosine 0.95 meet in at least one of the tables with a
probability above 0.999, and nearer ones more surely. Vectors that share a
bucket are compared exactly, as blocks of a matrix product: only link counts
and local components leave a block, never its pairs. Equal vectors are one row
with a weight, and large buckets are cut into blocks that meet pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.components import connected_components
from plumbline.llm.staging import staged
from plumbline.llm.words import mix

LEAST_COSINE = 0.95
TABLES = 96
PROJECTIONS = 24
WIDTH = 2.5
SEED = 20
BLOCK_ROWS = 512


def bucket_keys(vectors: np.ndarray, tables: int = TABLES, projections: int = PROJECTIONS,
                width: float = WIDTH) -> np.ndarray:
    """One 64-bit bucket key per unit vector and table."""
    random = np.random.default_rng([SEED, vectors.shape[1]])
    directions = random.standard_normal((vectors.shape[1], tables * projections))
    shifts = random.uniform(0, width, tables * projections)
    cells = np.floor((vectors @ directions + shifts) / width).astype(np.int64).view(np.uint64)
    cells = cells.reshape(len(vectors), tables, projections)
    keys = np.broadcast_to(np.arange(tables, dtype=np.uint64), (len(vectors), tables))
    for i in range(projections):
        keys = mix(keys + cells[:, :, i])
    return keys


def _floats(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


HASHED = "vec_id long, vector array<double>, keys array<long>"


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            batch = whole.slice(at, 1000)
            width = np.diff(batch.column(1).offsets.to_numpy())
            for n in np.unique(width):
                some = batch.filter(pa.array(width == n))
                vectors = _floats(some.column(1), n)
                vectors = vectors / np.abs(vectors).max(1, keepdims=True)
                vectors /= np.sqrt((vectors * vectors).sum(1, keepdims=True))
                keys = bucket_keys(vectors).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), *(pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.ravel())
                                       for x in (vectors, keys))], ["vec_id", "vector", "keys"])


def _compare(ids: np.ndarray, block: np.ndarray, weight: np.ndarray, vectors: np.ndarray, keys: np.ndarray, table: int,
             apart: bool) -> tuple[np.ndarray, np.ndarray]:
    """Weighted links of each row first met in this table, and the smallest id of its component in the block."""
    linked = vectors @ vectors.T >= LEAST_COSINE
    np.fill_diagonal(linked, False)
    if apart:  # rows of one block meet in a task of their own
        linked &= block[:, None] != block[None, :]
    root = ids
    if linked.any():
        while True:
            near = np.where(linked, root[None, :], np.iinfo(np.int64).max).min(1)
            after = np.minimum(root, near)
            if (after == root).all():
                break
            root = after
        for earlier in range(table):
            linked &= keys[:, earlier, None] != keys[None, :, earlier]
    return linked @ weight, root


COMPARED = "vec_id long, n_links long, root long"


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each (table, key, left, right), which arrive one after the other."""
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        group = np.stack([held.column(i).to_numpy() for i in range(4)], 1)
        cuts = np.flatnonzero((group[1:] != group[:-1]).any(1)) + 1
        if len(cuts):
            yield from _groups(held.slice(0, cuts[-1]), [0, *cuts])
            held = held.slice(cuts[-1])
    if held is not None and held.num_rows:
        yield from _groups(held, [0, held.num_rows])


def _groups(rows: pa.RecordBatch, cuts: list[int]) -> Iterator[pa.RecordBatch]:
    table, _, left, right, block, ids, weight = (rows.column(i).to_numpy() for i in range(7))
    width = np.diff(rows.column(7).offsets.to_numpy())
    keys = _floats(rows.column(8), TABLES)
    start = np.concatenate([[0], np.cumsum(width)])
    values = rows.column(7).flatten().to_numpy()
    links, root = np.zeros(len(ids), np.int64), ids.copy()
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b - a < 2 or len(set(width[a:b])) > 1:
            continue
        vectors = values[start[a] : start[b]].reshape(b - a, -1)
        links[a:b], root[a:b] = _compare(ids[a:b], block[a:b], weight[a:b], vectors, keys[a:b], int(table[a]),
                                         left[a] != right[a])
    some = (links > 0) | (root != ids)
    yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (ids, links, root)], ["vec_id", "n_links", "root"])


def similar_vectors(embeddings: DataFrame) -> DataFrame:
    """Link the vectors of `vec_id`, `embedding` whose cosine is at least 0.95.

    Returns vec_id, n_links (other rows linked directly), component_id (the
    smallest vec_id reachable by links) and kept (true for that vector), one
    row per input row. Vectors that are null, empty, zero or hold a null or
    non-finite component are linked with nothing, as are rows without vec_id,
    and vectors of different lengths with each other. Repeated vectors are
    linked. Other columns are not read.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    sound = F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    marked = rows.select("vec_id", F.when(sound, F.xxhash64("embedding")).alias("h1"),
                         F.when(sound, F.hash("embedding")).alias("h2"), F.when(sound, F.col("embedding")).alias("embedding"))
    classes = staged(marked.where("h1 is not null").groupBy("h1", "h2").agg(
        F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("weight")), "vector-classes")
    distinct = marked.join(classes.select(F.col("rep").alias("vec_id")), "vec_id", "left_semi").where("h1 is not null")
    hashed = staged(distinct.dropDuplicates(["vec_id"]).select("vec_id", "embedding").mapInArrow(_hashed, HASHED), "hashed")

    keys = hashed.select("vec_id", F.posexplode("keys").alias("table", "key"))
    met = keys.groupBy("table", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    placed = keys.join(met, ["table", "key"]).select(
        "vec_id", "table", "key", F.pmod(F.xxhash64("vec_id"), blocks).cast("int").alias("block"), blocks.alias("blocks"))
    meeting = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "vec_id", "table", "key", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block")
    group = ["table", "key", "left", "right"]
    compared = staged(
        meeting.join(hashed, "vec_id").join(classes.select(F.col("rep").alias("vec_id"), "weight"), "vec_id")
        .select(*group, "block", "vec_id", "weight", "vector", "keys")
        .repartition(*group).sortWithinPartitions(*group).mapInArrow(_compared, COMPARED),
        "compared")

    counts = compared.groupBy(F.col("vec_id").alias("rep")).agg(F.sum("n_links").alias("n"))
    component = connected_components(compared.select("vec_id", "root")).withColumnRenamed("id", "rep")
    found = classes.join(counts, "rep", "left").join(component, "rep", "left").select(
        F.col("h1").alias("_h1"), F.col("h2").alias("_h2"),
        (F.col("weight") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "rep").alias("component"))
    return (
        marked.drop("embedding").join(found, (F.col("h1") == F.col("_h1")) & (F.col("h2") == F.col("_h2")), "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
