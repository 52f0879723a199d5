"""A Merkle manifest of a table: one digest for all rows, and a proof for each of them.

Every row becomes a leaf, the digest of its fields. The leaves of a group, in
order, are joined in runs of three to their parents' digests, and so on up to the
group's own digest; the groups' digests are joined the same way to the root.

A row's place in its group, written in base three, is its way through the tree.
So leaves are cut into blocks of 3^7, and inside a block one digit after the other
is grouped away, which nests the nodes of a run in their parent. The digests of
the blocks form the next, much smaller tree. From the root down, each nested node
is then unfolded to its children, handing them its proof with their siblings added.
Only a block's own way to the root is joined to it, never the proofs of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm.staging import ranked, staged

RUN = 3
DIGITS = 7
PROOF = "array<struct<before: string, after: string>>"


def digest(*values: Column) -> Column:
    """SHA-256 of the joined values, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*values).cast("binary"), 256)


def field(value: Column) -> Column:
    """A field as it enters a leaf: its UTF-8 length, a colon and itself; `-` if it is null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(*values: Column) -> Column:
    """The digest of a row with these fields."""
    return digest(*map(field, values))


def fold(leaf_digest: Column, proof: Column) -> Column:
    """The root that a leaf leads to with its proof."""
    return F.reduce(proof, leaf_digest, lambda d, step: digest(step["before"], d, step["after"]))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "").cast("binary"), 256)


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes of `tree`, `size`, `rank`, `digest`, `item` nested into one row per block.

    Trees of one node keep its digest; in others even a run of one has a parent.
    """
    digits = [F.expr(f"cast(rank div {RUN ** level} % {RUN} as int)").alias(f"digit{level}") for level in range(DIGITS)]
    rows = nodes.select("tree", "size", F.expr(f"rank div {RUN ** DIGITS}").alias("block"), *digits, "digest",
                        F.col("item").alias("inside")).repartition("tree", "block")
    for level in range(DIGITS):
        run = F.array_sort(F.collect_list(F.struct(f"digit{level}", "digest", "inside")))
        keys = ["tree", "size", "block", *[f"digit{upper}" for upper in range(level + 1, DIGITS)]]
        joined = F.sha2(F.array_join("run.digest", "").cast("binary"), 256)
        rows = rows.groupBy(*keys).agg(run.alias("run")).select(
            *keys, F.when(F.col("size") > RUN ** level, joined).otherwise(F.col("run")[0]["digest"]).alias("digest"),
            F.col("run").alias("inside"))
    return staged(rows, "manifest-blocks")


def _unfold(blocks: DataFrame) -> DataFrame:
    """The nodes nested in blocks that have a `proof`, each with its own: `digest`, `item`, `proof` and the rest."""
    kept = [c for c in blocks.columns if c not in ("digest", "inside", "proof", "block", "tree")]
    rows = blocks.select(*kept, "inside", "proof")
    for level in reversed(range(DIGITS)):
        def with_proof(node: Column, i: Column) -> Column:
            around = F.struct(F.array_join(F.slice("inside.digest", 1, i), "").alias("before"),
                              F.array_join(F.slice("inside.digest", i + 2, RUN), "").alias("after"))
            proof = F.when(F.col("size") > RUN ** level, F.concat(F.array(around), "proof")).otherwise(F.col("proof"))
            return F.struct(node["digest"].alias("digest"), node["inside"].alias("inside"), proof.alias("proof"))

        rows = rows.select(*kept, F.explode(F.transform("inside", with_proof)).alias("node")).select(*kept, "node.*")
    return rows.drop("size").withColumnRenamed("inside", "item")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of all trees, from the leaves to the tops, and each tree's own digest: `tree`, `digest`."""
    tiers = []
    while True:
        blocks = _blocks(nodes)
        tiers.append(blocks)
        if blocks.where("block > 0").isEmpty():
            return tiers, blocks.select("tree", "digest")
        nodes = blocks.select("tree", F.expr(f"cast(ceil(size / {RUN ** DIGITS}) as long)").alias("size"),
                              F.col("block").alias("rank"), "digest", F.struct("tree", "block").alias("item"))


def _descend(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves in `tiers`, each with its proof and what `above` hands down to its `tree`."""
    above = above.withColumn("block", F.lit(0).cast("long"))
    for i, blocks in reversed(list(enumerate(tiers))):
        way = above.withColumnsRenamed({"tree": "_tree", "block": "_block"})
        nodes = _unfold(blocks.join(way, blocks["tree"].eqNullSafe(F.col("_tree")) & (blocks["block"] == F.col("_block")))
                        .drop("_tree", "_block"))
        above = nodes.select("item.*", *[c for c in nodes.columns if c not in ("item", "digest")]) if i else nodes
    return above


def dataset_manifest(rows: DataFrame, fields: list[str], group: str, order: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The leaf, proof, group digest and root of every row.

    A leaf is the digest of `fields`. Groups are ordered by `group` (null first, then by UTF-8
    bytes), and the leaves of each by `order`; rows that are equal in it follow each other by their leaves.
    Returns `order`, `group` and the columns in `keep`, with leaf, subroot (the group's digest),
    root, and proof: for each step up, the joined digests of the siblings before and after.
    Rows are never merged, nulls are values, other columns are not read; an empty table gives no rows.
    """
    item = F.struct(*[F.col(c) for c in dict.fromkeys([order, group, *keep])])
    leaves = rows.select(F.col(group).cast("string").alias("tree"), F.col(order).alias("by"),
                         leaf(*map(F.col, fields)).alias("digest"), item.alias("item"))
    tiers, subroots = _climb(ranked(staged(leaves, "leaves"), ["tree"], ["by", "digest"], "rank", "size"))
    groups = subroots.select(F.lit(None).cast("string").alias("tree"), "digest", F.struct("tree").alias("item"))
    group_tiers, top = _climb(ranked(groups, ["tree"], ["item.tree"], "rank", "size"))
    root = top.select("tree", F.expr(f"cast(array() as {PROOF})").alias("proof"), F.col("digest").alias("root"))
    ways = _descend(group_tiers, root).select("item.tree", "proof", F.col("digest").alias("subroot"), "root")
    return _descend(tiers, ways).select("item.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")


def audit_copy(rows: DataFrame, fields: list[str], group: str, order: str, received: dict[str, str]) -> DataFrame:
    """The manifest of `rows` with what a received copy of each row leads to.

    `received` names, for fields that were received apart, the columns that hold them. Adds
    proof_sha256, folded_root (the root that the received row folds up to) and verified.
    """
    copy = rows.withColumn("received_leaf", leaf(*[F.col(received.get(c, c)) for c in fields]))
    found = dataset_manifest(copy, fields, group, order, keep=("received_leaf",))
    folded = found.withColumn("folded_root", fold(F.col("received_leaf"), F.col("proof")))
    return folded.withColumn("proof_sha256", proof_digest(F.col("proof"))).withColumn(
        "verified", F.col("folded_root") == F.col("root")).drop("received_leaf")
