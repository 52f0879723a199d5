"""The manifest of a table against one built by hand, level by level."""

from __future__ import annotations

import hashlib

import pytest

from plumbline.llm import manifest
from plumbline.llm.manifest import audit_copy, dataset_manifest

FIELDS = ["doc_id", "source", "text"]


def joined(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values) -> str:
    return joined(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(level: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """A tree's digest and each leaf's siblings on every level."""
    proofs, places = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for i, place in enumerate(places):
            first = place // 3 * 3
            proofs[i].append(("".join(level[first:place]), "".join(level[place + 1 : first + 3])))
            places[i] = place // 3
        level = [joined(*level[i : i + 3]) for i in range(0, len(level), 3)]
    return level[0], proofs


def by_hand(rows: list[tuple]) -> dict[int, tuple]:
    groups: dict = {}
    for row in sorted(rows):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf_of(*row) for row in groups[g]]) for g in order}
    root, ways = tree([trees[g][0] for g in order])
    return {row[0]: (leaf_of(*row), trees[g][0], root, proof + way)
            for g, way in zip(order, ways) for row, proof in zip(groups[g], trees[g][1])}


# Made-up rows: one group larger than a block of 3^2 leaves squared, one of a single row, null and non-ASCII groups.
ROWS = [(i, "big", f"text {i}") for i in range(100)] + [(200, "one", ""), (201, None, None), (202, None, "ü\n"),
                                                        (203, "é", "x"), (204, "Z", "y" * 50_000)]


@pytest.mark.parametrize("digits", [2, 7])
def test_manifest_is_the_tree_built_by_hand(spark, monkeypatch, digits):
    monkeypatch.setattr(manifest, "DIGITS", digits)
    table = spark.createDataFrame([(*r, "other") for r in ROWS], "doc_id long, source string, text string, proof string")
    found = dataset_manifest(table, FIELDS, "source", "doc_id").collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found} == by_hand(ROWS)


def test_audit_finds_changed_rows_only(spark):
    table = spark.createDataFrame([(*r, r[2] if r[0] % 5 else "changed") for r in ROWS],
                                  "doc_id long, source string, text string, received string")
    found = audit_copy(table, FIELDS, "source", "doc_id", {"text": "received"}).collect()
    assert {r.doc_id for r in found if not r.verified} == {r[0] for r in ROWS if r[0] % 5 == 0}
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_repeated_rows_lone_rows_and_empty_tables(spark):
    schema = "doc_id long, source string, text string"
    twice = dataset_manifest(spark.createDataFrame([ROWS[0], ROWS[0]], schema), FIELDS, "source", "doc_id").collect()
    assert [r.leaf for r in twice] == [leaf_of(*ROWS[0])] * 2
    assert {r.root for r in twice} == {joined(leaf_of(*ROWS[0]) * 2)}
    lone = dataset_manifest(spark.createDataFrame(ROWS[:1], schema), FIELDS, "source", "doc_id").first()
    assert lone.root == lone.subroot == lone.leaf and lone.proof == []
    assert dataset_manifest(spark.createDataFrame([], schema), FIELDS, "source", "doc_id").count() == 0
