"""Importance resampling against word runs found and counted one by one."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from plumbline.llm import importance
from plumbline.llm.importance import features_of, resample

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def runs(text: str | None) -> tuple[int, list[int]]:
    """The number of words and the bucket of every run of one to three."""
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000
                        for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    some = ["".join(rng.choices("aB1 \n\n.é日Z ", k=rng.randint(0, 60))) for _ in range(400)]
    return [*some, None, "", "x" * 200 + " " + "y" * 90 + "\n z"]


@pytest.mark.parametrize("slab", [7, 40, 1 << 20])
def test_features_are_all_runs_however_a_text_is_cut(monkeypatch, slab):
    monkeypatch.setattr(importance, "SLAB_BYTES", slab)
    texts = made_up_texts()

    def found(crossing: bool) -> list[Counter]:
        buckets = [Counter() for _ in texts]
        for row, some in features_of(pa.array(texts, pa.string()), crossing):
            for text, bucket in zip(some.text.tolist(), some.bucket.tolist()):
                buckets[row + text][bucket] += 1
        return buckets

    whole = [Counter(runs(t)[1]) for t in texts]
    assert found(False) == whole
    in_lines = [Counter(b for line in (t or "").split("\n") for b in runs(line)[1]) for t in texts]
    assert [a + b for a, b in zip(found(True), in_lines)] == whole


def drawn_by_hand(documents: dict[int, str | None], target: list[str | None]) -> dict[int, tuple]:
    feats = {i: runs(t) for i, t in documents.items()}
    source, wanted = Counter(b for _, f in feats.values() for b in f), Counter(b for t in target for b in runs(t)[1])
    s, t = sum(source.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((source[b] + 1) * (t + 10_000))))
    rows = {}
    for i, (n, found) in feats.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        rows[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    best = sorted((i for i, (n, _) in feats.items() if n >= 20), key=lambda i: (-rows[i][2], i))
    rank = {i: k + 1 for k, i in enumerate(best[: 5 * len(best) // 100])}
    return {i: (*r, rank.get(i)) for i, r in rows.items()}


def test_draws_the_documents_with_the_highest_scores(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(50)]
    line = lambda: " ".join(rng.choices(words, k=rng.randint(1, 12)))
    documents = {i: "\n".join(line() for _ in range(rng.randint(1, 8))) for i in range(200)}
    documents |= {300: None, 301: "", 302: "\n".join([line()] * 400), 303: documents[4], 304: documents[4]}
    target = [" ".join(words[:10] * 3), None]
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in documents.items()], "doc_id long, text string, rank int, score string")
    found = resample(table, spark.createDataFrame([(t,) for t in target], "text string"))
    want = drawn_by_hand(documents, target)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == want
    assert sum(r[3] is not None for r in want.values()) > 3
    assert resample(table.limit(0), table.limit(0)).count() == 0
