"""Tokenising by units, and packing into as few sequences as possible."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from plumbline.llm import fewest_sequences
from plumbline.llm.fewest_sequences import best_fit, evolve, fewest_bins, pack_into_fewest
from plumbline.llm.queries import tokenizer_file
from plumbline.llm.tokens import UnitEncoder


@pytest.fixture(scope="module")
def definition() -> str:
    return tokenizer_file("word_bpe_49k.json").decode()


def test_units_give_the_tokenizers_own_ids(definition):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab 's'tl1.,-<|>\n\té́ßΣ日 'AQ", k=rng.randint(0, 40))) for _ in range(3000)]
    texts += [None, "", "it's 'sing rock'n'roll .'s '99s", "a<|endoftext|>b <|ENDOFTEXT|>", "x" * 3000, "\x00\x1c \x85　c",
              "word " * 500_000]
    tokenizer, encoder = Tokenizer.from_str(definition), UnitEncoder(definition)
    for text, ids in zip(texts, encoder.encode(pa.array(texts, pa.string()))):
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_a_full_table_of_units_is_forgotten_without_harm(definition, monkeypatch):
    monkeypatch.setattr("plumbline.llm.tokens.MOST_UNITS", 50)
    monkeypatch.setattr("plumbline.llm.tokens.SLAB_BYTES", 200)
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choices("abcd", k=3)) for _ in range(12)) for _ in range(200)]
    tokenizer, encoder = Tokenizer.from_str(definition), UnitEncoder(definition)
    found = [ids.tolist() for ids in encoder.encode(pa.array(texts))]
    assert found == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def triplets(n: int, seed: int, limit: int = 2048) -> list[int]:
    """Lengths that fill `n` bins exactly, three to a bin, which best fit alone does not find."""
    rng = random.Random(seed)
    firsts = [(rng.randint(520, 760), rng.randint(520, 760)) for _ in range(n)]
    return [x for a, b in firsts for x in (a, b, limit - a - b)]


def test_the_search_needs_fewer_bins_than_best_fit_alone():
    saved = 0
    for seed in range(6):
        lengths = triplets(20, seed)
        goal = fewest_bins(np.array(lengths), 2048)
        alone = best_fit(lengths, [], list(range(len(lengths))), 2048)
        found = evolve(lengths, [], 2048, random.Random(seed), goal, generations=300)[0]
        assert sorted(p for _, pieces in found for p in pieces) == list(range(len(lengths)))
        assert all(room == 2048 - sum(lengths[p] for p in pieces) >= 0 for room, pieces in found)
        assert goal == 20 <= len(found) <= len(alone)
        saved += len(alone) - len(found)
    assert saved > 0


def test_no_packing_goes_below_the_bound():
    rng = random.Random(7)
    for _ in range(200):
        lengths = [rng.randint(1, 10) for _ in range(rng.randint(0, 7))]

        def least(left: list[int], rooms: tuple[int, ...]) -> int:
            """The fewest bins of 10 over all ways to place the lengths."""
            if not left:
                return len(rooms)
            ways = [least(left[1:], (*rooms[:i], r - left[0], *rooms[i + 1 :])) for i, r in enumerate(rooms) if r >= left[0]]
            return min([*ways, least(left[1:], (*rooms, 10 - left[0]))])

        assert fewest_bins(np.array(lengths, np.int64), 10) <= least(lengths, ())


@pytest.mark.parametrize("block", [40, 4096])
def test_packing_is_an_exact_round_trip_with_little_room_left(spark, definition, monkeypatch, block):
    monkeypatch.setattr(fewest_sequences, "BLOCK_PIECES", block)
    rng = random.Random(5)
    texts = {i: "word " * rng.randint(0, 150) for i in range(300)} | {400: None, 401: "", 402: "one two " * 3000}
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], "doc_id long, text string, length int, block string")
    rows = pack_into_fewest(table, definition, limit=256).collect()
    tokenizer, wanted = Tokenizer.from_str(definition), []
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        wanted += [(i, k, 256 * k, len(p), zlib.crc32(p)) for k, p in enumerate(np.split(ids, range(256, len(ids), 256)))]
    assert sorted(tuple(r)[:5] for r in rows) == wanted
    sequences: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sum(sequences.setdefault(r.sequence_id, []))
        sequences[r.sequence_id].append(r.length)
    assert max(map(sum, sequences.values())) <= 256
    assert len(sequences) <= -(-sum(r.length for r in rows) // 256) + 2
    assert pack_into_fewest(table.limit(0), definition).count() == 0
