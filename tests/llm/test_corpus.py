"""Corpus operators against brute force, exact round trips and held-out accuracy, on small built rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plumbline.llm import page_text
from plumbline.llm.fingerprints import fingerprint_edits
from plumbline.llm.language_id import SegmentationModel, identify_languages, train
from plumbline.llm.mixing import mix_sources, rake
from plumbline.llm.near_duplicates import near_duplicates
from plumbline.llm.packing import pack_documents, packing_patterns
from plumbline.llm.queries import tokenizer_file
from plumbline.llm.repeated_passages import remove_repeated_passages
from plumbline.llm.shards import shard_documents
from plumbline.llm.similar_vectors import similar_vectors
from plumbline.llm.toxicity import score_toxicity, train_chain

DOCUMENTS = "doc_id long, text string, lang string, source string, shard string, component string, rank int"


def made_up_texts(n: int, seed: int = 1) -> list[str]:
    """Random words as sentences, made up for these tests."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijk", k=rng.randint(2, 7))) for _ in range(400)]
    sentence = lambda: " ".join(rng.choices(words, k=rng.randint(4, 12))).capitalize() + "."
    return [" ".join(sentence() for _ in range(rng.randint(3, 12))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Plain, copied, edited, null, empty, blank, short and very long texts."""
    plain = made_up_texts(60)
    odd = [None, "", " \n\t ", "one two", "one two", "x" * 30_000, "Été déjà vu ß", plain[0], plain[0], plain[1].upper()]
    edited = [t + " and a little more" for t in plain[:12]]
    return dict(enumerate([*plain, *odd, *edited, " ".join(plain) * 3]))


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Documents with columns whose names the operators also use."""
    return spark.createDataFrame(
        [(i, t, [None, "en", "de"][i % 3], None if i % 7 == 0 else f"s{i % 2}", "kept", "as is", i) for i, t in texts.items()],
        DOCUMENTS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def shingle_sets(texts: dict[int, str | None]) -> dict[int, set]:
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    return {i: shingles(t) for i, t in texts.items()}


def groups_by_all_pairs(sets: dict[int, set]) -> dict[int, int]:
    """The smallest id that each set reaches by links of similarity 0.75."""
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group, before = {i: i for i in sets}, None
    while group != before:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_duplicates_match_all_pairs(documents, texts, nothing):
    sets = shingle_sets(texts)
    group = groups_by_all_pairs(sets)
    found = {r.doc_id: r for r in near_duplicates(documents).collect()}
    assert {i: r.component_id for i, r in found.items()} == group
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (i == group[i]) for i, r in found.items())
    assert near_duplicates(nothing).count() == 0


def test_near_duplicates_among_documents_with_a_common_passage(spark):
    """Most of these share buckets without being similar enough; some pairs among them are."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghijk", k=8))
    passage = [word() for _ in range(80)]
    texts = [passage + [word() for _ in range(rng.randint(8, 40))] for _ in range(120)]
    texts += [t[:-rng.randint(1, 12)] + [word() for _ in range(rng.randint(1, 12))] for t in texts[60:90]]
    made = {i: " ".join(t) for i, t in enumerate(texts)}
    found = near_duplicates(spark.createDataFrame(list(made.items()), "doc_id long, text string")).collect()
    group = groups_by_all_pairs(shingle_sets(made))
    assert {r.doc_id: r.component_id for r in found} == group
    assert 30 < len(set(group.values())) < 130


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 16))
    rows = [*base, *(base[:15] + 0.04 * rng.standard_normal((15, 16))), base[0], base[0] * 2]
    rows = [r.tolist() for r in rows] + [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], []]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in similar_vectors(table).collect()}
    unit = np.array(rows[:57]) / np.linalg.norm(np.array(rows[:57]), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    assert [found[i].n_links for i in range(57)] == (linked.sum(1) - 1).tolist()
    assert [found[i].component_id for i in range(57)] == [int(np.flatnonzero(linked[i]).min()) for i in range(57)]
    assert all(found[i].n_links == 0 and found[i].kept for i in range(57, len(rows)))
    assert similar_vectors(table.limit(0)).count() == 0


def test_packing_is_an_exact_round_trip(documents, texts, nothing):
    definition = tokenizer_file("word_bpe_49k.json").decode()
    limit = 64
    rows = pack_documents(documents, definition, limit, end_id=2, with_ids=True).collect()
    tokenizer = Tokenizer.from_str(definition)
    whole: dict[int, list[int]] = {}
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == len(whole.setdefault(r.doc_id, [])) and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        whole[r.doc_id] += r.ids
    assert whole == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in texts.items()}
    sequences: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert set(sequences) == set(range(len(sequences))) and max(sequences.values()) <= limit
    assert sum(sequences.values()) > 0.9 * limit * len(sequences)
    assert pack_documents(nothing, definition).count() == 0


def test_patterns_place_every_length_once():
    counts = {4096: 3, 3000: 5, 700: 1_000_000, 9: 12, 1: 40_000}
    patterns = packing_patterns(counts)
    assert {k: sum(n * dict(p).get(k, 0) for n, p in patterns) for k in counts} == counts
    assert all(sum(length * times for length, times in p) <= 4096 for _, p in patterns)
    assert len(patterns) < 50


def test_shards_are_even_and_keep_equal_texts_together(spark, nothing):
    texts = made_up_texts(3000, seed=5)
    texts += [texts[0]] * 1500 + [None, ""]
    table = spark.createDataFrame([(i, t, f"l{i % 3}", f"s{i % 11}") for i, t in enumerate(texts)],
                                  "doc_id long, text string, lang string, source string")
    rows = shard_documents(table, shards=8).collect()
    size, slots, where = {}, {}, {}
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        size[r.shard] = size.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
        where.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert set(size) == set(range(8)) and max(size.values()) < 1.03 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(rows) == len(texts)
    assert sum(len(s) > 1 for s in where.values()) <= 7  # one text at most for each cut
    assert shard_documents(nothing, shards=4).count() == 0


def test_repeated_passages_stay_once(spark, documents, nothing):
    own = made_up_texts(8, seed=9)
    passage = " ".join(made_up_texts(4, seed=10))
    rows = [(i, f"{own[i]} {passage} {own[i + 4]}" if i < 4 else own[i]) for i in range(8)] + [(8, None), (None, passage)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("first", F.lit("untouched"))
    found = {r.doc_id: r for r in remove_repeated_passages(table).collect()}
    assert found[0].text == rows[0][1] and found[8].text is None and found[None].text == passage
    assert [found[i].text for i in range(1, 4)] == [f"{own[i]} {own[i + 4]}" for i in range(1, 4)]
    assert [found[i].text for i in range(4, 8)] == [""] * 4  # earlier documents end with these texts
    assert all(r.first == "untouched" for r in found.values())
    assert remove_repeated_passages(documents).count() == documents.count()
    assert remove_repeated_passages(nothing).count() == 0


def test_repeated_passages_without_sentence_ends(spark):
    """One long lower-case sentence, made up for this test, holds the passage after lead-ins of every length."""
    rng = random.Random(12)
    some = lambda n: ["".join(rng.choices("abcdefghijk", k=8)) for _ in range(n)]
    passage = some(50)
    rows = [(i, " ".join(some(i) + passage + some(20))) for i in range(24)]
    found = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0] == rows[0][1]
    for i in range(1, 24):
        left, own = found[i].split(), set(rows[i][1].split()) - set(passage)
        assert own <= set(left) and len(set(left) & set(passage)) <= 30


def test_fingerprints_follow_the_edit(documents, texts, nothing):
    rows = {r.doc_id: r for r in fingerprint_edits(documents).collect()}
    ids = sorted(texts, reverse=True)
    for at, i in enumerate(ids):
        text, after = texts[i] or "", texts[ids[(at + 1) % len(ids)]] or ""
        half = len(text) // 2
        assert rows[i].edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
    for text in set(texts.values()):
        assert len({rows[i].fingerprint for i in texts if (texts[i] or "") == (text or "")}) == 1
    assert np.mean([rows[i].near_edited for i in range(60)]) > 0.2 > 0.1 > np.mean([rows[i].near_next for i in range(1, 59)])
    assert fingerprint_edits(nothing).count() == 0


def test_main_text_keeps_the_article_only(spark):
    page = ("<body><nav><li>menu</li></nav><div class='cookie-notice'>notice</div><article><header><h1>A &amp;  B</h1></header>"
            "<p>one <b>two</b>&nbsp;three<p>four<script>'</p>'</script><aside>side</aside><form>form</form>"
            "<section id=comments><p>reader</p></section></article><footer>foot</footer>")
    bare = "<div>Site name</div><div>{}</div><div>All rights reserved</div>"
    rows = [(1, "http://a/x/1", page), (2, "http://a/x/2", bare.format("first story")), (3, "http://a/x/3", bare.format("second")),
            (4, None, None), (5, "http://b/", ""), (6, "odd", "<article></article>menu"), (7, "http://c/1", bare.format("alone"))]
    found = {r.page_id: r.text for r in page_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "A & B\none two three\nfour", 2: "first story", 3: "second", 4: "", 5: "", 6: "",
                     7: "Site name\nalone\nAll rights reserved"}


def texts_of_pages(spark, pages: list[str]) -> list[str]:
    """The main texts of pages in one folder."""
    rows = [(i, f"http://a/x/{i}", page) for i, page in enumerate(pages)]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_lines_outside_the_article_are_compared(spark):
    page = "<div>Site name</div><h1>{0} title</h1><article><p>{0} story</article><div>All rights reserved</div>"
    bare = "<div>Site name</div><!-- <article> --><div>{}</div><aside><article>teaser</article></aside>"
    assert texts_of_pages(spark, [page.format("first"), page.format("second"), bare.format("third")]) == [
        "first title\nfirst story", "second title\nsecond story", "third"]


def test_copies_do_not_delete_each_other(spark):
    bare = "<div>Site name</div><div>{}</div>"
    assert texts_of_pages(spark, [bare.format(x) for x in ("story", "story", "story", "other")]) == ["story"] * 3 + ["other"]
    assert texts_of_pages(spark, [bare.format("story")] * 2) == ["Site name\nstory"] * 2


def test_sections_named_by_their_titles_stay(spark):
    page = ("<article><section id='social-history'><p>one</p></section><h2 id='related-work'>two</h2>"
            "<div class='search-algorithms'>three</div><div class='wide social-share'>share</div></article>")
    assert texts_of_pages(spark, [page, "<h2 id='search'>four</h2>"]) == ["one\ntwo\nthree", "four"]


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(50):
        a, b = (rng.choices("abcd", k=rng.randint(0, 12)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        found, rest = sorted(page_text.shared_lines(a, b)), iter(b)
        assert len(found) == table[-1][-1] and all(a[i] in rest for i in found)


def test_languages_on_held_out_documents(spark):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    vocabulary = tokenizer_file("piece_bpe_32k.model")
    model = train(documents.where("doc_id % 2 = 0"), vocabulary)
    held_out = documents.where("doc_id % 2 = 1")
    right = identify_languages(held_out, model).join(held_out, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3 = 15!"), (4, "é" * 5000)], "doc_id long, text string")
    found = {r.doc_id: r for r in identify_languages(odd, model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and found[4].lang_pred in model.langs
    assert all(0 <= r.score <= 1 for r in found.values())
    unlearned = train(documents.limit(0), vocabulary)
    assert {r.lang_pred for r in identify_languages(odd, unlearned).collect()} == {"und"}


def test_long_pieces_count_for_their_language():
    vocabulary = tokenizer_file("piece_bpe_32k.model")
    pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    counts = pd.DataFrame({"lang": ["de", "en"], "piece": [pieces.piece_to_id(p) for p in ("▁der", "▁government")], "n": 1000})
    german, english = SegmentationModel(counts, vocabulary).score(["government"])[0]
    assert english > german + 5


def test_words_of_any_length_are_summed_over_all_segmentations():
    vocabulary = tokenizer_file("piece_bpe_32k.model")
    pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    rng = random.Random(2)
    counts = pd.DataFrame([(lang, i, rng.randint(1, 500)) for lang in ("de", "en") for i in range(300, 9000)], columns=["lang", "piece", "n"])
    model = SegmentationModel(counts, vocabulary)
    usable = {pieces.id_to_piece(i): i for i in range(pieces.get_piece_size())
              if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))}
    seen = {lang: dict(zip(rows.piece, rows.n)) for lang, rows in counts.groupby("lang")}
    total = {lang: sum(n.values()) + 0.05 * len(usable) for lang, n in seen.items()}

    def plain(word: str, lang: str) -> float:
        """The same sum with exact fractions, one position after the other."""
        word, ways = "▁" + word, [Fraction(1)]
        for end in range(1, len(word) + 1):
            parts = [(i, usable[word[i:end]]) for i in range(end) if word[i:end] in usable]
            ways.append(sum((ways[i] * Fraction((seen[lang].get(p, 0) + 0.05) / total[lang]) for i, p in parts), Fraction(0)))
            if word[end - 1] not in usable:
                ways[end] += ways[end - 1] * Fraction(1e-5)
        return math.log(ways[-1].numerator) - math.log(ways[-1].denominator)

    words = ["government", "a", "淼" * 3, "".join(rng.choice("abcdenrstи淼") for _ in range(200)), "donaudampfschifffahrt" * 9]
    for word, found in zip(words, model.score(words)):
        assert found == pytest.approx([plain(word, lang) for lang in model.langs], rel=1e-9)
    assert model.score_chunks(["x1" + "ab" * 9000])[0] == pytest.approx(model.score(["x", "ab" * 9000]).sum(0))


def test_toxicity_on_held_out_documents(spark, nothing):
    # Made-up insults with varying endings stand for toxic words.
    rng = random.Random(4)
    rows, labels = [], []
    for i, text in enumerate(made_up_texts(600, seed=11)):
        toxic, junk = i % 5 == 0, i % 7 == 1
        words = text.upper().split() if junk else text.split()
        if toxic:
            words[1:1] = [f"zorrg{rng.choice('abcdefgh')}{rng.choice('xyz')}" for _ in range(3)]
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic), int(junk)))
    table = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string").withColumn("p_toxic", F.lit("old"))
    known = spark.createDataFrame(labels, "doc_id long, toxic int, junk int")
    model = train_chain(table, known.where("doc_id < 400"), ["junk", "toxic"])
    found = {r.doc_id: r.p_toxic for r in score_toxicity(table, model).collect()}
    held_out = range(400, 600)
    assert sum((found[i] >= 0.5) == (i % 5 == 0) for i in held_out) >= 0.98 * len(held_out)
    assert found[1000] == found[1001] == 0
    untrained = train_chain(nothing, known.limit(0), ["toxic"])
    assert {r.p_toxic > 0.01 for r in score_toxicity(table, untrained).collect()} == {False}


def test_raking_meets_every_target(spark):
    rng = random.Random(6)
    cells = spark.createDataFrame([(f"s{i}", lang, topic, rng.randint(10, 10_000)) for i in range(9) for lang in ("en", "de", "fr")
                                   for topic in ("prose", "table")], "source string, lang string, topic string, tokens long")
    rows = rake(cells, source=0.0, lang={"en": 0.5, "de": 0.3, "fr": 0.2}, topic=1.0).collect()
    share = lambda key, value: sum(r.weight * r.tokens for r in rows if r[key] == value) / sum(r.weight * r.tokens for r in rows)
    assert share("lang", "en") == pytest.approx(0.5, abs=1e-3) and share("lang", "fr") == pytest.approx(0.2, abs=1e-3)
    assert all(share("source", f"s{i}") == pytest.approx(1 / 9, abs=1e-3) for i in range(9))


def test_the_drawn_sample_meets_the_targets(spark):
    """Capitals, made up for this test, are 2 % of the tokens and are to be 20 %."""
    text = "some words in a row " * 5
    rows = [(i, text.upper() if i % 50 == 0 else text, f"s{i % 3}", "en" if i % 4 else "de") for i in range(12_000)]
    drawn = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"),
                        source=0.0, lang={"en": 0.5, "de": 0.5}, topic={"prose": 0.8, "capitals": 0.2}).collect()
    share = lambda chosen: sum(map(chosen, drawn)) / len(drawn)
    assert share(lambda r: r.text.isupper()) == pytest.approx(0.2, abs=0.04)
    assert share(lambda r: r.lang == "de") == pytest.approx(0.5, abs=0.06)
    assert all(share(lambda r: r.source == f"s{i}") == pytest.approx(1 / 3, abs=0.06) for i in range(3))


def test_mixing_draws_existing_rows(documents, nothing):
    drawn = mix_sources(documents)
    assert drawn.columns == [*documents.columns, "chance"]
    assert drawn.drop("chance").exceptAll(documents).count() == 0
    assert drawn.where("chance <= 0 or chance > 1").count() == 0 < drawn.count()
    assert mix_sources(nothing).count() == 0


def test_the_nearest_page_shares_the_deepest_folder(spark):
    deep = "http://h.org/" + "/".join("abcdefgh")
    urls = ["http://h.org/x.html", "http://h.org/a/b/c/d/y.html", f"{deep}/1.html", f"{deep}/2.html", "http://h.org", "http://other.org/a/"]
    pages = spark.createDataFrame([(i, url, i) for i, url in enumerate(urls)], "page_id long, url string, look long")
    near = {r.page_id: r.near_id for r in page_text.nearest_pages(pages).collect()}
    assert near == {0: 1, 1: 2, 2: 3, 3: 2, 4: 0}
