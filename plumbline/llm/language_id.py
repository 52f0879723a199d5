"""Language identification with segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, computed
with a forward algorithm; a text's is the product over its words. Words are
runs of letters in lower case. The piece counts come from a bounded sample of
labelled documents per language; every word of every text is scored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.words import Powers, mix

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 2000
CACHED_WORDS = 400_000
# Words are scored together up to these sums of characters, and of words times languages.
BATCH_CHARS = 500_000
BATCH_CELLS = 80_000
LETTERS = regex.compile(r"\p{L}+")
WORD_START = "▁"
CHAR_POWERS = Powers(np.uint64(0xA24BAED4963EE407))


class Characters:
    """Strings joined into one, with a hash of any run of characters inside them."""

    def __init__(self, strings: list[str]):
        codes = np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        self.size = np.array([*map(len, strings)])
        self.start = np.cumsum(self.size) - self.size
        up, self.down = CHAR_POWERS.upto(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[: len(codes)], out=self.sums[1:])

    def hashes(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * self.down[start] + length.astype(np.uint64))


def piece_counts(labelled: DataFrame, vocabulary: bytes) -> DataFrame:
    """Columns lang, piece, n: how often the vocabulary's own segmentation uses each piece."""
    shared = labelled.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            found: dict[str, Counter] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = LETTERS.findall(text.lower())
                found.setdefault(lang, Counter()).update(chain.from_iterable(model.encode(words)))
            rows = [(lang, piece, n) for lang, pieces in found.items() for piece, n in pieces.items()]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([r[0] for r in rows], pa.string()),
                "piece": pa.array([r[1] for r in rows], pa.int32()), "n": pa.array([r[2] for r in rows], pa.int64())})

    counted = labelled.select("text", "lang").mapInArrow(count, "lang string, piece int, n long")
    return counted.groupBy("lang", "piece").agg(F.sum("n").alias("n"))


class SegmentationModel:
    """Per-language piece probabilities, and the log-probability of words summed over segmentations."""

    SCALE = 24.0  # about the inverse of a character's usual probability; keeps products in range

    def __init__(self, counts: pd.DataFrame, vocabulary: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        self.langs = sorted(counts.lang.unique())
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        usable = [i for i in range(len(pieces)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        table = np.zeros((len(self.langs), len(pieces)))
        table[counts.lang.map({lang: k for k, lang in enumerate(self.langs)}), counts.piece] = counts.n
        table = table[:, usable] + 0.05
        table /= table.sum(1, keepdims=True)
        runs = Characters([pieces[i] for i in usable])
        self.longest = int(runs.size.max())
        keys = runs.hashes(runs.start, runs.size)
        order = np.argsort(keys)
        self.keys = keys[order]
        # One row per piece, and a last one for characters that are no piece.
        self.scaled = np.vstack([(table * self.SCALE**runs.size)[:, order].T, np.full(len(self.langs), 1e-5 * self.SCALE)])

    def score_chunks(self, chunks: list[str]) -> np.ndarray:
        """Log-probability of each chunk's letters (rows) in each language (columns); 0 without letters."""
        runs = [LETTERS.findall(c) for c in chunks]
        words, of = list(chain.from_iterable(runs)), np.repeat(np.arange(len(chunks)), [len(r) for r in runs])
        total = np.zeros((len(chunks), len(self.langs)))
        chars = np.cumsum([0, *map(len, words)])
        i = 0
        while i < len(words):
            fit = int(np.searchsorted(chars, chars[i] + BATCH_CHARS, "right")) - 1
            to = max(i + 1, min(fit, i + BATCH_CELLS // max(1, len(self.langs))))
            np.add.at(total, of[i:to], self.score(words[i:to]))
            i = to
        return total

    def score(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word (rows) in each language (columns), summed over all segmentations.

        Only the last positions that a piece can reach back to are kept, and scaled anew as they
        go, so words may be of any length.
        """
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        chars = Characters([WORD_START + words[i] for i in order])
        kept = self.longest + 1
        forward = np.zeros((kept, len(words), len(self.langs)))
        forward[0] = 1
        taken_out = np.zeros(forward.shape[1:])
        out = np.empty(forward.shape[1:])
        n = len(words)  # words that reach the position at hand
        for end in range(1, chars.size[0] + 1):
            length = np.arange(1, min(end, self.longest) + 1)
            key = chars.hashes(chars.start[:n, None] + end - length, length)
            piece = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[piece] == key
            piece[~known[:, 0], 0] = len(self.keys)
            known[:, 0] = True
            word, i = np.nonzero(known)
            ways = forward[(end - length[i]) % kept, word] * self.scaled[piece[word, i]]
            here = np.add.reduceat(ways, np.searchsorted(word, np.arange(n)))
            forward[end % kept, :n] = here
            longer = int(np.searchsorted(-chars.size, -end, "left"))
            out[order[longer:n]] = np.log(here[longer:]) + taken_out[longer:n] - end * np.log(self.SCALE)
            n = longer
            if end % kept == 0:
                most = forward[:, :n].max(0)
                forward[:, :n] /= most
                taken_out[:n] += np.log(most)
        return out


def train(labelled: DataFrame, vocabulary: bytes, sample: int = SAMPLE_DOCUMENTS) -> SegmentationModel:
    """Fit on about `sample` documents per language (all, where there are fewer), chosen by their text's hash."""
    labelled = labelled.where("lang is not null and text is not null").select("text", F.col("lang").cast("string"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    keep = F.lit(False)
    for lang, n in sizes.items():
        share = min(1.0, sample / n)
        keep = keep | ((F.col("lang") == lang) & (F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)))
    counts = piece_counts(labelled.where(keep), vocabulary).toPandas()
    return SegmentationModel(counts, vocabulary)


def identify_languages(documents: DataFrame, model: SegmentationModel) -> DataFrame:
    """Columns doc_id, lang_pred, score: the most probable language and its posterior probability.

    One row per input row. Texts that are null or have no letter, and all
    texts if the model knows no language, get `und` and score 0. Only `doc_id`
    and `text` are read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.langs, UNDETERMINED], object)
        row_of: dict[str, int] = {}
        known = np.zeros((0, len(model.langs)))
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                texts = [(t or "").lower().split() for t in batch.column(1).to_pylist()]
                if len(row_of) > CACHED_WORDS:
                    row_of, known = {}, known[:0].copy()
                new = [c for c in set().union(*texts) if c not in row_of]
                if new:
                    row_of.update(zip(new, range(len(row_of), len(row_of) + len(new))))
                    known = np.vstack([known, model.score_chunks(new)])
                total = np.array([known[[*map(row_of.__getitem__, chunks)]].sum(0) for chunks in texts])
                best = np.full(len(texts), len(model.langs))
                score = np.zeros(len(texts))
                some = (total < 0).any(1)
                if some.any():
                    total = total[some]
                    best[some] = total.argmax(1)
                    score[some] = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")
