"""Toxicity categories by a classifier chain of sparse linear models.

The categories are predicted one after the other; each model sees the text and
the probabilities of the categories before it. Those probabilities come from
out-of-fold predictions in training, so later models learn from values as
uncertain as they will meet. A text is the set of its words and of the words'
first four, five and six bytes, which catch inflected forms. The L1 penalty
leaves weight only on features that carry evidence, so a long text is not
judged by its length.

Models are fitted on a bounded sample of the documents with each combination of
labels, so rare combinations count as much as common ones; every word of every
document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.staging import staged
from plumbline.llm.words import LOWER, Words, mix, words_of

FEATURE_BITS = 17
PREFIXES = (4, 5, 6)
FOLDS = 3
SAMPLE_DOCUMENTS = 1500
TELLING_FEATURES = 1000
LEAST_EXAMPLES = 4
PENALTY = 0.0001
ITERATIONS = 250
LIKELY = 0.5


def text_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of each text, text by text, and where each text's begin."""
    packed, last = np.zeros(len(words.hashes), np.uint64), len(words.data) - 1
    found = [mix(words.hashes)]
    for i in range(max(PREFIXES)):
        byte = LOWER[words.data[np.minimum(words.starts + i, last)]].astype(np.uint64)
        packed |= np.where(words.starts + i < words.ends, byte, 0).astype(np.uint64) << np.uint64(8 * i)
        if i + 1 in PREFIXES:
            found.append(mix(packed + (np.uint64(i + 1) << np.uint64(56))))
    row = np.tile(words.row_of_word(), len(found))
    keys = np.unique(row << FEATURE_BITS | (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
    return (keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32), np.searchsorted(
        keys >> FEATURE_BITS, np.arange(len(words.first)))


@dataclass
class ChainModel:
    categories: list[str]
    weights: np.ndarray  # one row per category: text features, then earlier categories
    intercepts: np.ndarray

    def predict(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of each category (columns) for each text (rows)."""
        out = np.zeros((len(first) - 1, len(self.categories)))
        for i in range(len(self.categories)):
            sums = np.concatenate([[0], np.cumsum(self.weights[i, features])])
            text = sums[first[1:]] - sums[first[:-1]]
            earlier = out[:, :i] @ self.weights[i, 1 << FEATURE_BITS :][:i]
            out[:, i] = 1 / (1 + np.exp(-np.clip(self.intercepts[i] + text + earlier, -60, 60)))
        return out


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch.column(1)):
            features, first = text_features(words)
            ids = batch.column(0).slice(words.rows[0], words.rows[1] - words.rows[0])
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(features))
            yield pa.RecordBatch.from_arrays([ids, lists], ["example", "features"])


class Examples:
    """A 0/1 matrix of text features with further dense columns, one row per example."""

    def __init__(self, row: np.ndarray, feature: np.ndarray, dense: np.ndarray, width: int = 1 << FEATURE_BITS):
        self.row, self.feature, self.dense, self.width = row, feature, dense, width
        self.n = len(dense)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.feature], self.n) + self.dense @ weights[self.width :]

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(self.feature, values[self.row], self.width), values @ self.dense])

    def only(self, chosen: np.ndarray) -> Examples:
        """The examples at `chosen`, a mask."""
        keep = chosen[self.row]
        return Examples((np.cumsum(chosen) - 1)[self.row[keep]], self.feature[keep], self.dense[chosen], self.width)

    def telling(self, labels: np.ndarray) -> tuple[Examples, np.ndarray]:
        """The text features whose share differs most between the two labels, numbered anew, and their old numbers."""
        n, positive = np.bincount(self.feature, minlength=self.width), labels.sum()
        with_label = np.bincount(self.feature, labels[self.row], self.width)
        share = n / self.n
        gap = np.abs(with_label / positive - (n - with_label) / (self.n - positive)) / np.sqrt(share * (1 - share) + 1e-9)
        best = np.sort(np.argsort(-np.where(n < LEAST_EXAMPLES, 0, gap))[:TELLING_FEATURES])
        number = np.full(self.width, -1)
        number[best] = np.arange(len(best))
        keep = number[self.feature] >= 0
        return Examples(self.row[keep], number[self.feature[keep]], self.dense, len(best)), best


def fit_sparse(examples: Examples, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with an L1 penalty, by accelerated proximal gradient steps.

    The last dense column is the intercept, which is not penalised. If all
    labels are equal the intercept alone predicts them.
    """
    size = (1 << FEATURE_BITS) + examples.dense.shape[1]
    weights = np.zeros(size)
    if labels.min() == labels.max():
        weights[-1] = 60.0 if labels[0] else -60.0
        return weights
    examples, chosen = examples.telling(labels)
    direction = np.ones(examples.width + examples.dense.shape[1])
    for _ in range(15):  # the largest eigenvalue bounds the curvature
        direction = examples.transposed_times(examples.times(direction))
        largest = np.linalg.norm(direction)
        direction /= largest
    step = 4 * examples.n / (1.1 * largest)
    fitted = ahead = np.zeros(len(direction))
    pace = 1.0
    for _ in range(ITERATIONS):
        errors = 1 / (1 + np.exp(-np.clip(examples.times(ahead), -60, 60))) - labels
        moved = ahead - step * examples.transposed_times(errors) / examples.n
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - step * PENALTY, 0)
        following = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = moved + (pace - 1) / following * (moved - fitted)
        fitted, pace = moved, following
    weights[chosen], weights[1 << FEATURE_BITS :] = fitted[: len(chosen)], fitted[len(chosen) :]
    return weights


def train_chain(documents: DataFrame, labels: DataFrame, categories: list[str], sample: int = SAMPLE_DOCUMENTS) -> ChainModel:
    """Fit the chain on `doc_id`, `text` and on `doc_id` with one 0/1 column per category.

    Of the labelled ids with each combination of labels about `sample` are used
    (all, if there are fewer), chosen by hash; only their features reach the
    driver. Documents with a null text or label are left out. A category with
    only one label among them is always predicted so; without examples every
    probability is 0.
    """
    known = labels.select(F.col("doc_id").alias("example"), *[F.col(c).cast("double").alias(c) for c in categories]).dropna()
    keep = F.lit(False)
    for r in known.groupBy(*categories).count().collect():
        same = F.lit(True)
        for c in categories:
            same = same & (F.col(c) == r[c])
        share = min(1.0, sample / r["count"])
        keep = keep | (same & (F.pmod(F.xxhash64("example"), F.lit(1_000_000)) < round(share * 1_000_000)))
    chosen = known.where(keep).dropDuplicates(["example"])
    # At most about `sample` ids for each combination of labels.
    texts = documents.select(F.col("doc_id").alias("example"), "text").where("text is not null").join(
        F.broadcast(chosen.select("example")), "example", "left_semi")
    features = staged(texts.select(F.col("example").cast("long"), "text").mapInArrow(
        _featured, "example long, features array<int>"), "examples")
    found = features.dropDuplicates(["example"]).join(F.broadcast(chosen), "example").orderBy("example").toArrow().combine_chunks()
    n = found.num_rows
    size = (1 << FEATURE_BITS) + len(categories)
    if not n:
        return ChainModel(categories, np.zeros((len(categories), size)), np.full(len(categories), -60.0))
    lists = found.column("features").chunk(0)
    feature, row = lists.flatten().to_numpy(), np.repeat(np.arange(n, dtype=np.int32), pc.list_value_length(lists).to_numpy())
    fold = np.arange(n) % FOLDS
    weights, intercepts, earlier = np.zeros((len(categories), size)), np.zeros(len(categories)), np.zeros((n, 0))
    for i, category in enumerate(categories):
        labels = found.column(category).to_numpy()
        data = Examples(row, feature, np.hstack([earlier, np.ones((n, 1))]))
        fitted = fit_sparse(data, labels)
        weights[i, : len(fitted) - 1], intercepts[i] = fitted[:-1], fitted[-1]
        if i + 1 < len(categories):
            held_out = np.zeros(n)
            for k in range(FOLDS if n >= FOLDS else 0):
                part = fit_sparse(data.only(fold != k), labels[fold != k])
                held_out[fold == k] = 1 / (1 + np.exp(-np.clip(data.times(part)[fold == k], -60, 60)))
            earlier = np.hstack([earlier, held_out[:, None]])
    return ChainModel(categories, weights, intercepts)


def score_toxicity(documents: DataFrame, model: ChainModel) -> DataFrame:
    """`documents` with a column `p_<category>` for each category of the chain.

    One row per input row with all its columns; an input column of that name is
    replaced. Texts that are null or without words have probability 0 in every
    category.
    """
    added = [f"p_{c}" for c in model.categories]
    kept = [c for c in documents.columns if c not in added]
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(kept.index("text"))):
                found = shared.value.predict(*text_features(words))
                found[np.diff(words.first) == 0] = 0
                rows = batch.slice(words.rows[0], words.rows[1] - words.rows[0])
                yield pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, found.T)], [*kept, *added])

    schema = documents.select(kept).schema
    for name in added:
        schema = schema.add(name, "double")
    return documents.select(kept).mapInArrow(score, schema)
