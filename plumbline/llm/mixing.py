"""Mixing a corpus to target weights by iterative proportional fitting.

Tokens are counted per source, language and topic. Raking finds one factor for
each source, language and topic such that the weighted tokens meet the target
share of every one of them. The weights are then scaled to probabilities, as
large as they can be while the sample still meets every target within one
percent of it. No document is repeated, so groups that are to grow most are
kept whole and set the sample's size.

The table of sources stays in Spark, one row per source, whatever their number;
only sums per language and topic pass through the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm.staging import staged

FLATTEN = 0.7
TOLERANCE = 0.01
STEPS = 16
ROUNDS = 50
CLOSE = 1e-4
SEED = 8


def text_topic(text: Column) -> Column:
    """The form of a text, which stands for its topic where a corpus names none: table, symbols, capitals or prose."""
    size = F.length(text)
    without = lambda characters: size - F.length(F.translate(text, characters, ""))
    return (
        F.when(without("|") * 50 > size, "table")
        .when(without("#$%&*<>{}=_/\\") * 25 > size, "symbols")
        .when(without("ABCDEFGHIJKLMNOPQRSTUVWXYZ") * 3 > size, "capitals")
        .otherwise("prose")
    )


def text_tokens(text: Column) -> Column:
    """A text's weight: its words, counted by the white space between them."""
    return F.length(text) - F.length(F.translate(text, " \n\t", "")) + 1


def _targets(tokens: np.ndarray, names: list[str], wanted: float | Mapping[str, float]) -> np.ndarray:
    if isinstance(wanted, Mapping):
        shares = np.array([wanted.get(n, 0.0) for n in names])
    else:
        shares = tokens**wanted
    return shares / max(shares.sum(), 1e-300)


def rake(cells: DataFrame, source: float = FLATTEN, lang: float | Mapping[str, float] = FLATTEN,
         topic: float | Mapping[str, float] = FLATTEN, rounds: int = ROUNDS) -> DataFrame:
    """Weights for cells of `source`, `lang`, `topic`, `tokens`.

    A number flattens the shares the corpus has: they are raised to that power
    (1 keeps them, 0 makes them equal). A mapping gives target shares by name;
    names it lacks get none. Returns source, lang, topic, tokens and weight (the
    target tokens per token, as shares). Raking ends when languages and topics are within
    CLOSE of their targets, or after `rounds` where no weights can meet them.
    """
    by_source = staged(
        cells.groupBy("source").agg(
            F.collect_list(F.struct("lang", "topic", F.col("tokens").cast("double").alias("tokens"))).alias("cells"),
            F.pow(F.sum("tokens").cast("double"), F.lit(source)).alias("target")),
        "sources")
    flat = by_source.select("source", "target", F.explode("cells").alias("c")).select("source", "target", "c.*")
    sums = flat.groupBy("lang", "topic").agg(F.sum("tokens").alias("tokens")).collect()
    langs, topics = sorted({r["lang"] for r in sums}), sorted({r["topic"] for r in sums})
    whole = by_source.agg(F.sum("target")).first()[0] or 1.0

    def table(rows, value: str) -> np.ndarray:
        out = np.zeros((len(langs), len(topics)))
        for r in rows:
            out[langs.index(r["lang"]), topics.index(r["topic"])] = r[value]
        return out

    start = table(sums, "tokens")
    to_lang, to_topic = _targets(start.sum(1), langs, lang), _targets(start.sum(0), topics, topic)
    by_lang, by_topic = (to_lang > 0).astype(float), (to_topic > 0).astype(float)

    def small(lang_column: Column, topic_column: Column) -> Column:
        """The product of a cell's language and topic factors."""
        pick = lambda names, values, column: F.element_at(
            F.create_map(*[F.lit(x) for pair in zip(names, map(float, values)) for x in pair]), column)
        return pick(langs, by_lang, lang_column) * pick(topics, by_topic, topic_column)

    def weighted() -> DataFrame:
        total = F.aggregate("cells", F.lit(0.0), lambda s, c: s + c["tokens"] * small(c["lang"], c["topic"]))
        factor = F.when(total > 0, F.col("target") / whole / total).otherwise(0.0)
        rows = by_source.select("source", factor.alias("factor"), F.explode("cells").alias("c"))
        return rows.select("source", "factor", "c.*")

    for _ in range(rounds if sums else 0):
        now = table(weighted().groupBy("lang", "topic").agg(F.sum(F.col("factor") * F.col("tokens")).alias("v")).collect(), "v")
        shares = now * by_lang[:, None] * by_topic[None, :]
        if max(np.abs(shares.sum(1) - to_lang).max(), np.abs(shares.sum(0) - to_topic).max()) < CLOSE:
            break
        for _ in range(rounds):  # the small table is raked to its end before the sources are weighed again
            by_lang = np.divide(to_lang, now @ by_topic, out=np.zeros(len(langs)), where=now @ by_topic > 0)
            by_topic = np.divide(to_topic, by_lang @ now, out=np.zeros(len(topics)), where=by_lang @ now > 0)
    if not sums:
        return cells.select("source", "lang", "topic", F.col("tokens").cast("double"), F.lit(1.0).alias("weight"))
    return staged(weighted().select(
        "source", "lang", "topic", "tokens", (F.col("factor") * small(F.col("lang"), F.col("topic"))).alias("weight")), "weights")


def chances(weights: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """source, lang, topic and the chance to keep a document, in proportion to `weight` up to 1.

    Cells above the level of chance 1 lose weight. The level is the lowest at
    which no source, language or topic loses more than the share `tolerance` of
    its own, read from histograms with STEPS bins per doubling.
    """
    names = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("name")) for k in ("source", "lang", "topic")])
    bins = weights.where("weight > 0").select(
        F.explode(names).alias("group"), F.ceil(F.log2("weight") * STEPS).alias("step"), "tokens", "weight",
    ).groupBy("group", "step").agg(F.sum("tokens").alias("tokens"), F.sum(F.col("weight") * F.col("tokens")).alias("mass"))
    groups = bins.groupBy("group").agg(F.collect_list(F.struct("step", "tokens", "mass")).alias("bins"), F.sum("mass").alias("mass"))

    def lost(step: Column) -> Column:
        level = F.pow(F.lit(2.0), step / STEPS)
        return F.aggregate("bins", F.lit(0.0), lambda total, b: total + F.when(
            b["step"] > step, b["mass"] - level * b["tokens"]).otherwise(0.0))

    steps = F.filter(F.transform("bins", lambda b: b["step"]), lambda step: lost(step) <= tolerance * F.col("mass"))
    level = groups.agg(F.max(F.array_min(steps))).first()[0] or 0
    return weights.select("source", "lang", "topic", F.least(F.lit(1.0), F.col("weight") / 2 ** (level / STEPS)).alias("chance"))


def mix_sources(documents: DataFrame, source: float = FLATTEN, lang: float | Mapping[str, float] = FLATTEN,
                topic: float | Mapping[str, float] = FLATTEN, seed: int = SEED) -> DataFrame:
    """Sample the documents of `doc_id`, `text`, `source`, `lang` to target weights.

    Returns the sampled rows with all their columns and `chance`, each row's
    probability (an input column of that name is replaced). The choice depends
    on doc_id and seed alone, so a rerun draws the same sample and repeated
    rows are drawn together. Null languages and sources are groups of their
    own; null texts count as empty, which weigh one token.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    name = lambda column: F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))
    if isinstance(lang, Mapping):
        lang = {f"={k}": v for k, v in lang.items()}
    place = {"_source": name("source"), "_lang": name("lang"), "_topic": text_topic(text)}
    cells = staged(
        documents.select(*[c.alias(k[1:]) for k, c in place.items()], text_tokens(text).alias("tokens"))
        .groupBy("source", "lang", "topic").agg(F.sum("tokens").alias("tokens")),
        "cells")
    weights = chances(rake(cells, source, lang, topic)).toDF("_source", "_lang", "_topic", "_chance")
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / float(1 << 53)
    kept = [c for c in documents.columns if c != "chance"]
    return (
        documents.select(*kept).withColumns(place).join(weights, ["_source", "_lang", "_topic"])
        .where(draw < F.col("_chance")).select(*kept, F.col("_chance").alias("chance"))
    )
