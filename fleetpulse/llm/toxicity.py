"""Toxicity of texts, learned from confirmed toxic examples and unlabelled text.

A text without a label is not a clean text: some of the unlabelled ones are toxic too. The
classifier therefore minimises the non-negative risk of positive-unlabelled learning. With
the share of toxic texts (the class prior), the loss of the toxic examples and the loss of
unlabelled text together estimate the loss of clean text; where that estimate falls below
zero, the model has begun to learn the unlabelled examples by heart, and the estimate counts as zero.

Features are the words of the whole text and their first letters, so inflected forms of an
insult count too. Only features that are more common in toxic examples are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, StringType, StructType

from fleetpulse.llm.links import stored

_WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that count as features beside the whole word.
_STEMS = (4, 5, 6)


def features(text: str | None) -> set[str]:
    """The distinct words of a whole text and, ending in a hyphen, their first letters."""
    words = set(_WORD.findall((text or "").lower()))
    return words.union(*({word[:n] + "-" for word in words if len(word) >= n} for n in _STEMS))


@dataclass
class ToxicityModel:
    """Weights of the kept features, and the log odds of a text that has none of them."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic, 0 to 1."""
        odds = self.bias + sum(self.weights[f] for f in self.weights.keys() & features(text))
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def _smallest_hashes(keys: DataFrame, rows: int) -> DataFrame:
    """The ``rows`` keys with the smallest hashes: a sample that a rerun draws again."""
    key = keys.columns[0]
    return keys.where(F.col(key).isNotNull()).orderBy(F.xxhash64(F.col(key).cast("string")), key).limit(rows)


def _examples(docs: DataFrame, toxic: DataFrame, mixed: DataFrame, text: str) -> DataFrame:
    """Texts of the two bounded samples, marked ``toxic`` or not; a text may be in both."""
    key = toxic.columns[0]
    keys = toxic.withColumn("toxic", F.lit(True)).union(mixed.withColumn("toxic", F.lit(False)))
    texts = docs.select(key, F.col(text).alias("text")).join(F.broadcast(keys), key)
    return stored(texts.select("text", "toxic"), "examples")


def _telling_features(examples: DataFrame, toxic: int, mixed: int, kept: int) -> list[str]:
    """The features that stand in more toxic examples than chance explains, strongest first."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, is_toxic in zip(batch["text"], batch["toxic"], strict=True):
                yield pd.DataFrame({"feature": sorted(features(text)), "toxic": is_toxic})

    rows = examples.mapInPandas(found, StructType().add("feature", StringType()).add("toxic", BooleanType()))
    counts = rows.groupBy("feature").agg(F.count_if("toxic").alias("hits"), F.count_if(~F.col("toxic")).alias("usual"))
    usual = (F.col("usual") + 1) / (mixed + 1)
    surplus = (F.col("hits") / toxic - usual) / F.sqrt(usual / toxic)
    best = counts.where(F.col("hits") > 1).select("feature", surplus.alias("surplus")).where("surplus > 4")
    return [r["feature"] for r in best.orderBy(F.desc("surplus"), "feature").limit(kept).collect()]


def fit(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    positives: int = 2000,
    unlabelled: int = 6000,
    kept: int = 512,
) -> ToxicityModel:
    """Learn from at most ``positives`` texts labelled 1 and ``unlabelled`` texts of any kind.

    ``docs`` and ``labels`` are the rows to learn from. The class prior is the share of label 1
    among all labels that are not null. Labels 0 serve for nothing else. At most ``kept``
    features get a weight. Without a toxic example every text scores 0.
    """
    prior = labels.agg(F.avg((F.col(label) == 1).cast("double"))).first()[0]
    confirmed = _smallest_hashes(labels.where(F.col(label) == 1).select(key), positives)
    examples = _examples(docs, confirmed, _smallest_hashes(docs.select(key), unlabelled), text)
    sizes = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    if True not in sizes or False not in sizes:
        return ToxicityModel({}, -np.inf)
    telling = _telling_features(examples, sizes[True], sizes[False], kept)
    place = {feature: i for i, feature in enumerate(telling)}

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "held": [_vector(t, place) for t in batch["text"]]})

    rows = examples.mapInPandas(vectors, StructType().add("toxic", BooleanType()).add("held", BinaryType()))
    rows = sorted((r["toxic"], bytes(r["held"])) for r in rows.collect())
    held = np.unpackbits(np.array([np.frombuffer(bits, np.uint8) for _, bits in rows]), axis=1)[:, : len(telling)]
    weights, bias = train(held.astype(np.float32), np.array([is_toxic for is_toxic, _ in rows]), prior)
    return ToxicityModel(dict(zip(telling, weights.tolist(), strict=True)), bias)


def _vector(text: str | None, place: dict[str, int]) -> bytes:
    """One bit for each kept feature: whether the text holds it."""
    bits = np.zeros(len(place) + 1, bool)
    bits[[place[f] for f in place.keys() & features(text)]] = True
    return np.packbits(bits).tobytes()


def train(held: np.ndarray, toxic: np.ndarray, prior: float, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier that minimise the non-negative risk.

    Rows marked ``toxic`` are confirmed, all others unlabelled. The loss is the squared error of
    the probability, which is bounded and gives calibrated scores. The risk is
    ``prior * loss(toxic as toxic) + max(0, loss(unlabelled as clean) - prior * loss(toxic as clean))``.
    """
    prior = min(max(prior, 1e-3), 0.999)
    sure, mixed = held[toxic], held[~toxic]
    weights, bias = np.zeros(held.shape[1], np.float32), float(np.log(prior / (1 - prior)))
    mean, spread = np.zeros(held.shape[1] + 1), np.zeros(held.shape[1] + 1)
    for step in range(1, steps + 1):
        odds = (part @ weights + bias for part in (sure, mixed))
        p_sure, p_mixed = (1 / (1 + np.exp(-np.clip(o, -30, 30))) for o in odds)
        pull_sure, pull_mixed = -2 * prior * p_sure * (1 - p_sure) ** 2 / len(sure), np.zeros(len(mixed))
        if (p_mixed**2).mean() >= prior * (p_sure**2).mean():
            pull_sure = pull_sure - 2 * prior * p_sure**2 * (1 - p_sure) / len(sure)
            pull_mixed = 2 * p_mixed**2 * (1 - p_mixed) / len(mixed)
        pull = pull_sure.astype(np.float32) @ sure + pull_mixed.astype(np.float32) @ mixed
        slope = np.r_[pull + 1e-4 * weights, pull_sure.sum() + pull_mixed.sum()]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1].astype(np.float32), bias - float(move[-1])
    return weights, bias


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that a whole text is toxic; a null text counts as empty."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return scored(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add the toxicity (0 to 1) of every whole text.

    Null and empty texts get the score of a text without words. Repeated rows score alike, an
    empty table stays empty, other columns pass through, and a column named ``into`` is replaced.
    """
    return docs.withColumn(into, toxicity(F.col(text), model))
