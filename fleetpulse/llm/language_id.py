"""Language identification with error-correcting output codes.

Every language gets a codeword. One binary classifier per bit, over hashed byte
n-grams, predicts that bit for a text, and the language whose codeword loses least over
all bits wins. Bits that separate the training texts better weigh more. A text whose two
best codewords lie close together is marked ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    StringType,
    StructType,
)

UNDETERMINED = "und"
FEATURES = 4096
#: Bytes that are no letters of ASCII become a space; others stay.
_FOLD = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.int64)


def features(texts: list[str | None]) -> np.ndarray:
    """Unit-length vectors of damped counts of hashed byte bigrams and trigrams, whole texts."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in zip(out, texts, strict=True):
        raw = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)
        codes = _FOLD[np.r_[np.uint8(32), raw, np.uint8(32)]]
        pairs = codes[:-1] * 961 + codes[1:] * 31
        hashed = np.concatenate([pairs * 7, (pairs[:-1] * 131 + codes[2:] * 17) * 13 + 5])
        row[:] = np.log1p(np.bincount(hashed % FEATURES, minlength=FEATURES))
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def codewords(languages: int) -> np.ndarray:
    """Rows of +1 and -1, one per language: all splits for up to 5, else well-spread random ones."""
    if languages <= 5:
        bits = np.arange(1, max(2, 2 ** (languages - 1)))
        code = (bits[None, :] >> np.arange(languages)[:, None]) & 1
        return np.where(code, 1, -1)
    length = int(np.ceil(10 * np.log2(languages)))
    best, distance = None, -1
    for seed in range(200):
        code = np.random.default_rng(seed).choice((-1, 1), (languages, length))
        apart = (length - code @ code.T) // 2 + length * np.eye(languages, dtype=int)
        if apart.min() > distance:
            best, distance = code, apart.min()
    return best


@dataclass
class LanguageCodes:
    """Codewords, bit classifiers and bit weights of a fitted model."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, share of the evidence it gets, and whether the runner-up is close."""
        score = np.zeros(len(texts))
        names = [UNDETERMINED] * len(texts)
        if not self.languages:
            return names, score, np.ones(len(texts), bool)
        for begin in range(0, len(texts), 256):
            part = texts[begin : begin + 256]
            margin = features(part) @ self.weights + self.bias
            loss = np.logaddexp(0, -margin[:, None, :] * self.code[None]) @ self.trust
            share = np.exp(loss.min(1, keepdims=True) - loss)
            share /= share.sum(1, keepdims=True)
            for i, best in enumerate(share.argmax(1)):
                if any(map(str.isalpha, part[i] or "")):
                    names[begin + i] = self.languages[best]
                    score[begin + i] = share[i, best]
        return names, score, score < 0.5


def fit(labelled: DataFrame, key: str = "doc_id", per_language: int = 300) -> LanguageCodes:
    """Fit the bit classifiers on the rows with the smallest key hashes of every language.

    At most ``per_language`` rows of each language are used, whole texts; rows without a
    text or ``lang`` are left out. Without any such row the model knows no language.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    usable = usable.select("lang", "text", F.xxhash64(F.col(key).cast("string")).alias("draw"))
    order = Window.partitionBy("lang").orderBy("draw")
    cuts = (
        usable.select("lang", "draw")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= per_language)
        .groupBy("lang")
        .agg(F.max("draw").alias("last"))
        .orderBy("lang")
        .collect()
    )
    if not cuts:
        return LanguageCodes([], *np.zeros((4, 0)))
    drawn = F.lit(False)
    for cut in cuts:
        drawn |= (F.col("lang") == cut["lang"]) & (F.col("draw") <= cut["last"])

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = features(batch["text"].tolist()).astype(np.float16)
            yield pd.DataFrame({"lang": batch["lang"], "vector": [r.tobytes() for r in rows]})

    schema = StructType().add("lang", StringType()).add("vector", BinaryType())
    rows = usable.where(drawn).select("lang", "text").mapInPandas(vectors, schema).collect()
    rows.sort(key=lambda r: (r["lang"], r["vector"]))
    languages = [c["lang"] for c in cuts]
    taken = {name: 0 for name in languages}
    sample = []
    for row in rows:  # repeated keys share a hash, so a language may have drawn a few more
        taken[row["lang"]] += 1
        if taken[row["lang"]] <= per_language:
            sample.append(row)
    x = np.array([np.frombuffer(r["vector"], np.float16) for r in sample], np.float32)
    labels = np.array([languages.index(r["lang"]) for r in sample])
    return _train(x, labels, languages)


def _train(x: np.ndarray, labels: np.ndarray, languages: list[str]) -> LanguageCodes:
    """Logistic regression for all bits together, by gradient steps with momentum."""
    code = codewords(len(languages))
    target = code[labels]
    balance = (1 / np.bincount(labels, minlength=len(languages)))[labels, None] / len(languages)
    weights, bias = np.zeros((x.shape[1], code.shape[1]), np.float32), np.zeros(code.shape[1])
    speed, bias_speed = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(150):
        pull = -target / (1 + np.exp(target * (x @ weights + bias))) * balance
        speed = 0.9 * speed - 8.0 * (x.T @ pull.astype(np.float32))
        bias_speed = 0.9 * bias_speed - 0.5 * pull.sum(0)
        weights, bias = weights + speed, bias + bias_speed
    loss = np.logaddexp(0, -target * (x @ weights + bias)).mean(0)
    return LanguageCodes(languages, code, weights, bias, 1 / (0.1 + loss))


def identify(text: Column, model: LanguageCodes) -> Column:
    """Struct of ``lang``, ``score`` (0 to 1) and ``ambiguous`` for a text column."""
    kind = StructType().add("lang", StringType()).add("score", DoubleType())

    @F.pandas_udf(kind.add("ambiguous", BooleanType()))
    def predicted(texts: pd.Series) -> pd.DataFrame:
        names, score, ambiguous = model.predict(texts.tolist())
        return pd.DataFrame({"lang": names, "score": score, "ambiguous": ambiguous})

    return predicted(text)


def identify_languages(docs: DataFrame, model: LanguageCodes, into: str = "language") -> DataFrame:
    """Add the predicted language of every whole text as the struct ``into``.

    Texts that are null or have no letter get ``und``, score 0, ambiguous. Repeated rows
    get equal results, an empty table stays empty, and a column named ``into`` is replaced.
    """
    return docs.withColumn(into, identify(F.col("text"), model))
