"""Passages of many words that several documents share, whatever the length of their words.

Of every few neighbouring windows of words only the least-hashed one is kept (winnowing), so a
long enough passage keeps the same window wherever it stands. Documents then share a passage
if they share a kept window, and only a small part of all windows is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Neighbouring windows of which one is kept.
_REACH = 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def window_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A hash of every window of ``size`` words, by differences of one running sum."""
    count = len(words) - size + 1
    if count < 1:
        return np.zeros(0, np.int64)
    codes = np.array([xxhash.xxh64_intdigest(word) for word in words], np.uint64)
    powers, inverses = (
        np.cumprod(np.r_[np.uint64(1), np.full(len(words), base, np.uint64)], dtype=np.uint64)
        for base in (_BASE, _INVERSE)
    )
    sums = np.r_[np.uint64(0), np.cumsum(codes * powers[:-1], dtype=np.uint64)]
    found = (sums[size:] - sums[:count]) * inverses[:count]
    found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (found ^ (found >> np.uint64(29))).view(np.int64)


def kept_windows(hashes: np.ndarray) -> np.ndarray:
    """Places of the least hash among each ``_REACH`` neighbours."""
    if len(hashes) < _REACH:
        return np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, _REACH)
    return np.unique(views.argmin(1) + np.arange(len(views)))


def count_shared_windows(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 51) -> DataFrame:
    """(key, ``n_shared``) of the documents that share a passage: how many kept windows they share.

    A passage of at least ``words`` words in two documents is always found, one of
    fewer than ``words`` - 19 never; in between it depends on the words. Words are split at white
    space and must be equal byte for byte. Null, empty and shorter texts share nothing, and
    neither do rows without a key. Repeated rows are copies of each other.
    """
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).cast("binary").alias("data"))

    def kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, codes = [], [np.zeros(0, np.int64)]
            for own, data in zip(batch["key"], batch["data"], strict=True):
                hashes = window_hashes((data or b"").split(), words - _REACH + 1)
                codes.append(np.unique(hashes[kept_windows(hashes)]))
                keys += [own] * len(codes[-1])
            yield pd.DataFrame({"key": keys, "code": np.concatenate(codes)})

    windows = rows.mapInPandas(kept, f"key {docs.schema[key].dataType.simpleString()}, code long")
    # One row per window, added up before it is shuffled, however many documents hold it.
    shared = windows.groupBy("code").count().where("count > 1").select("code")
    shared = windows.join(shared, "code")
    return shared.groupBy(F.col("key").alias(key)).agg(F.count("*").alias("n_shared"))
