"""Exact token counts of a piece vocabulary, merged in bulk over ragged arrays.

Texts are cut before each run of spaces, which no piece crosses. The distinct cuts a
worker has not met yet are merged together: one flat symbol array holds them all, and
each step applies every sequence's best-ranked pair at once. What survives is counted.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = "▁"
_CUTS = re.compile(r" *[^ ]+| +")
_NEVER = np.iinfo(np.int64).max


class PieceTable:
    """Pieces of a byte-pair vocabulary as sorted arrays: characters, pairs and ranks."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        usable = [
            i
            for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ]
        ids = {model.id_to_piece(i): i for i in usable}
        self.size = model.get_piece_size()
        chars = sorted((ord(p), i) for p, i in ids.items() if len(p) == 1)
        self.chars = np.array([c for c, _ in chars], np.int64)
        self.char_ids = np.array([i for _, i in chars], np.int64)
        scores = np.array([model.get_score(i) for i in range(self.size)])
        rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
        pairs = sorted(
            (ids[p[:k]] * self.size + ids[p[k:]], i)
            for p, i in ids.items()
            for k in range(1, len(p))
            if p[:k] in ids and p[k:] in ids
        )
        self.keys = np.array([k for k, _ in pairs], np.int64)
        self.merged = np.array([i for _, i in pairs], np.int64)
        self.ranks = rank[self.merged]
        # A piece is early if a pair that contains it ranks no worse than the piece itself.
        self.early = np.zeros(self.size, bool)
        for part in (self.keys // self.size, self.keys % self.size):
            self.early[part[self.ranks <= rank[part]]] = True

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Position of each pair in the pair table, -1 where the pair does not merge."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((left >= 0) & (right >= 0) & (self.keys[at] == key), at, -1)

    def count(self, sequences: list[str]) -> np.ndarray:
        """Number of tokens of each sequence; characters without a piece count their bytes."""
        codes = np.frombuffer("".join(sequences).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = codes.astype(np.int64)
        at = np.minimum(np.searchsorted(self.chars, codes), len(self.chars) - 1)
        known = self.chars[at] == codes
        symbols = np.where(known, self.char_ids[at], -1)
        owner = np.repeat(np.arange(len(sequences)), [len(s) for s in sequences])
        extra = np.where(known, 0, (codes > 0x7F) * 1 + (codes > 0x7FF) + (codes > 0xFFFF))
        total = np.bincount(owner, extra, len(sequences)).astype(np.int64)
        pair = self._pairs(symbols, owner)
        while len(symbols):
            rank = np.where(pair >= 0, self.ranks[pair], _NEVER)
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[first, len(owner)])
            best = np.minimum.reduceat(rank, first)
            done = best == _NEVER
            total[owner[first[done]]] += sizes[done]
            chosen = np.flatnonzero((rank == np.repeat(best, sizes)) & (rank < _NEVER))
            if not len(chosen):
                break
            # Overlapping choices: every second one of a run, from its left end.
            run = np.r_[True, np.diff(chosen) > 1]
            begin = np.maximum.accumulate(np.where(run, np.arange(len(chosen)), 0))
            take = (np.arange(len(chosen)) - begin) % 2 == 0
            leading = np.r_[True, owner[chosen[1:]] != owner[chosen[:-1]]]
            early = np.zeros(len(total), bool)
            early[owner[chosen[self.early[self.merged[pair[chosen]]]]]] = True
            chosen = chosen[take & (leading | ~early[owner[chosen]])]
            symbols[chosen] = self.merged[pair[chosen]]
            keep = np.repeat(~done, sizes)
            keep[chosen + 1] = False
            touched = np.zeros(len(symbols), bool)
            touched[chosen] = True
            symbols, owner, pair, touched = (a[keep] for a in (symbols, owner, pair, touched))
            again = np.flatnonzero(touched | np.r_[touched[1:], False])
            pair[again] = self._pairs(symbols, owner, again)
        return total

    def _pairs(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        at = np.arange(len(symbols)) if at is None else at
        after = np.minimum(at + 1, len(symbols) - 1)
        found = self.find(symbols[at], symbols[after])
        return np.where((after > at) & (owner[at] == owner[after]), found, -1)


def _cuts(text: str | None) -> list[str]:
    """The text's parts between which no merge happens, each without its first space."""
    if not text:
        return []
    text = text.replace(_SPACE, " ")
    if text[0] == " " or "  " in text:
        return [c[1:] for c in _CUTS.findall(" " + text)]
    return text.split(" ")


@functools.lru_cache(maxsize=2)
def _table(path: str) -> tuple[PieceTable, dict[str, int]]:
    return PieceTable(path), {}


def count_tokens(texts: list[str | None], path: str, remembered: int = 600_000) -> list[int]:
    """Tokens of each text; counts of up to ``remembered`` cuts are reused between calls."""
    table, known = _table(path)
    counted = []
    for begin in range(0, len(texts), 500):
        part = [_cuts(t) for t in texts[begin : begin + 500]]
        fresh = list(set().union(*part).difference(known))
        if len(known) + len(fresh) > remembered:
            known.clear()
            fresh = list(set().union(*part))
        if fresh:
            counts = table.count([_SPACE + c.replace(" ", _SPACE) for c in fresh])
            known.update(zip(fresh, counts.tolist(), strict=True))
        counted += [sum(map(known.__getitem__, c)) for c in part]
    return counted


def token_count(text: Column, model_path: str | None = None) -> Column:
    """Tokens of a text column under a piece model; null and empty texts have 0.

    The model defaults to ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series(count_tokens(texts.tolist(), path), dtype="int64")

    return counted(text)


def with_token_counts(docs: DataFrame, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to each row.

    Null texts count as empty. Repeated rows each keep their row, an empty table stays
    empty, and existing columns of these three names are replaced.
    """
    return (
        docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
        .withColumn("n_tokens", token_count(F.col("text"), model_path))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
