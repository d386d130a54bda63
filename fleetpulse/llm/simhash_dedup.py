"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Fingerprints that differ in at most ``bits`` bits leave at most ``bits`` bands unequal, so
they agree on all others and meet in the bucket of those bands. More bands agree on more
bits: the number of bands grows with the corpus, to keep the buckets small. A bucket is searched through a hierarchical index: its
fingerprints are sorted by Gray rank, which puts alike ones side by side; an upper node
keeps the bits all its members share, and a whole group is pruned as soon as the
differences accumulated on the way down exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from fleetpulse.llm.links import (
    connected_components,
    into_cells,
    sorted_groups,
    stored,
    unite,
)

_FAN_OUT = 16


def simhash(text: str | None, words: int = 4, seed: int = 42) -> int:
    """64-bit SimHash of a text's lower-cased word shingles, as a signed integer."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    shingles = [b" ".join(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))]
    hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for begin in range(0, len(hashes), 65_536):
        part = hashes[begin : begin + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = 4, seed: int = 42) -> Column:
    """SimHash of each whole text; null and wordless texts have 0."""

    @F.pandas_udf(LongType())
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words, seed) for t in texts], dtype="int64")

    return hashed(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the binary-reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Fingerprints in Gray order under levels of nodes that keep their members' shared bits."""

    def __init__(self, codes: np.ndarray) -> None:
        self.order = np.argsort(gray_rank(codes))
        pattern, shared = codes[self.order], np.full(len(codes), ~np.uint64(0))
        self.levels = [(pattern, shared)]
        while len(pattern) > _FAN_OUT:
            first = np.arange(0, len(pattern), _FAN_OUT)
            base = np.repeat(pattern[first], _FAN_OUT)[: len(pattern)]
            shared = np.bitwise_and.reduceat(shared & ~(pattern ^ base), first)
            pattern = pattern[first]
            self.levels.append((pattern, shared))

    def near(self, queries: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, fingerprint) positions of all pairs within ``bits`` differing bits."""
        top = len(self.levels[-1][0])
        query = np.repeat(np.arange(len(queries)), top)
        node = np.tile(np.arange(top), len(queries))
        differing = np.zeros(len(query), np.uint8)
        above = np.zeros(len(query), np.uint64)
        for level in range(len(self.levels) - 1, -1, -1):
            pattern, shared = self.levels[level]
            fresh = (queries[query] ^ pattern[node]) & shared[node] & ~above
            differing = differing + np.bitwise_count(fresh)
            alive = differing <= bits
            query, node, differing = query[alive], node[alive], differing[alive]
            if level:
                above = np.repeat(shared[node], _FAN_OUT)
                query, differing = np.repeat(query, _FAN_OUT), np.repeat(differing, _FAN_OUT)
                node = (node[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
                inside = node < len(self.levels[level - 1][0])
                query, node = query[inside], node[inside]
                differing, above = differing[inside], above[inside]
        return query, self.order[node]


def _linked(cell: dict[str, np.ndarray], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that span each set of near fingerprints of one cell."""
    codes = cell["code"].view(np.uint64)
    left = np.flatnonzero(cell["block"] == cell["first"])
    right = np.flatnonzero(cell["block"] == cell["second"])
    roots = np.arange(len(codes))
    index = GrayIndex(codes[right])
    for begin in range(0, len(left), 128):
        part = left[begin : begin + 128]
        query, found = index.near(codes[part], bits)
        unite(roots, part[query], right[found])
    linked = np.flatnonzero(roots != np.arange(len(codes)))
    return codes[linked].view(np.int64), codes[roots[linked]].view(np.int64)


def shared_bands(bits: int, bands: int) -> list[int]:
    """Masks of the bits on which near fingerprints may agree: all choices of ``bands - bits`` bands."""
    edges = [round(64 * i / bands) for i in range(bands + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(masks, bands - bits)]


def bands_for(fingerprints: int, bits: int, bucket_rows: int) -> int:
    """The fewest bands whose buckets hold at most ``bucket_rows`` evenly spread fingerprints."""
    bands = bits + 1
    while bands < 2 * bits and fingerprints > bucket_rows << (64 * (bands - bits) // bands):
        bands += 1
    return bands


def fingerprint_links(
    codes: DataFrame, bits: int = 4, cell_rows: int = 8192, bands: int | None = None
) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``code`` values within ``bits`` bits.

    The number of ``bands`` follows from the number of codes unless given; it changes the
    work, never the result.
    """
    masks = shared_bands(bits, bands or bands_for(codes.count(), bits, cell_rows))
    signed = [mask - (mask >> 63 << 64) for mask in masks]
    buckets = F.array(
        *[
            F.struct(F.lit(i).alias("band"), F.col("code").bitwiseAND(F.lit(mask).cast("long")).alias("bucket"))
            for i, mask in enumerate(signed)
        ]
    )
    rows = codes.select("code", F.inline(buckets))
    cells = into_cells(rows, ["band", "bucket"], "code", cell_rows)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cell in sorted_groups(batches, ["band", "bucket", "first", "second"]):
            a, b = _linked(cell, bits)
            if len(a):
                yield pd.DataFrame({"a": a, "b": b})

    return cells.mapInPandas(search, StructType().add("a", LongType()).add("b", LongType()))


def group_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, bits: int = 4
) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``component_id`` is the smallest key reachable over links of at most ``bits`` differing
    bits. Null and wordless texts share the fingerprint 0 and link like others; repeated
    rows each keep a row; null keys never become a component's name unless it has no other;
    an empty table gives no rows, and other columns are left out.
    """
    hashed = docs.select(F.col(key), fingerprint(F.col(text), words).alias("code"))
    hashed = stored(hashed, "fingerprints")
    codes = stored(hashed.select("code").distinct(), "codes")
    groups = stored(connected_components(fingerprint_links(codes, bits)), "groups")
    placed = hashed.join(groups, hashed["code"] == groups["node"], "left").select(
        key, "code", F.coalesce("component", "code").alias("component")
    )
    names = placed.groupBy("component").agg(F.min(key).alias("component_id"))
    return placed.join(names, "component").select(
        key, F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )
