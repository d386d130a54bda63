"""Exact repeats of long byte strings across a corpus, found through suffix arrays.

A string of ``size`` bytes that occurs twice has the same least-hashed byte gram in both
places, so starts are dealt by the text around that gram and equal strings meet. Most are
settled by counting: text around a gram that nobody else has is unique, and text that is
equal all around is repeated. What is left, the edges of repeats, goes into shards. Each
shard's suffixes are sorted by Larsson-Sadakane refinement; the common prefix of neighbours
follows Kasai: it shrinks by one from each start to the next unless the neighbour changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.links import into_cells, sorted_groups, stored

_GRAM = 8
_SECTIONS = 3


def sections(data: bytes, size: int) -> Iterator[tuple[int, int, int, int]]:
    """(key, hull, first, last) for runs of starts whose strings share a gram and its surroundings.

    ``key`` hashes text that every string of the run holds, the same for an equal string
    anywhere; ``hull`` hashes all text that the run's strings cover.
    """
    if len(data) < size:
        return
    grams = np.empty(len(data) - _GRAM + 1, np.uint64)
    for k in range(min(_GRAM, len(grams))):
        count = (len(grams) - 1 - k) // _GRAM + 1
        grams[k::_GRAM] = np.frombuffer(data, "<u8", count, k)
    mixed = (grams ^ (grams >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    placed = (mixed & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    reach = size - _GRAM + 1
    padded = np.full(-(-len(placed) // reach) * reach, ~np.uint64(0))
    padded[: len(placed)] = placed
    blocks = padded.reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    starts = len(data) - size + 1
    least = np.minimum(ahead[:starts], behind[reach - 1 : reach - 1 + starts])
    gram = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    width = -(-reach // _SECTIONS)
    section = (gram - np.arange(starts)) // width
    first = np.flatnonzero(np.r_[True, (np.diff(gram) != 0) | (np.diff(section) != 0)])
    last = np.append(first[1:], starts) - 1
    near = gram[first] - section[first] * width
    for begin, end, core, part in zip(
        first.tolist(), last.tolist(), near.tolist(), section[first].tolist(), strict=True
    ):
        key = xxhash.xxh64_intdigest(data[core : core + size - width + 1], part)
        hull = xxhash.xxh64_intdigest(data[begin : end + size])
        yield key - (1 << 63), hull - (1 << 63), begin, end


def suffix_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """Rank of every suffix by its first ``depth`` bytes, a power of two of at least 8.

    Larsson-Sadakane refinement: suffixes sorted by h bytes are sorted by 2h from the ranks
    h further on, and only groups that are still tied are sorted again.
    """
    padded = np.append(text, np.zeros(_GRAM, np.uint8))
    key = np.zeros(len(text), np.uint64)
    for k in range(_GRAM):
        key = (key << np.uint64(8)) | padded[k : k + len(text)]
    order = np.argsort(key, kind="stable")
    rank = np.empty(len(text), np.int64)
    tied = _assign(rank, order, key[order], np.arange(len(order)))
    h = _GRAM
    while h < depth and len(tied):
        following = np.where(tied + h < len(text), rank[np.minimum(tied + h, len(text) - 1)], -1)
        base = rank[tied]
        combined = base * (len(text) + 1) + following + 1
        order = np.argsort(combined, kind="stable")
        tied, base, combined = tied[order], base[order], combined[order]
        # A tied group keeps its range of ranks; within it, places follow the new order.
        group = np.r_[0, np.flatnonzero(np.diff(base)) + 1]
        sizes = np.diff(np.append(group, len(base)))
        place = base + np.arange(len(base)) - np.repeat(group, sizes)
        tied = _assign(rank, tied, combined, place)
        h *= 2
    return rank


def _assign(rank: np.ndarray, order: np.ndarray, key: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Give suffixes of equal key the first place among them; return those that remain tied."""
    new = np.r_[True, key[1:] != key[:-1]]
    first = np.flatnonzero(new)
    sizes = np.diff(np.append(first, len(key)))
    rank[order] = np.repeat(place[first], sizes)
    return order[np.repeat(sizes > 1, sizes)]


def repeated_starts(
    texts: list[bytes], starts: np.ndarray, size: int
) -> list[list[tuple[int, int]]]:
    """Per text, runs of its first ``starts`` positions whose string of ``size`` bytes is repeated.

    Only those positions of all texts count as occurrences.
    """
    text = np.frombuffer(b"".join(texts), np.uint8)
    begin = np.cumsum([0, *map(len, texts)])
    own = np.repeat(np.arange(len(texts)), starts)
    offset = np.arange(len(own)) - np.repeat(np.cumsum(starts) - starts, starts)
    at = begin[own] + offset
    depth = 1 << (size - 1).bit_length() - 1
    rank = suffix_ranks(text, depth)
    # Sorted by the first ``size`` bytes: two overlapping pieces of known rank.
    order = np.lexsort((rank[at + size - depth], rank[at]))
    before = np.full(len(at), -1)
    before[order[1:]] = at[order[:-1]]
    # Kasai: a fresh comparison only where the neighbour does not move along.
    fresh = np.r_[True, (before[1:] != before[:-1] + 1) | (np.diff(at) != 1)]
    since = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
    place = np.flatnonzero(fresh & (before >= 0))
    common = np.zeros(len(at), np.int64)
    ends = begin[1:]
    limit = np.minimum(
        ends[own[place]] - at[place],
        ends[np.searchsorted(ends, before[place], "right")] - before[place],
    )
    active = np.arange(len(place))
    length = np.zeros(len(place), np.int64)
    while len(active):
        active = active[length[active] < limit[active]]
        i, j = at[place[active]] + length[active], before[place[active]] + length[active]
        active = active[text[i] == text[j]]
        length[active] += 1
    common[place] = length
    common = np.where(before >= 0, common[since] - (np.arange(len(at)) - since), 0)
    repeated = common >= size
    repeated[order[:-1]] |= repeated[order[1:]]
    runs: list[list[tuple[int, int]]] = [[] for _ in texts]
    found = np.flatnonzero(repeated)
    if len(found):
        cut = np.flatnonzero((np.diff(found) > 1) | (np.diff(own[found]) != 0))
        for a, b in zip(found[np.r_[0, cut + 1]], found[np.r_[cut, len(found) - 1]], strict=True):
            runs[own[a]].append((int(offset[a]), int(offset[b])))
    return runs


def kept_text(data: bytes, starts: list[tuple[int, int]], size: int) -> tuple[bytes, int]:
    """The bytes no repeated string covers, and the number of runs removed."""
    change = np.zeros(len(data) + 1, np.int64)
    for first, last in starts:
        change[first] += 1
        change[last + size] -= 1
    removed = np.cumsum(change[:-1]) > 0
    spans = int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1))
    return np.frombuffer(data, np.uint8)[~removed].tobytes(), spans


def remove_repeats(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    size: int = 400,
    shard_texts: int = 4000,
) -> DataFrame:
    """``key``, ``n_bytes``, ``kept`` (binary), ``n_removed`` and ``n_spans`` of every row.

    Every byte covered by a string of ``size`` bytes that also starts elsewhere, in the same
    text or another, goes. Null texts are empty; repeated rows are copies of each other and
    lose all their long strings; an empty table gives no rows; other columns are left out.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(F.col(key).alias("key"), body.alias("data"))
    rows = rows.withColumn("row", F.xxhash64("key", "data"))

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.iloc[begin : begin + 500]
                found = [
                    (row, *s)
                    for row, data in zip(part["row"], part["data"], strict=True)
                    for s in sections(data, size)
                ]
                yield pd.DataFrame(found, columns=["row", "core", "hull", "first", "last"])

    kinds = "row long, core long, hull long, first long, last long"
    runs = rows.select("row", "data").mapInPandas(dealt, kinds)
    place = (F.col("first") * 4096 + F.col("last") - F.col("first")).alias("place")
    runs = stored(runs.select("row", "core", "hull", place), "runs")
    hulls = runs.groupBy("core", "hull").agg(
        F.count("*").alias("n"), F.min_by("place", "row").alias("place"), F.min("row").alias("row")
    )
    cores = hulls.groupBy("core").agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
    hulls = stored(hulls.join(cores.where("total > 1"), "core"), "hulls")
    copied = hulls.where("n > 1").select("core", "hull")
    copied = runs.join(copied, ["core", "hull"]).select("row", "place")

    open_places = hulls.where("kinds > 1").groupBy("row")
    entry = F.struct("core", "hull", "place", "n")
    open_places = open_places.agg(F.collect_list(entry).alias("entries"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["row", "core", "hull", "place", "n", "text"]
        for batch in batches:
            found = []
            for row, data, entries in zip(batch["row"], batch["data"], batch["entries"], strict=True):
                for e in entries:
                    first, more = divmod(e["place"], 4096)
                    own = data[first : first + more + size]
                    found.append((row, e["core"], e["hull"], e["place"], e["n"], own))
            yield pd.DataFrame(found, columns=names)

    kinds = "row long, core long, hull long, place long, n long, text binary"
    pieces = rows.select("row", "data").join(open_places, "row").mapInPandas(cut, kinds)
    cells = into_cells(stored(pieces, "edges"), ["core"], "hull", shard_texts)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard: list[dict[str, np.ndarray]] = []

        def settle() -> pd.DataFrame:
            joined = {n: np.concatenate([c[n] for c in shard]) for n in ("row", "place", "n", "text")}
            first, more = np.divmod(joined["place"], 4096)
            found = repeated_starts(list(joined["text"]), more + 1, size)
            spans = [
                (row, (begin + a) * 4096 + b - a)
                for row, begin, n, own in zip(joined["row"], first, joined["n"], found, strict=True)
                if n == 1
                for a, b in own
            ]
            shard.clear()
            return pd.DataFrame(spans, columns=["row", "place"])

        for cell in sorted_groups(batches, ["core", "first", "second"]):
            # Cells of one split group hold the same places and must not meet.
            if shard and shard[-1]["core"][0] == cell["core"][0]:
                yield settle()
            shard.append(cell)
            if sum(len(c["row"]) for c in shard) >= shard_texts:
                yield settle()
        if shard:
            yield settle()

    edges = cells.mapInPandas(compared, "row long, place long")
    places = copied.union(edges).groupBy("row").agg(F.collect_set("place").alias("places"))

    def finished(data: pd.Series, places: pd.Series) -> pd.DataFrame:
        found = []
        for own, spots in zip(data, places, strict=True):
            spots = [] if spots is None else [(p // 4096, p // 4096 + p % 4096) for p in spots]
            kept, spans = kept_text(own, spots, size) if spots else (own, 0)
            found.append((kept, len(own) - len(kept), spans))
        return pd.DataFrame(found, columns=["kept", "n_removed", "n_spans"])

    finish = F.pandas_udf(finished, "kept binary, n_removed long, n_spans long")
    done = rows.join(places, "row", "left").select(
        "key", F.octet_length("data").cast("long").alias("n_bytes"), finish("data", "places").alias("r")
    )
    return done.select(F.col("key").alias(key), "n_bytes", "r.kept", "r.n_removed", "r.n_spans")
