"""Near-duplicate vectors by cross-polytope hashing after fast Hadamard rotations.

A rotated vector's hash is its largest coordinate and that coordinate's sign; two
rotations make one bucket of a table. Every vector lies in its own bucket of each table
and also probes the next likely ones. Pairs that meet are verified by their cosine, and
each is counted only where the two meet first, so no list of pairs is ever built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.links import (
    connected_components,
    into_cells,
    sorted_groups,
    stored,
    unite,
)


def rotated(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Three rounds of random signs and a fast Hadamard transform, padded to a power of two."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    out = np.zeros((len(vectors), size))
    out[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(seed).choice((-1.0, 1.0), (3, size))
    for round_signs in signs:
        out *= round_signs
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2)
            out = out.reshape(-1, size)
            half *= 2
    return out


def bucket_codes(vectors: np.ndarray, tables: int, probes: int) -> np.ndarray:
    """Bucket codes, shape (vectors, tables, 1 + probes): the own bucket first, then the probes."""
    codes = np.zeros((len(vectors), tables, 1 + probes), np.int64)
    for table in range(tables):
        best, values = [], []
        for part in range(2):
            turned = rotated(vectors, 2 * table + part)
            order = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, : probes + 2]
            taken = np.take_along_axis(turned, order, 1)
            best.append(order * 2 + (taken > 0))
            values.append(np.abs(taken))
        options = [(i, j) for i in range(probes + 2) for j in range(probes + 2)]
        lost = [[(v[:, 0] - v[:, i]) ** 2 for i in range(probes + 2)] for v in values]
        lost = np.stack([lost[0][i] + lost[1][j] for i, j in options], 1)
        combined = np.stack([best[0][:, i] * 65_536 + best[1][:, j] for i, j in options], 1)
        order = np.argsort(lost, axis=1, kind="stable")[:, : 1 + probes]
        codes[:, table] = np.take_along_axis(combined, order, 1)
    return codes


def _first_meeting(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For pairs of code arrays (pairs, tables, 1 + probes): first table and bucket they share.

    They share a bucket if it is the own bucket of one and the own or a probed one of the other.
    """
    shared = np.full(a.shape[:2], np.iinfo(np.int64).max)
    for own, other in ((a, b), (b, a)):
        meets = (own[:, :, :1] == other).any(axis=2)
        shared = np.where(meets, np.minimum(shared, own[:, :, 0]), shared)
    table = (shared < np.iinfo(np.int64).max).argmax(axis=1)
    return table, shared[np.arange(len(a)), table]


def _cell_links(cell: dict[str, np.ndarray], cosine: float, tables: int) -> pd.DataFrame:
    """Per vector of a cell: copies of vectors first met here, and a member of its linked set."""
    vectors = np.stack([np.frombuffer(v) for v in cell["unit"]])
    codes = np.stack([np.frombuffer(c, np.int64) for c in cell["codes"]])
    codes = codes.reshape(len(codes), tables, -1)
    here = (cell["place"][0], cell["bucket"][0])
    left = np.flatnonzero(cell["block"] == cell["first"])
    right = np.flatnonzero(cell["block"] == cell["second"])
    within = cell["first"][0] == cell["second"][0]
    roots, linked = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
    for begin in range(0, len(left), 256):
        part = left[begin : begin + 256]
        i, j = np.nonzero(vectors[part] @ vectors[right].T >= cosine)
        i, j = part[i], right[j]
        pair = (cell["own"][i] | cell["own"][j]) & ((i < j) | (not within))
        i, j = i[pair], j[pair]
        for at in range(0, len(i), 50_000):
            x, y = i[at : at + 50_000], j[at : at + 50_000]
            table, bucket = _first_meeting(codes[x], codes[y])
            first = (table == here[0] % tables) & (bucket == here[1])
            x, y = x[first], y[first]
            linked += np.bincount(x, cell["copies"][y], len(vectors)).astype(np.int64)
            linked += np.bincount(y, cell["copies"][x], len(vectors)).astype(np.int64)
            unite(roots, x, y)
    some = np.flatnonzero(linked)
    node = cell["node"]
    return pd.DataFrame({"a": node[some], "b": node[roots[some]], "n": linked[some]})


def group_near_duplicates(
    rows: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    cosine: float = 0.93,
    tables: int = 6,
    probes: int = 1,
    cell_rows: int = 4096,
) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Vectors link if their labels and lengths are equal and their cosine is at least
    ``cosine``. ``component_id`` is the smallest key reachable over links, ``kept`` marks the
    rows that name their component. Rows whose label or vector is null, or whose vector is
    empty, zero or holds null or non-finite values, link with nothing. Equal vectors of a
    label are compared once and counted as often as they occur. An empty table gives no
    rows, and other columns are left out.
    """
    values = F.transform(F.col(vector), lambda v: v.cast("double"))
    bad = F.exists(values, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.col(label).isNotNull() & ~bad & F.exists(values, lambda v: v != 0)
    narrow = rows.select(
        F.col(key).alias("row_key"),
        F.col(label).alias("row_label"),
        F.when(usable, values).alias("values"),
    )
    nodes = narrow.where("values IS NOT NULL").groupBy("row_label", "values")
    nodes = nodes.agg(F.count("*").alias("copies"))
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "vectors")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for size, batch in whole.groupby(whole["values"].map(len)):
                for begin in range(0, len(batch), 1000):
                    part = batch.iloc[begin : begin + 1000]
                    units = np.stack(part["values"])
                    units = units / np.abs(units).max(axis=1, keepdims=True)
                    units = units / np.linalg.norm(units, axis=1, keepdims=True)
                    codes = bucket_codes(units, tables, probes)
                    columns = {
                        "node": part["node"],
                        "copies": part["copies"],
                        "kind": part["kind"],
                        "unit": [u.tobytes() for u in units],
                        "codes": [c.tobytes() for c in codes],
                    }
                    for table in range(tables):
                        place = size * tables + table
                        for probe in range(1 + probes):
                            bucket = codes[:, table, probe]
                            own = probe == 0
                            yield pd.DataFrame(
                                columns | {"place": place, "bucket": bucket, "own": own}
                            )

    hashed_type = (
        "node long, copies long, kind long, unit binary, codes binary,"
        " place long, bucket long, own boolean"
    )
    labelled = nodes.select("node", "copies", "values", F.xxhash64("row_label").alias("kind"))
    entries = stored(labelled.mapInPandas(hashed, hashed_type), "buckets")
    bucket = ["kind", "place", "bucket"]
    cells = into_cells(entries, bucket, "node", cell_rows)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cell in sorted_groups(batches, [*bucket, "first", "second"]):
            found = _cell_links(cell, cosine, tables)
            if len(found):
                yield found

    links = stored(cells.mapInPandas(search, "a long, b long, n long"), "vector-links")
    groups = connected_components(links)
    counted = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    placed = (
        nodes.join(counted, "node", "left")
        .join(groups, "node", "left")
        .select(
            F.col("row_label").alias("node_label"),
            F.col("values").alias("node_values"),
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    same = (F.col("row_label") == F.col("node_label")) & (F.col("values") == F.col("node_values"))
    found = stored(narrow.join(placed, same, "left").drop("node_label", "node_values"), "placed")
    names = found.where("component IS NOT NULL").groupBy("component")
    names = names.agg(F.min("row_key").alias("component_id"))
    component_id = F.coalesce("component_id", "row_key")
    return found.join(names, "component", "left").select(
        F.col("row_key").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("row_key"), F.lit(False)).alias("kept"),
    )
