"""Links between similar rows at scale: bounded comparison cells and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    This cuts the lineage, survives lost executors and gives the planner true sizes.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def into_cells(rows: DataFrame, bucket: list[str], key: str, limit: int) -> DataFrame:
    """Deal the rows of every bucket into cells of at most about twice ``limit`` rows.

    A bucket above the limit is split into blocks by key hash, with one cell for each pair
    of blocks, so every pair of rows of a bucket meets in exactly one cell. Adds ``block``
    (the row's own) and the cell's blocks ``first`` and ``second``; rows come sorted by cell.
    """
    large = rows.groupBy(*bucket).agg(F.count("*").alias("size")).where(F.col("size") > limit)
    dealt = rows.join(large, bucket, "left").withColumn(
        "blocks", F.coalesce(F.ceil(F.col("size") / limit), F.lit(1)).cast("int")
    )
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(key), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = dealt.withColumn("other", other)
    cell = [*bucket, "first", "second"]
    return (
        dealt.withColumn("first", F.least("block", "other"))
        .withColumn("second", F.greatest("block", "other"))
        .drop("size", "blocks", "other")
        .repartition(*cell)
        .sortWithinPartitions(*cell)
    )


def sorted_groups(
    batches: Iterator[pd.DataFrame], keys: list[str]
) -> Iterator[dict[str, np.ndarray]]:
    """Columns of each complete group of two or more rows, from batches sorted by integer keys."""
    held: dict[str, np.ndarray] | None = None
    for batch in batches:
        columns = {name: batch[name].to_numpy() for name in batch}
        if held is not None:
            columns = {name: np.concatenate([held[name], columns[name]]) for name in columns}
        changed = np.zeros(max(0, len(columns[keys[0]]) - 1), bool)
        for key in keys:
            changed |= columns[key][1:] != columns[key][:-1]
        cuts = [0, *(np.flatnonzero(changed) + 1).tolist()]
        for begin, end in zip(cuts, cuts[1:], strict=False):
            if end - begin > 1:
                yield {name: values[begin:end] for name, values in columns.items()}
        held = {name: values[cuts[-1] :] for name, values in columns.items()}
    if held is not None and len(held[keys[0]]) > 1:
        yield held


def unite(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair of positions; ``roots`` points to smaller members only."""
    while len(left):
        left, right = roots[left], roots[right]
        apart = left != right
        left, right = left[apart], right[apart]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a``, ``b``): its smallest reachable node.

    Alternates linking each node's larger and smaller neighbours to its smallest one until
    nothing changes; the number of steps grows with the logarithm of the longest chain. An
    empty table of links gives no rows.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = stored(edges.where("u != v").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = stored(large.where("u != v").distinct(), "links")
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stored(small.union(low).where("u != v").distinct(), "links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component"))
            return edges.toDF("node", "component").union(roots.distinct())
        before = state
