"""Ordered per-key scans that stay balanced when one key is huge.

Questions such as "time since this bus's previous report" or "runs of
consecutive speeding reports" need each key's rows in order. A plain
``Window.partitionBy(bus_id)`` sends every row of a bus to one task; when one
bus sends a third of the feed that task holds a third of the data.

These helpers cut each key's sequence into time slices (ten minutes by default,
``slice_seconds`` to change). Window functions run per (key, slice), so a hot bus
spreads over all its slices, and a slice holds at most what one tracker sends in
ten minutes, flood or not.
The only cross-slice information - the last row of the previous non-empty
slice, or the latest run start before a slice - comes from a per-(key, slice)
summary whose size depends on the time span, not on the data volume.

The rows are hash-partitioned once on (key, slice). The in-slice window and the
slice summary both read that one exchange: the summary keeps whole rows (every
column), so after column pruning both branches still ask for the same exchange
and Spark reuses it. The input is computed once; only the small summary is
shuffled again.
Helpers can hand the slice column on (``keep_slice=True``) so a following helper
reuses the same partitioning instead of shuffling the rows a second time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.timefmt import utc_floor

SLICE_SECONDS = 600
SLICE = "_slice"


def _order_cols(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def _join_on_slice(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join of rows to their slice summary, on the partitioning both already have.

    The keys hold no null (see ``sliced``), so plain equality serves; null-safe equality
    would rewrite the keys and shuffle every row again.
    """
    return rows.join(summary, [*keys, SLICE], "left")


def sliced(df: DataFrame, keys: Sequence[str], slice_by: str, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Rows with their time slice, hash-partitioned on (keys, slice); a no-op if already sliced.

    Rows without a key or an instant belong to no sequence and are left out.
    """
    if SLICE in df.columns:
        return df
    with_slice = df.withColumn(SLICE, utc_floor(F.col(slice_by), slice_seconds))
    for key in [*keys, SLICE]:
        with_slice = with_slice.where(F.col(key).isNotNull())
    return with_slice.repartition(*keys, SLICE)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    slice_by: str | None = None,
    slice_seconds: int = SLICE_SECONDS,
    keep_slice: bool = False,
) -> DataFrame:
    """Adds ``prev_<c>`` for each ``c`` in ``carry``: the value on the previous row of the same key.

    ``order`` must be a total order within a key; ``slice_by`` (default the first
    ``order`` column, a timestamp) defines the time slices and must be
    non-decreasing along ``order``.
    """
    keys = list(keys)
    rows = sliced(df, keys, slice_by or order[0], slice_seconds)
    in_slice = Window.partitionBy(*keys, SLICE).orderBy(*_order_cols(order))
    rows = rows.withColumn("_rn", F.row_number().over(in_slice))
    for c in carry:
        rows = rows.withColumn(f"_in_prev_{c}", F.lag(c).over(in_slice))

    whole_row = F.struct(*[F.col(c) for c in rows.columns if c != "_rn" and not c.startswith("_in_prev_")])
    last = rows.groupBy(*keys, SLICE).agg(F.max_by(whole_row, F.struct(*[F.col(c) for c in order])).alias("_last"))
    tails = last.select(*keys, SLICE, *[F.col(f"_last.{c}").alias(f"_tail_{c}") for c in carry])
    across = Window.partitionBy(*keys).orderBy(SLICE)
    edges = tails.select(*keys, SLICE, *[F.lag(f"_tail_{c}").over(across).alias(f"_edge_{c}") for c in carry])

    joined = _join_on_slice(rows, edges, keys)
    first = F.col("_rn") == 1
    for c in carry:
        joined = joined.withColumn(f"prev_{c}", F.when(first, F.col(f"_edge_{c}")).otherwise(F.col(f"_in_prev_{c}")))
    drop = ["_rn"] + [f"_in_prev_{c}" for c in carry] + [f"_edge_{c}" for c in carry]
    if not keep_slice:
        drop.append(SLICE)
    return joined.drop(*drop)


def with_run_start(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    is_start: Column,
    slice_by: str | None = None,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Adds ``run_start``: the ``order[0]`` value of the latest row at or before this one
    (same key) where ``is_start`` holds; null before the key's first start.
    """
    keys = list(keys)
    ts = order[0]
    rows = sliced(df, keys, slice_by or ts, slice_seconds).withColumn("_start_at", F.when(is_start, F.col(ts)))
    upto_here = (
        Window.partitionBy(*keys, SLICE)
        .orderBy(*_order_cols(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    whole_row = F.struct(*[F.col(c) for c in rows.columns])
    per_slice = rows.groupBy(*keys, SLICE).agg(F.max_by(whole_row, F.col("_start_at")).alias("_last"))
    per_slice = per_slice.select(*keys, SLICE, F.col("_last._start_at").alias("_slice_start"))
    rows = rows.withColumn("_start_in", F.max("_start_at").over(upto_here))
    before = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_slice.select(*keys, SLICE, F.max("_slice_start").over(before).alias("_carried_start"))
    joined = _join_on_slice(rows, carried, keys)
    return joined.withColumn("run_start", F.coalesce("_start_in", "_carried_start")).drop(
        SLICE, "_start_at", "_start_in", "_carried_start"
    )


def with_running_count(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], counted: Column, into: str = "running_count"
) -> DataFrame:
    """Adds ``into``: how many rows of the same key, up to and with this one, are ``counted``."""
    keys = list(keys)
    rows = sliced(df, keys, order[0]).withColumn("_one", counted.cast("long"))
    per_slice = rows.groupBy(*keys, SLICE).agg(F.sum("_one").alias("_ones"))
    before = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_slice.select(*keys, SLICE, F.coalesce(F.sum("_ones").over(before), F.lit(0)).alias("_before"))
    in_slice = Window.partitionBy(*keys, SLICE).orderBy(*_order_cols(order))
    upto_here = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = _join_on_slice(rows.withColumn("_within", F.sum("_one").over(upto_here)), carried, keys)
    return rows.withColumn(into, F.col("_before") + F.col("_within")).drop(SLICE, "_one", "_before", "_within")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two instants in seconds, fractions kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
