"""Sliced ordered scans against a plain sort, on small rows built here.

The rows straddle slice boundaries, leave whole slices empty (gaps of hours),
repeat instants and include a key with a single row.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from fleetpulse.operators.sequences import with_previous, with_run_start

T0 = dt.datetime(2026, 3, 2, 5, 0, 0, tzinfo=dt.timezone.utc)


def _rows(seed: int = 7):
    rng = random.Random(seed)
    rows = []
    for key in range(4):
        t = T0 + dt.timedelta(seconds=rng.randint(0, 3000))
        for i in range(rng.randint(1, 60) if key else 1):
            step = rng.choice([0, 1, 30, 59, 61, 600, 3599, 3600, 3601, 9000, 20000])
            t = t + dt.timedelta(seconds=step, microseconds=rng.randint(0, 999))
            rows.append((key, t, i, rng.random() < 0.5))
    return rows


def _micros(t: dt.datetime) -> int:
    return (t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def _frame(spark, rows):
    return spark.createDataFrame(rows, "k int, ts timestamp, seq int, flag boolean")


def test_previous_row_matches_sorted_scan(spark):
    rows = _rows()
    got = {
        (r["k"], r["seq"]): r["prev_seq"]
        for r in with_previous(_frame(spark, rows), ["k"], ["ts", "seq"], ["seq"], slice_seconds=3600).collect()
    }
    by_key = {}
    for k, t, i, _ in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(k, []).append(i)
    for k, seqs in by_key.items():
        for pos, i in enumerate(seqs):
            assert got[(k, i)] == (seqs[pos - 1] if pos else None), (k, i)


def test_run_starts_match_sorted_scan(spark):
    rows = _rows(11)
    df = with_previous(_frame(spark, rows), ["k"], ["ts", "seq"], ["flag"], keep_slice=True)
    starts = F.col("flag") & ~F.coalesce(F.col("prev_flag"), F.lit(False))
    out = with_run_start(df, ["k"], ["ts", "seq"], starts).select("k", "seq", F.unix_micros("run_start").alias("start"))
    got = {(r["k"], r["seq"]): r["start"] for r in out.collect()}
    last_start = {}
    prev_flag = {}
    for k, t, i, flag in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        if flag and not prev_flag.get(k, False):
            last_start[k] = t
        prev_flag[k] = flag
        want = last_start.get(k)
        assert got[(k, i)] == (None if want is None else _micros(want)), (k, i)
