"""Scalar functions on small made-up values, odd ones included."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from fleetpulse.functions.numbers import microdegrees, round_half_even_2
from fleetpulse.functions.timefmt import parse_iso_instant, utc_date, utc_floor, utf8_text

UTC = dt.timezone.utc


def _micros(t):
    return None if t is None else round(t.replace(tzinfo=UTC).timestamp() * 1_000_000)


def test_iso_instants(spark):
    cases = {
        "2026-03-02T05:05:42.581705+00:00": dt.datetime(2026, 3, 2, 5, 5, 42, 581705),
        "2026-03-02T00:38:15-05:00": dt.datetime(2026, 3, 2, 5, 38, 15),
        "2026-03-02T08:03:04.079Z": dt.datetime(2026, 3, 2, 8, 3, 4, 79000),
        "2026-03-02 05:00:00": dt.datetime(2026, 3, 2, 5, 0, 0),
        "2026-03-02T05:00:00": dt.datetime(2026, 3, 2, 5, 0, 0),
        "2026-03-02T05:00:00+05:30": dt.datetime(2026, 3, 1, 23, 30, 0),
        "2026-03-02T29:00:00Z": None,
        "2026-02-30T01:00:00Z": None,
        "02/03/2026 05:10:00": None,
        "2026-03-02T05:00:00.1234567Z": None,
        "2026-03-02T05:00Z": None,
        "nope": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["u"] for r in df.select("t", F.unix_micros(parse_iso_instant(F.col("t"))).alias("u")).collect()}
    for text, want in cases.items():
        assert got[text] == _micros(want), text


def test_round_half_even_on_exact_binary(spark):
    values = [0.125, 2.675, 1.005, -0.125, 12345.675, 0.0, float("nan"), float("inf"), 55.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even_2(F.col("x"))).collect()]
    for v, g in zip(values, got):
        want = v if not math.isfinite(v) else round(v, 2)
        assert (math.isnan(g) and math.isnan(want)) or g == want, (v, g)


def test_microdegrees_and_buckets(spark):
    df = spark.createDataFrame(
        [(4.6000004, dt.datetime(2026, 3, 2, 23, 59, 59, 999999)), (float("nan"), dt.datetime(2026, 3, 3, 0, 0))],
        "x double, t timestamp",
    )
    rows = df.select(
        microdegrees(F.col("x")).alias("e6"),
        F.unix_micros(utc_floor(F.col("t"), 3600)).alias("h"),
        utc_date(F.col("t")).alias("d"),
    ).collect()
    assert rows[0]["e6"] == 4600000 and rows[1]["e6"] is None
    assert rows[0]["h"] == _micros(dt.datetime(2026, 3, 2, 23, 0))
    assert rows[0]["d"] == dt.date(2026, 3, 2) and rows[1]["d"] == dt.date(2026, 3, 3)


def test_utf8_text_replaces_invalid_bytes(spark):
    # Made-up byte strings: a truncated sequence, empty bytes and null.
    df = spark.createDataFrame([(bytearray(b"ok\xff\xfe x"),), (bytearray(b""),), (None,)], "b binary")
    got = [r[0] for r in df.select(utf8_text(F.col("b"))).collect()]
    assert got == [b"ok\xff\xfe x".decode("utf-8", "replace"), "", None]
