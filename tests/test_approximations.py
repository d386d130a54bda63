"""Approximate distinct counts and quantiles stay within their stated error of exact answers."""

from __future__ import annotations

import collections
import math

from pyspark.sql import functions as F

from conftest import data_dir
from fleetpulse.functions.timefmt import utc_floor
from fleetpulse.plans import reports
from fleetpulse.plans.feed import Feed

BASE = "sf0.01"


def test_active_buses_within_five_percent(spark):
    base = data_dir(BASE)
    feed = Feed(spark, base)
    hour = utc_floor(F.col("event_ts"), 3600)
    exact = {r[0]: r[1] for r in feed.accepted.groupBy(hour).agg(F.count_distinct("bus_id")).collect()}
    got = reports.approx_active_buses_by_hour(spark, base).collect()
    assert {r["hour_start"] for r in got} == set(exact)
    for r in got:
        assert abs(r["approx_buses"] - exact[r["hour_start"]]) <= 0.05 * exact[r["hour_start"]]


def _rank_ok(values, answer, q):
    n = len(values)
    k = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == answer]
    return bool(ranks) and min(abs(r - k) for r in ranks) <= 0.01 * n


def test_speed_quantiles_within_one_percent_of_rank(spark):
    base = data_dir(BASE)
    feed = Feed(spark, base)
    rows = feed.labelled.where((F.col("event_type") != "OFF_ROUTE") & ~F.isnan("speed_kmh"))
    speeds = collections.defaultdict(list)
    for r in rows.select("next_station", "speed_kmh").collect():
        speeds[r[0]].append(r[1])
    for r in reports.approx_speed_quantiles_by_station(spark, base).collect():
        values = sorted(speeds[r["station_id"]])
        assert r["events"] == len(values)
        for q, col in ((0.5, "p50"), (0.85, "p85"), (0.95, "p95")):
            assert _rank_ok(values, r[col], q), (r["station_id"], col)


def test_latency_quantiles_within_one_percent_of_rank(spark):
    base = data_dir(BASE)
    lenient = Feed(spark, base).lenient.where(F.col("event_ts").isNotNull() & F.col("ingestion_ts").isNotNull())
    latency = (F.unix_micros("ingestion_ts") - F.unix_micros("event_ts")) / 1_000_000.0
    per_hour = collections.defaultdict(list)
    for r in lenient.select(utc_floor(F.col("event_ts"), 3600).alias("h"), latency.alias("l")).collect():
        per_hour[r["h"]].append(r["l"])
    for r in reports.ingestion_latency_quantiles(spark, base).collect():
        values = sorted(per_hour[r["hour_start"]])
        assert r["messages"] == len(values) and r["max_latency"] == values[-1]
        assert _rank_ok(values, r["p50_latency"], 0.5) and _rank_ok(values, r["p95_latency"], 0.95)
