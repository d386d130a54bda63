"""The Spark jobs against the plain-Python model of the rules, row by row.

Runs on the ``sf0.01`` tables and on ``odd``, a copy with null payloads, repeated
rows and repeated keys.
"""

from __future__ import annotations

import collections
import math

import pytest
from pyspark.sql import functions as F

import model
from conftest import data_dir
from fleetpulse.plans import reports

SCALES = ["sf0.01", "odd"]


def micros(ts):
    return None if ts is None else int(ts.timestamp() * 1_000_000)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def spark_rows(df, ts_cols=()):
    cols = [F.unix_micros(c).alias(c) if c in ts_cols else F.col(c) for c in df.columns]
    return [r.asDict() for r in df.select(*cols).collect()]


@pytest.mark.parametrize("scale", SCALES)
def test_lenient_parse_matches_model(spark, scale):
    base = data_dir(scale)
    got = {
        (r["topic"], r["partition"], r["offset"]): r
        for r in spark_rows(reports.parse_events_lenient(spark, base), ("event_ts", "ingestion_ts"))
    }
    raw = model.rows(base, "bus_messages")
    assert len(got) == len(raw)
    for m in raw:
        want = model.lenient(m["value"])
        row = got[(m["topic"], m["partition"], m["offset"])]
        for k, v in want.items():
            if k in ("event_ts", "ingestion_ts"):
                v = micros(v)
            assert same(row[k], v), (k, row[k], v, m["value"])


@pytest.mark.parametrize("scale", SCALES)
def test_strict_parse_and_rejects_partition_the_feed(spark, scale):
    base = data_dir(scale)
    n = len(model.stations(base))
    raw = model.rows(base, "bus_messages")
    want_reason = {(m["topic"], m["partition"], m["offset"]): model.strict(m["value"], n)[0] for m in raw}
    rejects = {
        (r["topic"], r["partition"], r["offset"]): r["reason"]
        for r in reports.event_rejects(spark, base).collect()
    }
    accepted = {(r["topic"], r["partition"], r["offset"]) for r in reports.parse_events_strict(spark, base).collect()}
    assert not (accepted & set(rejects))
    assert len(accepted) + len(rejects) == len(raw)
    for key, reason in want_reason.items():
        if reason is None:
            assert key in accepted, key
        else:
            assert rejects.get(key) == reason, (key, rejects.get(key), reason)


@pytest.mark.parametrize("scale", SCALES)
def test_classification_matches_model(spark, scale):
    base = data_dir(scale)
    want = model.classified(base)
    got = spark_rows(reports.classify_events(spark, base), ("event_ts",))
    assert len(got) == len(want)
    for row in got:
        ev = want[(row["topic"], row["partition"], row["offset"])]
        for k in ("bus_id", "driver_id", "next_station", "lat", "lon", "speed_kmh", "acceleration_ms2", "event_type"):
            assert same(row[k], ev[k]), (k, row[k], ev[k])
        assert row["event_ts"] == micros(ev["event_ts"])


@pytest.mark.parametrize("scale", SCALES)
def test_window_metrics_match_model(spark, scale):
    base = data_dir(scale)
    events = model.classified(base)
    groups = collections.defaultdict(list)
    for ev in events.values():
        start = micros(ev["event_ts"]) // 30_000_000 * 30_000_000
        groups[(ev["bus_id"], start + 30_000_000)].append(ev)
    got = {
        (r["bus_id"], r["window_ts"]): r
        for r in spark_rows(reports.bus_window_metrics(spark, base), ("window_ts",))
    }
    assert set(got) == set(groups)
    import numpy as np

    for key, evs in groups.items():
        row = got[key]
        speeds = [float(np.float32(e["speed_kmh"])) for e in evs]
        mean = sum(speeds) / len(speeds)
        assert same(row["avg_speed"], float(np.float32(model.py_round2(mean)))), (key, row["avg_speed"], mean)
        assert row["total_events"] == len(evs)
        assert row["overspeed_count"] == sum(e["event_type"] == "OVERSPEED" for e in evs)
        assert row["harsh_brake_count"] == sum(e["event_type"] == "HARSH_BRAKE" for e in evs)
        assert row["off_route_count"] == sum(e["event_type"] == "OFF_ROUTE" for e in evs)


@pytest.mark.parametrize("scale", SCALES)
def test_silver_drop_report_matches_model(spark, scale):
    base = data_dir(scale)
    kept = sum(model.silver_kept(model.lenient(m["value"])) for m in model.rows(base, "bus_messages"))
    report = {r["outcome"]: r["rows"] for r in reports.silver_drop_report(spark, base).collect()}
    assert report.get("kept", 0) == kept
    assert sum(report.values()) == len(model.rows(base, "bus_messages"))
