"""Visits, silence gaps, incident runs and derived acceleration against plain-Python scans."""

from __future__ import annotations

import collections
import math

import pytest
from pyspark.sql import functions as F

import model
from conftest import data_dir
from fleetpulse.plans import reports

SCALES = ["sf0.01", "odd"]


def micros(t):
    return int(t.timestamp() * 1_000_000)


def resolved_status(base):
    """Last write per (bus, millisecond) by broker time, partition, offset."""
    best = {}
    for (topic, part, off), ev in model.classified(base).items():
        ms = micros(ev["event_ts"]) // 1000 * 1000
        key = (ev["bus_id"], ms)
        version = (micros(ev["broker_ts"]), part, off)
        if key not in best or version > best[key][0]:
            best[key] = (version, ev)
    return {k: v[1] for k, v in best.items()}


def runs(status, label):
    per_bus = collections.defaultdict(list)
    for (bus, ms), ev in status.items():
        per_bus[bus].append((ms, ev))
    out = set()
    for bus, rows in per_bus.items():
        rows.sort(key=lambda r: r[0])
        run = []
        for ms, ev in rows + [(None, None)]:
            if ev is not None and ev["event_type"] == label:
                run.append(ms)
                continue
            if len(run) >= 3:
                out.add((bus, run[0], run[-1], len(run)))
            run = []
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_overspeed_episodes_and_off_route_streaks(spark, scale):
    base = data_dir(scale)
    status = resolved_status(base)
    got = {
        (r["bus_id"], r["s"], r["e"], r["events"])
        for r in reports.overspeed_episodes(spark, base)
        .select("bus_id", F.unix_micros("start_ts").alias("s"), F.unix_micros("end_ts").alias("e"), "events")
        .collect()
    }
    assert got == runs(status, "OVERSPEED")
    got = {
        (r["bus_id"], r["s"], r["e"], r["events"])
        for r in reports.off_route_streaks(spark, base)
        .select("bus_id", F.unix_micros("start_ts").alias("s"), F.unix_micros("end_ts").alias("e"), "events")
        .collect()
    }
    assert got == runs(status, "OFF_ROUTE")


@pytest.mark.parametrize("scale", SCALES)
def test_station_arrivals(spark, scale):
    base = data_dir(scale)
    route = model.stations(base)
    at = collections.defaultdict(list)
    for (topic, part, off), ev in model.classified(base).items():
        st = route[ev["next_station"]]
        if (model.e6(ev["lat"]), model.e6(ev["lon"])) == (model.e6(st["lat"]), model.e6(st["lon"])):
            at[(ev["bus_id"], ev["next_station"])].append(micros(ev["event_ts"]))
    want = set()
    for (bus, station), times in at.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > 120_000_000:
                want.add((bus, station, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        want.add((bus, station, start, prev, n))
    got = {
        (r["bus_id"], r["station_id"], r["a"], r["d"], r["reports"])
        for r in reports.station_arrivals(spark, base)
        .select("bus_id", "station_id", F.unix_micros("arrived_at").alias("a"), F.unix_micros("departed_at").alias("d"), "reports")
        .collect()
    }
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_bus_silence_gaps_and_derived_acceleration(spark, scale):
    base = data_dir(scale)
    kept = []
    for m in model.rows(base, "bus_messages"):
        ev = model.lenient(m["value"])
        if model.silver_kept(ev):
            ev["broker"] = (micros(m["timestamp"]), m["partition"], m["offset"])
            kept.append(ev)
    per_bus = collections.defaultdict(set)
    for ev in kept:
        per_bus[ev["bus_id"]].add(micros(ev["event_ts"]))
    want = set()
    for bus, ts in per_bus.items():
        ts = sorted(ts)
        for a, b in zip(ts, ts[1:]):
            if b - a > 120_000_000:
                want.add((bus, a, b))
    got = {
        (r["bus_id"], r["a"], r["b"])
        for r in reports.bus_silence_gaps(spark, base)
        .select("bus_id", F.unix_micros("gap_start").alias("a"), F.unix_micros("gap_end").alias("b"))
        .collect()
    }
    assert got == want

    first = {}
    for ev in kept:
        if ev["event_id"] not in first or ev["broker"] < first[ev["event_id"]]["broker"]:
            first[ev["event_id"]] = ev
    by_bus = collections.defaultdict(list)
    for ev in first.values():
        by_bus[ev["bus_id"]].append(ev)
    want_accel = {}
    for bus, evs in by_bus.items():
        evs.sort(key=lambda e: (micros(e["event_ts"]), e["event_id"]))
        prev = None
        for ev in evs:
            value = None
            if prev is not None:
                gap = (micros(ev["event_ts"]) - micros(prev["event_ts"])) / 1e6
                if gap > 0 and ev["speed_kmh"] is not None and prev["speed_kmh"] is not None:
                    value = model.py_round2((ev["speed_kmh"] - prev["speed_kmh"]) / gap)
            want_accel[ev["event_id"]] = value
            prev = ev
    got_accel = {r["event_id"]: r["derived_accel"] for r in reports.derive_acceleration(spark, base).collect()}
    assert set(got_accel) == set(want_accel)
    for k, v in want_accel.items():
        g = got_accel[k]
        assert (g is None and v is None) or (isinstance(g, float) and math.isnan(g) and math.isnan(v)) or g == v, (k, g, v)



@pytest.mark.parametrize("scale", SCALES)
def test_dwell_times_and_zone_rates(spark, scale):
    base = data_dir(scale)
    visits = reports.station_arrivals(spark, base).select(
        "station_id", F.unix_micros("arrived_at").alias("a"), F.unix_micros("departed_at").alias("d")
    ).collect()
    per_station = collections.defaultdict(list)
    for v in visits:
        per_station[v["station_id"]].append((v["d"] - v["a"]) / 1e6)
    got = {r["station_id"]: r for r in reports.station_dwell_times(spark, base).collect()}
    assert set(got) == set(per_station)
    for st, dwell in per_station.items():
        assert got[st]["visits"] == len(dwell)
        assert math.isclose(got[st]["mean_dwell_seconds"], sum(dwell) / len(dwell), rel_tol=1e-12, abs_tol=1e-9)
        assert got[st]["max_dwell_seconds"] == max(dwell)

    route = model.stations(base)
    zones = collections.defaultdict(lambda: collections.Counter())
    buses = collections.defaultdict(set)
    for ev in model.classified(base).values():
        zone = route[ev["next_station"]].get("zone")
        zones[zone][ev["event_type"]] += 1
        buses[zone].add(ev["bus_id"])
    got = {r["zone"]: r for r in reports.zone_incident_rates(spark, base).collect()}
    assert set(got) == set(zones)
    for zone, counts in zones.items():
        row = got[zone]
        assert row["events"] == sum(counts.values())
        assert row["buses"] == len(buses[zone])
        assert (row["normal"], row["overspeed"], row["harsh_brake"], row["off_route"]) == (
            counts["NORMAL"], counts["OVERSPEED"], counts["HARSH_BRAKE"], counts["OFF_ROUTE"]
        )
