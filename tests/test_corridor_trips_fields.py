"""Distances from the corridor, trips, braking in m/s² and payload fields against plain Python."""

from __future__ import annotations

import collections
import json
import math

import pytest
from pyspark.sql import functions as F

import model
from conftest import data_dir
from fleetpulse.operators import audits, corridor, journeys
from fleetpulse.plans import reports
from fleetpulse.session import keep_last_of_repeated_names

SCALES = ["sf0.01", "odd"]


def micros(t):
    return int(t.timestamp() * 1_000_000)


def metres(a, b):
    """Haversine distance of two (lat, lon) on a sphere of radius 6,371,000 m."""
    (lat1, lon1), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def nearest(stations, lat, lon):
    """Nearest of all valid points, the lowest station first."""
    if not (-90 <= lat <= 90 and -180 <= lon <= 180):
        return None, None
    points = [
        (p["lat"], p["lon"], i) for i, s in enumerate(stations) for p in [s, *(s.get("previous") or [])]
    ]
    distances = [(metres((lat, lon), (a, b)), i) for a, b, i in points]
    least = min(distances)[0]
    return min(i for d, i in distances if d <= least + 1e-7), least


@pytest.mark.parametrize("scale", SCALES)
def test_off_route_distance(spark, scale):
    base = data_dir(scale)
    stations = model.stations(base)
    want = {
        key: nearest(stations, ev["lat"], ev["lon"])
        for key, ev in model.classified(base).items()
        if ev["event_type"] == "OFF_ROUTE"
    }
    rows = reports.off_route_distance(spark, base).collect()
    assert len(rows) == len(want) > 10
    for r in rows:
        station, distance = want[r["topic"], r["partition"], r["offset"]]
        assert r["nearest_station_id"] == station
        assert (r["distance_m"] is None) == (distance is None)
        assert distance is None or abs(r["distance_m"] - distance) < 1e-3


def test_distance_of_made_up_positions(spark):
    stations = [
        {"lat": 10.0, "lon": 20.0, "previous": [{"lat": 10.0, "lon": 19.9}]},
        {"lat": 10.1, "lon": 20.0, "previous": [{"lat": 10.0, "lon": 20.0}]},
        {"lat": 10.0, "lon": 179.999, "previous": None},
    ]
    places = [(10.0, 20.0), (10.04, 20.0), (10.0, -179.999), (-90.0, 5.0), (float("nan"), 1.0), (91.0, 0.0), (1.0, 181.0)]
    points = "array<struct<lat:double,lon:double>>"
    route = spark.createDataFrame(
        [(i, s["lat"], s["lon"], s["previous"]) for i, s in enumerate(stations)], f"station_id int, lat double, lon double, previous {points}"
    )
    events = spark.createDataFrame(
        [("t", 0, i, 1, i % 3, lat, lon, False) for i, (lat, lon) in enumerate(places)],
        "topic string, partition int, offset long, bus_id int, next_station int, lat double, lon double, on_route boolean",
    )
    found = {r["offset"]: r for r in corridor.off_route_distance(events, route).collect()}
    for i, place in enumerate(places):
        station, distance = nearest(stations, *place) if place[0] == place[0] else (None, None)
        assert found[i]["nearest_station_id"] == station
        assert found[i]["distance_m"] == pytest.approx(distance, abs=1e-3)
    assert found[0]["distance_m"] == 0.0


def plain_trips(visits, events, last_station):
    """Sorted scan over each bus's visits; then every event looked up in its bus's trips."""
    per_bus = collections.defaultdict(list)
    for v in visits:
        per_bus[v["bus_id"]].append((micros(v["arrived_at"]), v["station_id"]))
    trips = []
    for bus, stops in per_bus.items():
        before = None
        for at, station in sorted(stops):
            if before is None or station < before:
                trips.append([bus, []])
            trips[-1][1].append((at, station))
            before = station
    incidents = collections.defaultdict(list)
    for e in events:
        incidents[e["bus_id"]].append((micros(e["event_ts"]), e["event_type"]))
    out = set()
    for bus, stops in trips:
        begin, end = stops[0], stops[-1]
        labels = collections.Counter(label for at, label in incidents[bus] if begin[0] <= at <= end[0])
        counts = tuple(labels[name] for name in ("OVERSPEED", "HARSH_BRAKE", "OFF_ROUTE"))
        complete = begin[1] == 0 and end[1] == last_station
        out.add((bus, begin[0], end[0], begin[1], end[1], len({s for _, s in stops}), complete, *counts))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_bus_trips(spark, scale):
    base = data_dir(scale)
    visits = reports.station_arrivals(spark, base).collect()
    want = plain_trips(visits, model.classified(base).values(), len(model.stations(base)) - 1)
    trips = reports.bus_trips(spark, base)
    for name in ("started_at", "ended_at"):
        trips = trips.withColumn(name, F.unix_micros(name))
    got = [tuple(r) for r in trips.collect()]
    assert len(got) == len(want) > 1 and set(got) == want


def test_braking_in_si_units(spark):
    rows = [  # A made-up bus: id, second, speed, reported change.
        ("a", 0, 50.0, -9.0),
        ("b", 1, 39.0, -11.0),
        ("c", 2, 30.0, -9.0),
        ("d", 4, 8.0, -11.0),
        ("e", 5, 7.0, -3.0),
        ("f", 6, float("nan"), -4.0),
        ("g", 7, 1.0, float("nan")),
        ("h", 7, 1.0, -5.0),
        ("i", 8, 0.0, None),
    ]
    kept = spark.createDataFrame(
        [(e, 1, t, v, a, t, 0, i) for i, (e, t, v, a) in enumerate(rows)],
        "event_id string, bus_id int, at int, speed_kmh double, acceleration_ms2 double, b int, partition int, offset long",
    )
    kept = kept.withColumn("event_ts", F.timestamp_seconds("at")).withColumn("broker_ts", F.timestamp_seconds("b"))
    found = {r["event_id"]: (r["accel_si"], r["confirmed"]) for r in journeys.harsh_brake_si_check(kept).collect()}
    assert found["a"] == (None, None) and found["h"] == (None, None)
    assert found["b"] == (pytest.approx(-11 / 3.6), True)
    assert found["c"] == (pytest.approx(-9 / 3.6), False)
    assert found["d"] == (pytest.approx(-11 / 3.6), True)
    assert math.isnan(found["f"][0]) and found["f"][1] is False
    assert sorted(found) == ["a", "b", "c", "d", "f", "h"]
    si = {r["event_id"]: r["derived_accel"] for r in journeys.derive_acceleration(kept, si_units=True).collect()}
    assert si["b"] == -3.06 and si["a"] is None


@pytest.mark.parametrize("scale", SCALES)
def test_harsh_brake_check_follows_derived_acceleration(spark, scale):
    base = data_dir(scale)
    derived = {r["event_id"]: r for r in reports.derive_acceleration(spark, base).collect()}
    rows = reports.harsh_brake_si_check(spark, base).collect()
    assert {r["event_id"] for r in rows} == {e for e, r in derived.items() if (r["reported_accel"] or 0) < -3}
    for r in rows:
        change = derived[r["event_id"]]["derived_accel"]
        assert (r["accel_si"] is None) == (change is None)
        if change is not None and not math.isnan(change):
            assert abs(r["accel_si"] * 3.6 - change) <= 0.00501
            assert r["confirmed"] == (r["accel_si"] < -3)


def json_kind(value):
    kinds = {str: "string", bool: "boolean", int: "integer", float: "decimal", dict: "object", list: "array"}
    return kinds.get(type(value), "null")


def plain_profile(payloads):
    """(field, kind) -> messages, first and last time, from payloads read one by one."""
    out = {}
    for value, at in payloads:
        for field, held in (model.load_obj(value) or {}).items():
            n, first, last = out.get((field, json_kind(held)), (0, at, at))
            out[field, json_kind(held)] = (n + 1, min(first, at), max(last, at))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_payload_field_profile(spark, scale):
    base = data_dir(scale)
    want = plain_profile((m["value"], micros(m["timestamp"])) for m in model.rows(base, "bus_messages"))
    rows = reports.payload_field_profile(spark, base)
    rows = rows.select("field", "kind", "messages", F.unix_micros("first_broker_ts"), F.unix_micros("last_broker_ts"), "expected")
    got = {tuple(r[:2]): tuple(r[2:5]) for r in rows.collect()}
    assert got == want
    usual = {tuple(r[:2]) for r in rows.collect() if r["expected"]}
    assert ("bus_id", "integer") in usual and ("lat", "decimal") in usual and ("bus_id", "string") not in usual


def test_profile_of_made_up_payloads(spark):
    payloads = [
        '{"a": 1, "a": "x", "A ": 2.0, "\\u0061b": true}',
        '{"a": 12345678901234567890123, "b": 12345678901234567890123.0, "c": NaN, "d": 1e3, "e": -0}',
        '{"o": {"x": 1, "x": 2}, "l": [1], "n": null, "": 0}',
        '{"a": ' + "9" * 60 + ', "long": "x: +3, [+1"}',
        '{"a": +1}',
        '{"a": +Infinity}',
        '[{"a": 1}]',
        '{"a": 1} x',
        "{}",
        None,
    ]
    keep_last_of_repeated_names(spark)
    rows = spark.createDataFrame([(p, i) for i, p in enumerate(payloads)], "value string, at int")
    found = audits.payload_field_profile(rows.select("value", F.timestamp_seconds("at").alias("timestamp"))).collect()
    want = plain_profile((p and p.encode(), 0) for p in payloads)
    assert {(r["field"], r["kind"]): r["messages"] for r in found} == {k: v[0] for k, v in want.items()}
    assert json.loads('{"a": 1, "a": 2}') == {"a": 2}
