"""Boundary payloads: each changes one thing on a valid base event.

The route and every payload here are made up for the test: 25 stations on a
straight corridor (station s at microdegrees (4600000 + 3000 s, -74100000 + 2000 s),
ten approach points 100 microdegrees apart, limits 40/50/55/60 by s mod 4). The
base event approaches station 0 at its own position at 30 km/h.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fleetpulse.functions.json_fields import plain_fields, typed_payload
from fleetpulse.operators import classify, parsing, quality, route
from fleetpulse.session import keep_last_of_repeated_names

BASE = {
    "event_id": "e-base",
    "bus_id": 1,
    "driver_id": 2,
    "next_station": 0,
    "timestamp": "2026-03-02T06:00:00.123456+00:00",
    "lat": 4.6,
    "lon": -74.1,
    "speed_kmh": 30.0,
    "acceleration_ms2": 0.0,
    "ingestion_ts": "2026-03-02T06:00:00.124456+00:00",
}

MISSING = object()

# (change to the base event or raw text, live outcome, silver outcome)
CASES = [
    ({}, "NORMAL", True),
    ({"speed_kmh": 40}, "NORMAL", True),
    ({"speed_kmh": 40.01}, "OVERSPEED", True),
    ({"acceleration_ms2": -3}, "NORMAL", True),
    ({"acceleration_ms2": -3.01}, "HARSH_BRAKE", True),
    ({"speed_kmh": 70, "acceleration_ms2": -5}, "OVERSPEED", True),
    ({"speed_kmh": 70, "acceleration_ms2": -5, "lat": 4.65}, "OFF_ROUTE", True),
    ({"lat": 4.6000004}, "NORMAL", True),
    ({"lat": 4.600001}, "OFF_ROUTE", True),
    ({"lat": 4.603, "lon": -74.098}, "OFF_ROUTE", True),
    ({"lat": 4.59995, "lon": -74.09995}, "OFF_ROUTE", True),
    ({"lat": 4.599, "lon": -74.099}, "NORMAL", True),
    ({"next_station": 25}, "bad_station", True),
    ({"next_station": -1}, "bad_station", True),
    ({"speed_kmh": -1}, "NORMAL", False),
    ({"speed_kmh": MISSING}, "missing_field", False),
    ({"speed_kmh": "55.5"}, "OVERSPEED", False),
    ('"speed_kmh": NaN', "NORMAL", True),
    ({"lat": 90, "lon": -180}, "OFF_ROUTE", True),
    ({"lat": 90.000001}, "OFF_ROUTE", False),
    ('"lat": NaN', "OFF_ROUTE", False),
    ({"event_id": MISSING}, "NORMAL", False),
    ({"driver_id": MISSING}, "missing_field", True),
    ({"timestamp": "nope"}, "bad_timestamp", False),
    ({"timestamp": "2026-03-02T06:00:00.123Z"}, "NORMAL", True),
    ("{not json", "not_object", False),
    # Deliberately corrupted texts, made up for the test: a valid event and something more.
    ("+ xyz", "not_object", False),
    ("+}", "not_object", False),
    ("+]", "not_object", False),
    ("+\x00", "not_object", False),
    ("+{}", "not_object", False),
    ("+,{}", "not_object", False),
    ('+,{"event_id":"end"}],{}', "not_object", False),
    ("+ \n", "NORMAL", True),
    ("'", "not_object", False),
    # Numbers that JSON does not have; inside a text they are only text.
    ('"speed_kmh": +Infinity', "not_object", False),
    ('"speed_kmh": +30', "not_object", False),
    ('"speed_kmh":\n -INF', "not_object", False),
    ({"event_id": 'made up \\" : +1, +Infinity'}, "NORMAL", True),
    # Present but no id.
    ('"bus_id": {"a": 1, "a": 2}', "bad_id", False),
    ('"driver_id": [1]', "bad_id", True),
    # A repeated name counts as its last value says, whatever its kind.
    ('"bus_id": 7, "bus_id": "x"', "bad_id", False),
    ('"speed_kmh": "x", "speed_kmh": 70.5', "OVERSPEED", True),
    ('"event_id": 12', "NORMAL", False),
    ('"event_id": -Infinity', "NORMAL", False),
    ('"event_id": [1]', "NORMAL", False),
    ('"timestamp": -INF', "not_object", False),
    ('"firmware":\n +5', "not_object", False),
    ({"firmware": "I+I+I+I+I+I+I"}, "NORMAL", True),
    ('"bus_id": 3000000000', "bad_id", False),
    ('"bus_id": 1.5', "NORMAL", False),
]


def _payload(change) -> str:
    if isinstance(change, str) and change.startswith("{"):
        return change
    event = dict(BASE)
    if isinstance(change, str) and change.startswith("+"):
        return json.dumps(event) + change[1:]
    if change == "'":
        return json.dumps(event).replace('"', "'")
    if isinstance(change, str):
        field, value = change.split(":", 1)
        event[field.strip('"')] = "__RAW__"
        return json.dumps(event).replace('"__RAW__"', value)
    for key, value in change.items():
        if value is MISSING:
            event.pop(key)
        else:
            event[key] = value
    return json.dumps(event)


def _route_body() -> str:
    stations = []
    for s in range(25):
        lat, lon = 4_600_000 + 3_000 * s, -74_100_000 + 2_000 * s
        stations.append(
            {
                "name": f"Estación {s}",
                "lat": lat / 1e6,
                "lon": lon / 1e6,
                "previous": [{"lat": (lat - 100 * p) / 1e6, "lon": (lon + 100 * p) / 1e6} for p in range(1, 11)],
                "max_speed": [40, 50, 55, 60][s % 4],
            }
        )
    return json.dumps(stations, indent=2)


@pytest.fixture(scope="module")
def outcomes(spark):
    keep_last_of_repeated_names(spark)
    docs = spark.createDataFrame(
        [("corridor", 1, dt.datetime(2026, 1, 1), _route_body())],
        "route_id string, version int, published_at timestamp, body string",
    )
    station_dim = route.station_dimension(route.load_route(docs))
    rows = [("t", 0, i, dt.datetime(2026, 3, 2, 6, 0, 1), _payload(change)) for i, (change, _, _) in enumerate(CASES)]
    bronze = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value string")
    live = classify.label_events(parsing.accepted(parsing.strict_outcomes(bronze, station_dim)))
    labels = {r["offset"]: r["event_type"] for r in live.collect()}
    rejects = {
        r["offset"]: r["reason"] for r in parsing.strict_outcomes(bronze, station_dim).where(F.col("reason").isNotNull()).collect()
    }
    kept = {r["offset"] for r in parsing.parse_lenient(bronze).where(quality.is_kept()).collect()}
    return labels, rejects, kept


def test_only_payloads_as_declared_are_plain(spark):
    changes = [{}, {"speed_kmh": 40}, {"event_id": "12"}, '"event_id": 12', '"bus_id": 7, "bus_id": "x"', "+{}", '"lat": NaN']
    rows = spark.createDataFrame([(i, _payload(change)) for i, change in enumerate(changes)], "i int, value string")
    typed = rows.select("i", "value", typed_payload(F.col("value")).alias("typed"))
    plain = typed.where(plain_fields(F.col("typed"), F.col("value")).isNotNull())
    assert {row["i"] for row in plain.collect()} == {0, 1}


@pytest.mark.parametrize("case", range(len(CASES)))
def test_boundary_row(outcomes, case):
    labels, rejects, kept = outcomes
    _, live, silver = CASES[case]
    assert labels.get(case, rejects.get(case)) == live
    assert (case in kept) == silver
