"""Reports, summaries and lake jobs against plain-Python versions, on regular and odd tables."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

import model
from conftest import data_dir
from fleetpulse.operators import repair
from fleetpulse.plans import reports
from fleetpulse.plans.feed import Feed
from fleetpulse.streaming import jobs

HOUR = 3_600_000_000


def micros(t):
    return int(t.timestamp() * 1_000_000)


def plain(df):
    """Rows as tuples, instants in microseconds."""
    columns = [F.unix_micros(n).alias(n) if t == "timestamp" else F.col(n) for n, t in df.dtypes]
    return [tuple(r) for r in df.select(*columns).collect()]


def same(got, want):
    """Equal tables, whatever the order; numbers may differ in their last bits."""

    def key(row):
        return repr([round(v, 5) if isinstance(v, float) else v for v in row])

    got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want) > 0
    for a, b in zip(got, want, strict=True):
        for x, y in zip(a, b, strict=True):
            if isinstance(y, float):
                assert x == pytest.approx(y, rel=1e-9, nan_ok=True), (a, b)
            else:
                assert x == y, (a, b)


class Tables:
    """The plain view of one folder of tables."""

    def __init__(self, spark, scale):
        self.spark, self.base = spark, data_dir(scale)
        self.stations = model.stations(self.base)
        self.messages = model.rows(self.base, "bus_messages")
        self.events = model.classified(self.base)
        self.roster = {r["bus_id"]: r for r in model.rows(self.base, "fleet_roster")}
        self.silver = [(m, ev) for m in self.messages if model.silver_kept(ev := model.lenient(m["value"]))]
        self.visits = [r.asDict() for r in reports.station_arrivals(spark, self.base).collect()]
        for v in self.visits:
            v["at"], v["left"] = micros(v["arrived_at"]), micros(v["departed_at"])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    return Tables(spark, request.param)


def test_attached_stations(tables):
    rows = reports.attach_station(tables.spark, tables.base).collect()
    assert len(rows) == len(tables.events)
    for r in rows:
        station = tables.stations[tables.events[r["topic"], r["partition"], r["offset"]]["next_station"]]
        points = [(station["lat"], station["lon"]), *((p["lat"], p["lon"]) for p in station.get("previous") or [])]
        assert (r["station_name"], r["max_speed"]) == (station["name"], station["max_speed"])
        assert [tuple(p) for p in r["points"]] == points


def test_bronze_silver_reconciliation(tables):
    hours = collections.defaultdict(lambda: [0, 0, 0])
    for m in tables.messages:
        counts = hours[micros(m["timestamp"]) // HOUR * HOUR]
        counts[0] += 1
        counts[1] += model.silver_kept(model.lenient(m["value"]))
        counts[2] += (m["topic"], m["partition"], m["offset"]) in tables.events
    want = [(hour, all_, kept, live, all_ - live, all_ - kept) for hour, (all_, kept, live) in hours.items()]
    same(plain(reports.bronze_silver_reconciliation(tables.spark, tables.base)), want)


def test_bus_daily_summary(tables):
    days = collections.defaultdict(list)
    for ev in tables.events.values():
        days[ev["bus_id"], ev["event_ts"].date()].append(ev)
    want = []
    for (bus, day), events in days.items():
        speeds = [e["speed_kmh"] for e in events if not math.isnan(e["speed_kmh"])]
        labels = collections.Counter(e["event_type"] for e in events)
        times = [micros(e["event_ts"]) for e in events]
        mean, top = (math.fsum(speeds) / len(speeds), max(speeds)) if speeds else (None, None)
        counts = [labels[name] for name in ("OVERSPEED", "HARSH_BRAKE", "OFF_ROUTE")]
        want.append((bus, day, len(events), min(times), max(times), mean, top, *counts))
    same(plain(reports.bus_daily_summary(tables.spark, tables.base)), want)


def test_driver_mismatch_audit(tables):
    others = collections.defaultdict(list)
    for _, ev in tables.silver:
        listed = tables.roster.get(ev["bus_id"], {}).get("driver_id")
        if None not in (listed, ev["driver_id"]) and ev["driver_id"] != listed:
            others[ev["bus_id"], listed].append(ev["driver_id"])
    want = [(bus, listed, sorted(set(ids)), len(ids)) for (bus, listed), ids in others.items()]
    same(plain(reports.driver_mismatch_audit(tables.spark, tables.base)), want)


def test_headway_and_travel_times(tables):
    at_station, of_bus = collections.defaultdict(list), collections.defaultdict(list)
    for v in tables.visits:
        at_station[v["station_id"]].append(v["at"])
        of_bus[v["bus_id"]].append((v["at"], v["station_id"], v["left"]))
    want = []
    for station, times in at_station.items():
        gaps = [(b - a) / 1e6 for a, b in zip(sorted(times), sorted(times)[1:])]
        if gaps:
            want.append((station, len(times), math.fsum(gaps) / len(gaps), max(gaps)))
    same(plain(reports.headway_by_station(tables.spark, tables.base)), want)
    legs = collections.defaultdict(list)
    for stops in of_bus.values():
        for (_, a, left), (at, b, _) in zip(sorted(stops), sorted(stops)[1:]):
            if b == a + 1:
                legs[a, b].append((at - left) / 1e6)
    want = [(*leg, len(t), math.fsum(t) / len(t), min(t), max(t)) for leg, t in legs.items()]
    same(plain(reports.segment_travel_times(tables.spark, tables.base)), want)


def test_window_metrics_by_line(tables):
    windows = collections.defaultdict(list)
    for ev in tables.events.values():
        end = micros(ev["event_ts"]) // 30_000_000 * 30_000_000 + 30_000_000
        windows[tables.roster.get(ev["bus_id"], {}).get("route_id"), end].append(ev)
    want = []
    for (line, end), events in windows.items():
        labels = collections.Counter(e["event_type"] for e in events)
        counts = [labels[name] for name in ("OVERSPEED", "HARSH_BRAKE", "OFF_ROUTE")]
        speeds = [e["speed_kmh"] for e in events]
        want.append((line, end, len({e["bus_id"] for e in events}), len(events), *counts, sum(speeds) / len(speeds)))
    same(plain(reports.window_metrics_by_line(tables.spark, tables.base)), want)


def plain_bunching(visits, gap=120_000_000, least=3):
    at_station, of_bus = collections.defaultdict(list), collections.defaultdict(list)
    for v in visits:
        at_station[v["station_id"]].append((v["at"], v["bus_id"]))
    for station, stops in at_station.items():
        stops.sort()
        for before, (at, bus) in zip([None, *stops], stops):
            close = before is not None and before[1] != bus and at - before[0] <= gap
            of_bus[bus].append((at, station, before[1] if close else None, at - before[0] if close else None))
    out = []
    for bus, stops in of_bus.items():
        runs = [[]]
        for stop in sorted(stops, key=lambda s: s[:2]):
            if stop[2] is None or runs[-1] and runs[-1][-1][2] != stop[2]:
                runs.append([])
            if stop[2] is not None:
                runs[-1].append(stop)
        for run in runs:
            if len(run) >= least:
                closest = min(s[3] for s in run) / 1e6
                out.append((bus, run[0][0], run[0][1], run[0][2], run[-1][0], run[-1][1], len(run), closest))
    return out


def test_bus_bunching(tables):
    got, want = plain(reports.bus_bunching(tables.spark, tables.base)), plain_bunching(tables.visits)
    assert sorted(got) == sorted(want)


def test_bunching_of_made_up_visits(spark):
    from fleetpulse.operators.journeys import bus_bunching

    start = 1_772_440_000
    visits = [(1, s, start + 300 * s) for s in range(8)] + [(2, s, start + 300 * s + 60 + s) for s in range(8) if s != 4]
    visits += [(2, 4, start + 1200 + 500), (3, 5, start + 1500 + 30), (3, 6, start + 1800 + 1000)]
    rows = [{"bus_id": b, "station_id": s, "at": t * 10**6} for b, s, t in visits]
    table = spark.createDataFrame(visits, "bus_id int, station_id int, t long").select(
        "bus_id", "station_id", F.timestamp_seconds("t").alias("arrived_at")
    )
    want = plain_bunching(rows)
    assert plain(bus_bunching(table)) == want and [(w[0], w[3], w[6]) for w in want] == [(2, 1, 4)]


def test_hourly_restatements(tables):
    hours = collections.defaultdict(list)
    for ev in tables.events.values():
        hours[micros(ev["event_ts"]) // HOUR * HOUR].append(ev)
    want = []
    for hour, events in hours.items():
        first = [e for e in events if micros(e["broker_ts"]) < hour + HOUR]
        if len(first) == len(events):
            continue
        counts = []
        for measure in (
            len,
            lambda rows: sum(e["event_type"] != "NORMAL" for e in rows),
            lambda rows: len({e["bus_id"] for e in rows}),
        ):
            counts += [measure(first), measure(events)]
        want.append((hour, *counts, max(micros(e["broker_ts"]) for e in events)))
    same(plain(reports.hourly_restatements(tables.spark, tables.base)), want)


def plain_repairs(messages, stations, roster):
    """Each rejected message tried with the listed driver and the station at its position."""
    places = collections.defaultdict(set)
    for i, s in enumerate(stations):
        for p in [s, *(s.get("previous") or [])]:
            places[model.e6(p["lat"]), model.e6(p["lon"])].add(i)
    out = {}
    for m in messages:
        if model.strict(m["value"], len(stations))[0] is None:
            continue
        obj = model.load_obj(m["value"])
        if obj is None:
            continue
        bad_driver = model.coerce_id(obj.get("driver_id")) is None
        there = obj.get("next_station")
        bad_station = not (isinstance(there, int) and not isinstance(there, bool) and 0 <= there < len(stations))
        if bad_driver:
            obj["driver_id"] = roster.get(model.coerce_id(obj.get("bus_id")), {}).get("driver_id")
        if bad_station:
            lat, lon = (model.e6(v) if model.is_num(v) else None for v in (obj.get("lat"), obj.get("lon")))
            near = places.get((lat, lon), set())
            obj["next_station"] = min(near) if len(near) == 1 else None
        reason, ev = model.strict(model.json.dumps(obj).encode(), len(stations))
        if reason is None:
            label = model.label(ev, stations[ev["next_station"]])
            key = (m["topic"], m["partition"], m["offset"])
            out[key] = (ev["bus_id"], ev["driver_id"], ev["next_station"], micros(ev["event_ts"]), label, bad_driver, bad_station)
    return out


def test_repaired_rejects(tables):
    want = plain_repairs(tables.messages, tables.stations, tables.roster)
    got = {r[:3]: r[3:] for r in plain(reports.repair_rejects(tables.spark, tables.base))}
    assert got == want and want
    assert not any(r[-1] and r[4] == "OFF_ROUTE" for r in want.values())
    feed = Feed(tables.spark, tables.base)
    rest = repair.still_rejected(repair.repair_rejects(feed.outcomes, feed.stations, feed.roster)).collect()
    rejected = {tuple(r[:3]): r["reason"] for r in reports.event_rejects(tables.spark, tables.base).collect()}
    assert {tuple(r[:3]): r["reason"] for r in rest} == {k: v for k, v in rejected.items() if k not in want}


def test_dates_are_utc(tables):
    days = {r["day"] for r in reports.bus_daily_summary(tables.spark, tables.base).select("day").distinct().collect()}
    assert days <= {dt.date(2026, 3, 2), dt.date(2026, 3, 3), dt.date(2026, 3, 4)}
