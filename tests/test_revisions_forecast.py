"""Route revisions taken up by a running stream, and arrival forecasts, against plain Python."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import model
from conftest import data_dir
from fleetpulse.operators import journeys
from fleetpulse.plans import reports
from fleetpulse.plans.feed import Feed
from fleetpulse.sources.streams import read_envelope_stream
from fleetpulse.streaming.revisions import label_by_revision, publish_revision
from fleetpulse.streaming.sinks import BatchLog, run_to_end

DAY = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)
SLOW_FROM, SLOW_KNOWN = DAY.replace(hour=5), DAY.replace(hour=4)


def plain_labels(base):
    """Each accepted event under the limits in force for it."""
    route = model.stations(base)
    slow = [{**s, "max_speed": s["max_speed"] - 10} for s in route]
    old = max(r["version"] for r in model.rows(base, "route_docs"))
    want = []
    for r in model.rows(base, "bus_messages"):
        reason, ev = model.strict(r["value"], len(route))
        if reason is None:
            new = ev["event_ts"] >= SLOW_FROM and r["timestamp"] >= SLOW_KNOWN
            label = model.label(ev, (slow if new else route)[ev["next_station"]])
            want.append((r["topic"], r["partition"], r["offset"], ev["bus_id"], old + new, label))
    return sorted(want)


def labels(table):
    return sorted(map(tuple, table.drop("event_ts", "batch_id").collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_running_stream_takes_up_a_revision_and_resumes(spark, scratch_dir, scale):
    base = data_dir(scale)
    feed = Feed(spark, base)
    version = max(r["version"] for r in model.rows(base, "route_docs"))
    topic, routes, log = f"{scratch_dir}/topic", f"{scratch_dir}/routes", BatchLog(f"{scratch_dir}/labelled")
    publish_revision(feed.station_dim, routes, version)
    messages = feed.table("bus_messages")
    later, even = F.col("timestamp") >= F.lit(SLOW_KNOWN), F.col("offset") % 2 == 0

    def start(**trigger):
        return label_by_revision(read_envelope_stream(spark, topic), routes, log, f"{scratch_dir}/_checkpoint", trigger)

    messages.where(~later).write.parquet(topic)
    running = start(processingTime="0 seconds")
    running.processAllAvailable()
    slower = feed.station_dim.withColumn("max_speed", F.col("max_speed") - 10)
    publish_revision(slower, routes, version + 1, SLOW_KNOWN, SLOW_FROM)
    messages.where(later & even).write.mode("append").parquet(topic)
    running.processAllAvailable()
    running.stop()
    messages.where(later & ~even).write.mode("append").parquet(topic)
    run_to_end(start(availableNow=True))
    want = plain_labels(base)
    assert labels(log.read(spark)) == want
    assert len({row[4] for row in want}) == 2


def plain_forecasts(visits, terminus, latest=10):
    """One pass over each bus's visits, then a search of all earlier trips for every departure."""
    per_bus = defaultdict(list)
    for bus, station, arrived, departed in visits:
        per_bus[bus].append((arrived, station, departed))
    departures = []
    for bus, rows in per_bus.items():
        rows.sort()
        for here, after in zip(rows, [*rows[1:], None]):
            done = after is not None and after[1] == here[1] + 1 and after[0] > here[2]
            if here[1] != terminus:
                departures.append((bus, here[1], here[2], after[0] if done else None))
    want = {}
    for bus, station, departed, reached in departures:
        ended = sorted((end, b, (end - left).total_seconds()) for b, s, left, end in departures if s == station and end and end <= departed)
        recent = [seconds for _, _, seconds in ended[-latest:]]
        actual = (reached - departed).total_seconds() if reached else None
        want[bus, station, departed] = reached, actual, statistics.median(recent) if recent else None, len(recent)
    return want


def check_forecasts(table, want):
    rows = table.collect()
    assert len(rows) == len(want)
    for r in rows:
        reached, actual, forecast, based_on = want[r["bus_id"], r["from_station"], r["departed_at"]]
        assert (r["next_arrived_at"], r["based_on"]) == (reached, based_on)
        assert r["actual_seconds"] == pytest.approx(actual) and r["forecast_seconds"] == pytest.approx(forecast)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecasts_equal_a_plain_search(spark, scale):
    base = data_dir(scale)
    visits = reports.station_arrivals(spark, base).select("bus_id", "station_id", "arrived_at", "departed_at").collect()
    want = plain_forecasts(map(tuple, visits), len(model.stations(base)) - 1)
    check_forecasts(reports.arrival_forecast(spark, base), want)


def test_forecast_of_made_up_visits(spark):
    """Many buses on one stretch, ends that tie with departures, and trips left unfinished."""
    start, visits = dt.datetime(2026, 3, 3, 6), []
    for bus in range(30):
        left = start + dt.timedelta(minutes=4 * (bus // 2))
        visits.append((bus, 0, left - dt.timedelta(seconds=20), left))
        if bus % 7 != 3:
            reached = left + dt.timedelta(minutes=4 + bus % 5)
            visits.append((bus, 1, reached, reached + dt.timedelta(seconds=bus)))
            visits.append((bus, 3 if bus % 4 else 2, reached + dt.timedelta(minutes=3), reached + dt.timedelta(minutes=4)))
    table = spark.createDataFrame(visits, "bus_id int, station_id int, arrived_at timestamp, departed_at timestamp")
    want = plain_forecasts(visits, 3)
    assert max(n for *_, n in want.values()) == 10
    check_forecasts(journeys.arrival_forecast(table, spark.range(4).selectExpr("int(id) AS station_id")), want)
