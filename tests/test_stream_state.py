"""Streams that remember: alerts, incremental metrics, compaction, replays. Plain-Python models."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import model
from conftest import data_dir
from fleetpulse.operators import status
from fleetpulse.plans import reports
from fleetpulse.plans.feed import Feed
from fleetpulse.sources.replay import write_in_broker_order
from fleetpulse.sources.streams import read_envelope_stream
from fleetpulse.streaming import jobs, live
from fleetpulse.streaming.alerts import stream_incident_alerts
from fleetpulse.streaming.sinks import run_to_end
from test_lake_and_streams import rows_of

SMALL = "sf0.001"


def micros(t):
    return int(t.timestamp() * 1_000_000)


def plain_alerts(base):
    """One pass per bus and label in broker order."""
    per_key = defaultdict(list)
    for key, ev in model.classified(base).items():
        if ev["event_type"] != "NORMAL":
            per_key[ev["bus_id"], ev["event_type"]].append((micros(ev["broker_ts"]), *key, ev))
    out = []
    for (bus, label), rows in per_key.items():
        alerts = []
        for at, _, _, _, ev in sorted(rows, key=lambda r: r[:4]):
            if alerts and at - alerts[-1][2] < 300_000_000:
                alerts[-1][-1] += 1
            else:
                alerts.append([bus, label, at, ev["driver_id"], ev["next_station"], micros(ev["event_ts"]), 1])
        out += map(tuple, alerts)
    return sorted(out)


def alert_rows(table):
    instants = [F.unix_micros(c).alias(c) if c in ("raised_at", "event_ts") else c for c in table.columns]
    return sorted(tuple(r) for r in table.select(*instants).collect())


@pytest.mark.parametrize("scale", [SMALL, "odd"])
def test_alerts_equal_a_plain_pass(spark, scale):
    base = data_dir(scale)
    assert alert_rows(jobs.stream_incident_alerts_job(spark, base)) == plain_alerts(base)


def test_alerts_do_not_depend_on_cuts_or_restarts(spark, scratch_dir):
    base = data_dir(SMALL)
    feed = Feed(spark, base)
    write_in_broker_order(feed.table("bus_messages"), f"{scratch_dir}/all", 5)
    parts = sorted(f for f in os.listdir(f"{scratch_dir}/all") if f.startswith("part-"))
    times = [pq.read_table(f"{scratch_dir}/all/{p}")["timestamp"].to_pylist() for p in parts]
    assert len(parts) > 2 and all(max(a) < min(b) for a, b in zip(times, times[1:]))
    incoming = f"{scratch_dir}/incoming"
    os.makedirs(incoming)
    raised = 0
    for part in parts:  # a stop and a restart after every part
        os.link(f"{scratch_dir}/all/{part}", f"{incoming}/{part}")
        records = read_envelope_stream(spark, incoming, max_files_per_trigger=1)
        alerts = alert_rows(stream_incident_alerts(spark, records, feed.station_dim, f"{scratch_dir}/job"))
        assert len(alerts) >= raised
        raised = len(alerts)
    assert alerts == plain_alerts(base)


def test_incremental_metrics_take_each_message_once(spark, scratch_dir):
    """Messages arrive while a merge runs; the next merge takes them, none twice."""
    base = data_dir(SMALL)
    feed = Feed(spark, base)
    write_in_broker_order(feed.table("bus_messages"), f"{scratch_dir}/all", 3)
    parts = sorted(f for f in os.listdir(f"{scratch_dir}/all") if f.startswith("part-"))
    incoming = f"{scratch_dir}/incoming"
    os.makedirs(incoming)
    os.link(f"{scratch_dir}/all/{parts[0]}", f"{incoming}/{parts[0]}")
    log = live.WindowPartialsLog(f"{scratch_dir}/partials")

    def merge(arriving=()):
        records = read_envelope_stream(spark, incoming, max_files_per_trigger=1)
        query = live.merge_window_metrics(records, feed.station_dim, log, f"{scratch_dir}/_checkpoint")
        for part in arriving:
            os.link(f"{scratch_dir}/all/{part}", f"{incoming}/{part}")
        run_to_end(query)

    merge(arriving=parts[1:])
    merge()
    once = rows_of(log.table(spark))
    merge()
    assert rows_of(log.table(spark)) == once == rows_of(reports.bus_window_metrics(spark, base))
    log.compact(spark, log.newest(spark))
    assert rows_of(log.table(spark)) == once and log.rows(spark).count() == len(once)


def test_every_core_reads_its_own_files_of_a_replayed_span(spark, scratch_dir):
    spans, cores = [], spark.sparkContext.defaultParallelism

    def note(batch, batch_id):
        files = F.count_distinct("file").alias("files")
        spans.append(batch.agg(F.min("timestamp"), F.max("timestamp"), files, F.count("*")).first())

    topic = jobs._replay(Feed(spark, data_dir(SMALL)), scratch_dir).withColumn("file", F.input_file_name())
    checkpoint = f"{scratch_dir}/_checkpoint"
    writer = topic.writeStream.foreachBatch(note).option("checkpointLocation", checkpoint)
    run_to_end(writer.trigger(availableNow=True).start())
    assert [span["files"] for span in spans] == [cores] * jobs.REPLAY_BATCHES
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    assert sum(span[3] for span in spans) == Feed(spark, data_dir(SMALL)).messages.count()


def test_compaction_leaves_one_row_per_key(spark):
    base = data_dir(SMALL)
    feed = Feed(spark, base)
    rows = {r["table_name"]: r for r in jobs.compact_live_tables_job(spark, base).collect()}
    merged = status.merge_status(feed.status_prior, feed.status_resolved)
    windows = reports.bus_window_metrics(spark, base)
    assert rows["status"]["rows_after"] == rows["status"]["events"] == merged.count()
    assert rows["status"]["incidents"] == merged.where("event_type <> 'NORMAL'").count()
    assert rows["window_metrics"]["rows_after"] == windows.count()
    labelled = reports.classify_events(spark, base)
    assert rows["window_metrics"]["events"] == labelled.count()
    assert rows["window_metrics"]["incidents"] == labelled.where("event_type <> 'NORMAL'").count()
    assert all(r["rows_before"] > r["rows_after"] for r in rows.values())


def test_live_job_compacts_while_it_runs(spark, scratch_dir):
    base = data_dir(SMALL)
    feed = Feed(spark, base)
    write_in_broker_order(feed.table("bus_messages"), f"{scratch_dir}/topic", 5)
    tables = live.LiveTables(f"{scratch_dir}/live")
    records = read_envelope_stream(spark, f"{scratch_dir}/topic", max_files_per_trigger=1)
    job = live.live_monitoring(records, feed.station_dim, tables, prior=feed.status_prior, compact_every=2)
    run_to_end(job)
    assert tables.status_log.snapshot(spark)[1] == tables.metrics_log.snapshot(spark)[1] == 3
    assert rows_of(tables.status(spark, feed.status_prior)) == rows_of(feed.status_upserted)
    assert rows_of(tables.window_metrics(spark)) == rows_of(reports.bus_window_metrics(spark, base))


@pytest.mark.parametrize("scale", [SMALL, "odd"])
def test_lake_replay_counts_every_accepted_silver_row(spark, scale):
    base = data_dir(scale)
    stations = len(model.stations(base))
    want = defaultdict(int)
    for m in model.rows(base, "bus_messages"):
        ev = model.lenient(m["value"])
        usable = ev["driver_id"] is not None and ev["acceleration_ms2"] is not None and ev["next_station"] is not None
        if model.silver_kept(ev) and usable and 0 <= ev["next_station"] < stations:
            want[ev["bus_id"], micros(ev["event_ts"]) // 30_000_000 * 30_000_000 + 30_000_000] += 1
    found = jobs.replay_lake_to_live_job(spark, base).select("bus_id", F.unix_micros("window_ts"), "total_events")
    assert {(bus, at): n for bus, at, n in found.collect()} == want


def test_arrival_windows_follow_the_given_clock(spark):
    base = data_dir("sf0.01")
    want = defaultdict(lambda: [0, 0])
    for ev in model.classified(base).values():
        window = want[ev["bus_id"], micros(ev["broker_ts"]) // 30_000_000 * 30_000_000 + 30_000_000]
        window[0] += 1
        window[1] += ev["event_type"] == "OFF_ROUTE"
    found = jobs.stream_window_metrics_processing_time_job(spark, base)
    found = found.select("bus_id", F.unix_micros("window_ts"), "total_events", "off_route_count").collect()
    assert {(bus, at): [n, off] for bus, at, n, off in found} == dict(want)
