"""Lake tables and streaming jobs: restarts, reruns, partition overwrite, stream equals batch."""

from __future__ import annotations

import math
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fleetpulse.operators import classify, envelopes, metrics, parsing, status
from fleetpulse.plans import reports, serving
from fleetpulse.plans.feed import Feed
from fleetpulse.sources.streams import read_envelope_stream
from fleetpulse.streaming import jobs, live
from fleetpulse.streaming.sinks import run_to_end

SMALL = "sf0.001"


def rows_of(df, cols=None):
    cols = cols or df.columns
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r))
    return sorted(out, key=repr)


def split_messages(base: str, folder: str, parts: int, first: int = 0, count: int | None = None) -> list[str]:
    """Copies ``bus_messages`` into ``parts`` files ordered by offset, for replaying as a stream.

    ``first`` and ``count`` write only some of the parts, so later parts can arrive later.
    """
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(f"{base}/bus_messages.parquet").sort_by([("offset", "ascending")])
    step = math.ceil(table.num_rows / parts)
    paths = []
    for i in range(first, parts if count is None else first + count):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_upsert_is_idempotent_and_matches_merge(spark, scratch_dir):
    feed = Feed(spark, data_dir(SMALL))
    path = f"{scratch_dir}/status"
    serving.create_status_table(feed.status_prior, path)
    serving.upsert_status_table(spark, path, feed.status_resolved)
    once = rows_of(serving.read_status_table(spark, path))
    serving.upsert_status_table(spark, path, feed.status_resolved)
    assert rows_of(serving.read_status_table(spark, path)) == once
    assert once == rows_of(status.merge_status(feed.status_prior, feed.status_resolved))


def test_incremental_window_metrics_equal_batch(spark):
    base = data_dir(SMALL)
    assert rows_of(jobs.incremental_window_metrics_job(spark, base)) == rows_of(reports.bus_window_metrics(spark, base))


def test_live_job_restart_equals_batch(spark, scratch_dir):
    base = data_dir(SMALL)
    feed = Feed(spark, base)
    incoming = f"{scratch_dir}/incoming"
    split_messages(base, incoming, 4)
    tables = live.LiveTables(f"{scratch_dir}/live")
    run_to_end(live.live_monitoring(read_envelope_stream(spark, incoming, max_files_per_trigger=1), feed.station_dim, tables))
    run_to_end(live.live_monitoring(read_envelope_stream(spark, incoming, max_files_per_trigger=1), feed.station_dim, tables))
    assert rows_of(tables.status(spark, feed.status_prior)) == rows_of(feed.status_upserted)
    assert rows_of(tables.window_metrics(spark)) == rows_of(metrics.bus_window_metrics(feed.labelled))
    assert rows_of(tables.rejects(spark)) == rows_of(reports.event_rejects(spark, base))
    # Replaying a micro-batch rewrites its folder instead of adding rows.
    batch = envelopes.decode_envelopes(spark.read.parquet(f"{incoming}/part-000.parquet"))
    labelled = classify.label_events(parsing.accepted(parsing.strict_outcomes(batch, feed.station_dim)))
    tables.status_log.write(status.status_rows(labelled), 0)
    tables.metrics_log.write(metrics.window_partials(labelled), 0)
    assert rows_of(tables.window_metrics(spark)) == rows_of(metrics.bus_window_metrics(feed.labelled))


def test_stream_outputs_equal_batch(spark, scratch_dir):
    base = data_dir(SMALL)
    feed = Feed(spark, base)
    incoming = f"{scratch_dir}/incoming"
    split_messages(base, incoming, 3)

    def records():
        return read_envelope_stream(spark, incoming, max_files_per_trigger=1)

    classified = live.stream_classified_events(spark, records(), feed.station_dim, f"{scratch_dir}/c")
    assert rows_of(classified) == rows_of(reports.classify_events(spark, base))
    rejects = live.stream_rejects_quarantine(spark, records(), feed.station_dim, f"{scratch_dir}/q")
    assert rows_of(rejects) == rows_of(reports.event_rejects(spark, base))
    totals = live.stream_label_totals(spark, records(), feed.station_dim, f"{scratch_dir}/t")
    batch_totals = reports.event_type_totals(spark, base).where("events > 0").select("event_type", "events")
    assert rows_of(totals) == rows_of(batch_totals)
    state = live.stream_current_fleet_state(spark, records(), feed.station_dim, f"{scratch_dir}/s")
    assert rows_of(state) == rows_of(status.current_fleet_state(feed.status_resolved))


def test_event_time_stream_single_batch_drops_nothing(spark, scratch_dir):
    base = data_dir(SMALL)
    feed = Feed(spark, base)
    table = live.stream_window_metrics_event_time(
        spark, read_envelope_stream(spark, base, file_glob="bus_messages.parquet"), feed.station_dim, scratch_dir
    )
    assert live.late_row_drops(spark, scratch_dir).count() == 0
    assert rows_of(table) == rows_of(reports.bus_window_metrics(spark, base))


def test_late_rows_are_counted_one_by_one_also_after_a_restart(spark, scratch_dir):
    base = data_dir(SMALL)
    feed = Feed(spark, base)
    order = feed.labelled.orderBy("event_ts").select("topic", "partition", "offset", "bus_id")
    keys = [tuple(r) for r in order.collect()]
    messages = {
        (m["topic"], m["partition"], m["offset"]): m for m in pq.read_table(f"{base}/bus_messages.parquet").to_pylist()
    }
    schema = pq.read_schema(f"{base}/bus_messages.parquet")
    oldest, newest = messages[keys[0][:3]], messages[keys[-1][:3]]
    incoming = f"{scratch_dir}/incoming"
    os.makedirs(incoming)

    def run(name, rows):
        rows = [row | {"offset": 10**9 + i} for i, row in enumerate(rows)]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{incoming}/{name}.parquet")
        records = read_envelope_stream(spark, incoming, max_files_per_trigger=1)
        table = live.stream_window_metrics_event_time(spark, records, feed.station_dim, f"{scratch_dir}/late")
        dropped = live.late_row_drops(spark, f"{scratch_dir}/late").collect()
        return table.agg(F.sum("total_events")).first()[0], [(r["bus_id"], r["dropped"], r["bus_dropped"]) for r in dropped]

    assert run("a", [newest]) == (1, [])
    assert run("b", [newest]) == (2, [])
    assert run("c", [oldest] * 5) == (2, [(keys[0][3], 5, 5)])
    assert run("d", [newest]) == (3, [(keys[0][3], 5, 5)])


@pytest.mark.parametrize("scale", ["odd"])
def test_read_streams_deliver_each_message_once(spark, scale):
    base = data_dir(scale)
    payloads = jobs.read_payload_stream_job(spark, base)
    assert payloads.count() == payloads.select("topic", "partition", "offset").distinct().count()
    assert payloads.count() == pq.read_metadata(f"{base}/bus_messages.parquet").num_rows


def test_live_tables_compaction_keeps_results(spark, scratch_dir):
    base = data_dir(SMALL)
    feed = Feed(spark, base)
    incoming = f"{scratch_dir}/incoming"
    split_messages(base, incoming, 4)
    tables = live.LiveTables(f"{scratch_dir}/live")
    run_to_end(live.live_monitoring(read_envelope_stream(spark, incoming, max_files_per_trigger=1), feed.station_dim, tables))
    before_status = rows_of(tables.status(spark, feed.status_prior))
    before_windows = rows_of(tables.window_metrics(spark))
    tables.compact(spark, feed.status_prior, 1)
    assert rows_of(tables.status(spark, feed.status_prior)) == before_status
    assert rows_of(tables.window_metrics(spark)) == before_windows
    tables.compact(spark, feed.status_prior, 3)
    assert rows_of(tables.status(spark, feed.status_prior)) == before_status
    assert rows_of(tables.window_metrics(spark)) == before_windows


def test_live_tables_compaction_recovers_from_a_failed_one(spark, scratch_dir, monkeypatch):
    base = data_dir(SMALL)
    feed = Feed(spark, base)
    incoming = f"{scratch_dir}/incoming"
    split_messages(base, incoming, 3)
    tables = live.LiveTables(f"{scratch_dir}/live")
    run_to_end(live.live_monitoring(read_envelope_stream(spark, incoming, max_files_per_trigger=1), feed.station_dim, tables))
    before_status = rows_of(tables.status(spark, feed.status_prior))
    before_windows = rows_of(tables.window_metrics(spark))

    def lost(_):
        raise OSError("lost between the two snapshots")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(live.metrics, "merge_partials", lost)
        tables.compact(spark, feed.status_prior, 1)
    tables.compact(spark, feed.status_prior, 2)
    assert rows_of(tables.status(spark, feed.status_prior)) == before_status
    assert rows_of(tables.window_metrics(spark)) == before_windows


def test_update_log_compaction_keeps_latest_rows(spark, scratch_dir):
    base = data_dir(SMALL)
    feed = Feed(spark, base)
    incoming = f"{scratch_dir}/incoming"
    split_messages(base, incoming, 4)
    root = f"{scratch_dir}/totals"
    records = read_envelope_stream(spark, incoming, max_files_per_trigger=1)
    before = rows_of(live.stream_label_totals(spark, records, feed.station_dim, root))
    log = live.BatchLog(f"{root}/label_totals")
    log.compact_latest(spark, ["event_type"], 1)
    assert rows_of(log.latest_per_key(spark, ["event_type"])) == before
    log.compact_latest(spark, ["event_type"], 3)
    assert rows_of(log.latest_per_key(spark, ["event_type"])) == before
