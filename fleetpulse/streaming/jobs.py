"""Streaming and incremental jobs over a feed folder: each takes ``(spark, base)``.

The topic is read as a stream of the ``bus_messages`` files in ``base``; every run
gets fresh output and checkpoint folders under the session's work root and
returns what its sink holds after draining all available messages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators import classify, envelopes
from fleetpulse.plans import lake, serving
from fleetpulse.plans.feed import MESSAGES, Feed
from fleetpulse.session import run_dir
from fleetpulse.plans.tables import ensure_table
from fleetpulse.sources.replay import write_in_broker_order
from fleetpulse.sources.schemas import ENVELOPE_SCHEMA, SILVER_SCHEMA
from fleetpulse.sources.streams import read_envelope_stream, read_payload_stream, table_stream_path
from fleetpulse.sources.tables import read_table
from fleetpulse.streaming import live
from fleetpulse.streaming.alerts import stream_incident_alerts
from fleetpulse.streaming.sinks import run_to_end

# Broker time up to which ``incremental_window_metrics`` builds its starting table.
INCREMENTAL_SPLIT = dt.datetime(2026, 3, 3, 5, 0, 0, tzinfo=dt.timezone.utc)


# Micro-batches into which a job cuts the stored topic when their order matters.
REPLAY_BATCHES = 8


def _records(spark: SparkSession, base: str) -> DataFrame:
    """The stored topic as a stream, dealt over all cores only if it has fewer splits than cores."""
    splits, cores = read_table(spark, base, MESSAGES).rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    return read_envelope_stream(spark, table_stream_path(base, MESSAGES), spread_to=cores if splits < cores else None)


def _replay(feed: Feed, root: str) -> DataFrame:
    """The stored topic as a stream of micro-batches in broker order, each read by all cores."""
    cores = feed.spark.sparkContext.defaultParallelism
    write_in_broker_order(feed.table(MESSAGES), f"{root}/topic", REPLAY_BATCHES, files_per_piece=cores)
    return read_envelope_stream(feed.spark, f"{root}/topic", max_files_per_trigger=cores)


def read_payload_stream_job(spark: SparkSession, base: str) -> DataFrame:
    payloads = read_payload_stream(spark, table_stream_path(base, MESSAGES))
    return live.copy_stream(spark, payloads, run_dir(spark, "payloads"))


def read_envelope_stream_job(spark: SparkSession, base: str) -> DataFrame:
    out = live.copy_stream(spark, _records(spark, base), run_dir(spark, "envelopes"))
    return out.select(*ENVELOPE_SCHEMA.names)


def _live(spark: SparkSession, base: str) -> tuple[Feed, live.LiveTables]:
    feed = Feed(spark, base)
    tables = live.LiveTables(run_dir(spark, "live"))
    run_to_end(live.live_monitoring(_records(spark, base), feed.station_dim, tables))
    return feed, tables


def live_monitoring_job(spark: SparkSession, base: str) -> DataFrame:
    feed, tables = _live(spark, base)
    return tables.status(spark, feed.status_prior)


def live_window_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    _, tables = _live(spark, base)
    return tables.window_metrics(spark)


def stream_window_metrics_event_time_job(spark: SparkSession, base: str) -> DataFrame:
    feed = Feed(spark, base)
    return live.stream_window_metrics_event_time(
        spark, _records(spark, base), feed.station_dim, run_dir(spark, "windows-event-time")
    )


def stream_window_metrics_processing_time_job(spark: SparkSession, base: str) -> DataFrame:
    """Arrival is the broker time, so the stored topic gives the windows it gave live."""
    feed = Feed(spark, base)
    root = run_dir(spark, "windows-arrival-time")
    return live.stream_window_metrics_processing_time(
        spark, _records(spark, base), feed.station_dim, root, clock="broker_ts"
    )


def stream_late_row_drops_job(spark: SparkSession, base: str) -> DataFrame:
    """Only a topic that arrives in pieces can bring an event too late, so it is replayed."""
    feed, root = Feed(spark, base), run_dir(spark, "late-rows")
    live.stream_window_metrics_event_time(spark, _replay(feed, root), feed.station_dim, f"{root}/job")
    return live.late_row_drops(spark, f"{root}/job")


def stream_incident_alerts_job(spark: SparkSession, base: str) -> DataFrame:
    feed, root = Feed(spark, base), run_dir(spark, "alerts")
    return stream_incident_alerts(spark, _replay(feed, root), feed.station_dim, f"{root}/job")


def compact_live_tables_job(spark: SparkSession, base: str) -> DataFrame:
    """Per live table: stored rows before and after the last compaction, events and incidents.

    The live job compacts after every third micro-batch; what came since is folded at the end.
    """
    feed, root = Feed(spark, base), run_dir(spark, "compaction")
    tables, prior = live.LiveTables(f"{root}/live"), feed.status_prior
    run_to_end(live.live_monitoring(_replay(feed, root), feed.station_dim, tables, prior=prior, compact_every=3))
    before = tables.status_versions(spark, prior).count(), tables.metrics_log.rows(spark).count()
    tables.compact(spark, prior, tables.metrics_log.newest(spark))
    after = tables.status_versions(spark, prior).count(), tables.metrics_log.rows(spark).count()
    window_incidents = F.col("overspeed_count") + F.col("harsh_brake_count") + F.col("off_route_count")
    held = [
        tables.status(spark, prior).agg(F.count("*"), F.count_if(F.col("event_type") != classify.NORMAL)).first(),
        tables.window_metrics(spark).agg(F.sum("total_events"), F.sum(window_incidents)).first(),
    ]
    rows = [(name, before[i], after[i], *held[i]) for i, name in enumerate(("status", "window_metrics"))]
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_after bigint, events bigint, incidents bigint"
    )


def replay_lake_to_live_job(spark: SparkSession, base: str) -> DataFrame:
    """Publish the silver table to an empty topic and let the live job read it."""
    feed, root = Feed(spark, base), run_dir(spark, "lake-replay")
    silver = lake.silver_refine(spark, lake.fresh_lake(spark, "silver"), feed.bronze)
    lake.publish(lake.publish_wire_events(silver), folder=f"{root}/topic")
    tables = live.LiveTables(f"{root}/live")
    run_to_end(live.live_monitoring(read_envelope_stream(spark, f"{root}/topic"), feed.station_dim, tables))
    return tables.window_metrics(spark)


def stream_current_fleet_state_job(spark: SparkSession, base: str) -> DataFrame:
    feed = Feed(spark, base)
    return live.stream_current_fleet_state(spark, _records(spark, base), feed.station_dim, run_dir(spark, "fleet-state"))


def stream_label_totals_job(spark: SparkSession, base: str) -> DataFrame:
    feed = Feed(spark, base)
    return live.stream_label_totals(spark, _records(spark, base), feed.station_dim, run_dir(spark, "label-totals"))


def stream_classified_events_job(spark: SparkSession, base: str) -> DataFrame:
    feed = Feed(spark, base)
    return live.stream_classified_events(spark, _records(spark, base), feed.station_dim, run_dir(spark, "classified"))


def stream_rejects_quarantine_job(spark: SparkSession, base: str) -> DataFrame:
    feed = Feed(spark, base)
    return live.stream_rejects_quarantine(spark, _records(spark, base), feed.station_dim, run_dir(spark, "quarantine"))


def stream_silver_append_job(spark: SparkSession, base: str) -> DataFrame:
    """Bronze is ingested first; silver then follows the bronze table as a stream."""
    Feed(spark, base)
    the_lake = lake.fresh_lake(spark, "silver-stream")
    lake.bronze_ingest(spark, the_lake, _records(spark, base))
    ensure_table(spark, the_lake.silver, SILVER_SCHEMA, the_lake.folder("silver"))
    return live.stream_silver_append(
        spark, spark.readStream.table(the_lake.bronze), the_lake.silver, f"{the_lake.root}/_checkpoints/silver"
    )


def upsert_status_job(spark: SparkSession, base: str) -> DataFrame:
    """The serving table starts as the earlier run's; the feed's resolved rows are merged in."""
    feed = Feed(spark, base)
    path = f"{run_dir(spark, 'status')}/table"
    serving.create_status_table(feed.status_prior, path)
    serving.upsert_status_table(spark, path, feed.status_resolved)
    return serving.read_status_table(spark, path)


def incremental_window_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    """Start from the messages before the split, then fold in only the newer ones (twice, to show
    a repeat adds nothing)."""
    feed, root = Feed(spark, base), run_dir(spark, "window-metrics")
    log = live.WindowPartialsLog(f"{root}/partials")
    newer = F.col("timestamp") >= F.lit(INCREMENTAL_SPLIT).cast("timestamp")
    log.start_from(classify.labelled_events(envelopes.decode_envelopes(feed.messages.where(~newer)), feed.station_dim))
    for _ in range(2):
        records = _records(spark, base).where(newer)
        run_to_end(live.merge_window_metrics(records, feed.station_dim, log, f"{root}/_checkpoint"))
    log.compact(spark, log.newest(spark))
    return log.table(spark)
