"""A table may be one file or a folder of parts; streams deliver both in full."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conftest import data_dir
from fleetpulse.plans import reports
from fleetpulse.plans.feed import MESSAGES, ROUTE_DOCS, STATUS_PRIOR, Feed
from fleetpulse.session import run_dir
from fleetpulse.streaming import jobs


@pytest.fixture(scope="module")
def parts(spark) -> Feed:
    """The small feed with each table as a folder of two parts."""
    base, whole = run_dir(spark, "feed-in-parts"), Feed(spark, data_dir("sf0.001"))
    for name in (MESSAGES, ROUTE_DOCS, STATUS_PRIOR):
        whole.table(name).repartition(2).write.parquet(f"{base}/{name}.parquet")
    return Feed(spark, base)


def same_rows(found: DataFrame, expected: DataFrame) -> bool:
    rows = Counter(map(repr, found.collect()))
    return bool(rows) and rows == Counter(map(repr, expected.toDF(*found.columns).collect()))


def test_live_monitoring(spark, parts):
    assert same_rows(jobs.live_monitoring_job(spark, parts.base), parts.status_upserted)


def test_read_envelope_stream(spark, parts):
    found = jobs.read_envelope_stream_job(spark, parts.base)
    assert same_rows(found, parts.table(MESSAGES))


def test_live_window_metrics(spark, parts):
    found = jobs.live_window_metrics_job(spark, parts.base)
    assert same_rows(found, reports.bus_window_metrics(spark, parts.base))


def test_read_payload_stream(spark, parts):
    found = jobs.read_payload_stream_job(spark, parts.base)
    assert same_rows(found, parts.bronze.select(*found.columns))


def test_stream_current_fleet_state(spark, parts):
    found = jobs.stream_current_fleet_state_job(spark, parts.base)
    assert found.count() == parts.labelled.select("bus_id").distinct().count() > 0


def test_stream_classified_events(spark, parts):
    found = jobs.stream_classified_events_job(spark, parts.base)
    assert same_rows(found, reports.classify_events(spark, parts.base))


def test_stream_label_totals(spark, parts):
    found = jobs.stream_label_totals_job(spark, parts.base)
    assert same_rows(found, parts.labelled.groupBy("event_type").count())


def test_stream_rejects_quarantine(spark, parts):
    found = jobs.stream_rejects_quarantine_job(spark, parts.base)
    assert same_rows(found, reports.event_rejects(spark, parts.base))


def test_stream_window_metrics_event_time(spark, parts):
    found = jobs.stream_window_metrics_event_time_job(spark, parts.base)
    assert same_rows(found, reports.bus_window_metrics(spark, parts.base))


def test_stream_window_metrics_processing_time(spark, parts):
    found = jobs.stream_window_metrics_processing_time_job(spark, parts.base)
    assert found.agg(F.sum("total_events")).first()[0] == parts.accepted.count() > 0
