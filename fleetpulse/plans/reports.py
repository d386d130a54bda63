"""Batch jobs over a feed folder: each takes ``(spark, base)`` and returns a DataFrame.

``base`` is the folder holding the feed tables (``bus_messages``, ``route_docs``,
``fleet_roster``, ``status_prior``). The jobs only compose operators; all rules
live in ``fleetpulse.operators``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators import (
    audits,
    classify,
    corridor,
    envelopes,
    gold,
    journeys,
    metrics,
    parsing,
    quality,
    repair,
    route,
    status,
    summaries,
)
from fleetpulse.plans.feed import Feed
from fleetpulse.session import stored

# Instant at which ``fleet_state_at_time`` reads the status table.
FLEET_STATE_INSTANT = dt.datetime(2026, 3, 3, 12, 0, 0, tzinfo=dt.timezone.utc)


# Envelopes and parsing.
def decode_envelopes(spark: SparkSession, base: str) -> DataFrame:
    return Feed(spark, base).bronze


def partition_offset_summary(spark: SparkSession, base: str) -> DataFrame:
    return envelopes.partition_offset_summary(Feed(spark, base).messages)


def parse_events_lenient(spark: SparkSession, base: str) -> DataFrame:
    return Feed(spark, base).lenient.select(*parsing.LENIENT_COLUMNS)


def parse_events_strict(spark: SparkSession, base: str) -> DataFrame:
    return Feed(spark, base).accepted.select(*parsing.STRICT_COLUMNS)


def event_rejects(spark: SparkSession, base: str) -> DataFrame:
    outcomes = Feed(spark, base).outcomes
    return outcomes.where(F.col("reason").isNotNull()).select(*parsing.KEY_COLUMNS, "value", "reason")


def silver_drop_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.silver_drop_report(Feed(spark, base).lenient_only(*quality.CHECKED_FIELDS))


# Route.
def load_route(spark: SparkSession, base: str) -> DataFrame:
    return Feed(spark, base).stations


def route_valid_points(spark: SparkSession, base: str) -> DataFrame:
    return route.route_valid_points(Feed(spark, base).stations)


def attach_station(spark: SparkSession, base: str) -> DataFrame:
    return route.attach_station(Feed(spark, base).accepted)


# Labelling.
def classify_events(spark: SparkSession, base: str) -> DataFrame:
    return Feed(spark, base).labelled.select(*classify.CLASSIFIED_COLUMNS)


def on_route_events(spark: SparkSession, base: str) -> DataFrame:
    return classify.on_route_events(Feed(spark, base).labelled)


def off_route_events(spark: SparkSession, base: str) -> DataFrame:
    return classify.off_route_events(Feed(spark, base).labelled)


def overspeed_events(spark: SparkSession, base: str) -> DataFrame:
    return classify.overspeed_events(Feed(spark, base).labelled)


def harsh_brake_events(spark: SparkSession, base: str) -> DataFrame:
    return classify.harsh_brake_events(Feed(spark, base).labelled)


def event_type_totals(spark: SparkSession, base: str) -> DataFrame:
    return classify.event_type_totals(Feed(spark, base).labelled)


# Window metrics and summaries.
def bus_window_metrics(spark: SparkSession, base: str) -> DataFrame:
    return metrics.bus_window_metrics(Feed(spark, base).labelled)


def window_metrics_by_line(spark: SparkSession, base: str) -> DataFrame:
    feed = Feed(spark, base)
    return metrics.window_metrics_by_line(feed.labelled, feed.roster)


def hourly_fleet_metrics(spark: SparkSession, base: str) -> DataFrame:
    return summaries.hourly_fleet_metrics(Feed(spark, base).labelled)


def bus_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    return summaries.bus_daily_summary(Feed(spark, base).labelled)


def driver_incident_summary(spark: SparkSession, base: str) -> DataFrame:
    return summaries.driver_incident_summary(Feed(spark, base).labelled)


def driver_risk_top_k(spark: SparkSession, base: str) -> DataFrame:
    return summaries.driver_risk_top_k(summaries.driver_incident_summary(Feed(spark, base).labelled))


def station_incident_hotspots(spark: SparkSession, base: str) -> DataFrame:
    feed = Feed(spark, base)
    return summaries.station_incident_hotspots(feed.labelled, feed.stations)


def station_limit_compliance(spark: SparkSession, base: str) -> DataFrame:
    feed = Feed(spark, base)
    return summaries.station_limit_compliance(feed.labelled, feed.stations)


def approx_active_buses_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return summaries.approx_active_buses_by_hour(Feed(spark, base).accepted)


def approx_speed_quantiles_by_station(spark: SparkSession, base: str) -> DataFrame:
    return summaries.approx_speed_quantiles_by_station(Feed(spark, base).labelled)


# Audits.
def duplicate_event_audit(spark: SparkSession, base: str) -> DataFrame:
    return audits.duplicate_event_audit(Feed(spark, base).lenient_only("event_id", "bus_id"))


def late_arrival_audit(spark: SparkSession, base: str) -> DataFrame:
    return audits.late_arrival_audit(Feed(spark, base).lenient_only("bus_id", "event_ts"))


def ingestion_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return audits.ingestion_latency_quantiles(Feed(spark, base).lenient_only("event_ts", "ingestion_ts"))


def bus_silence_gaps(spark: SparkSession, base: str) -> DataFrame:
    return audits.bus_silence_gaps(Feed(spark, base).kept_only())


def chatty_tracker_minutes(spark: SparkSession, base: str) -> DataFrame:
    return audits.chatty_tracker_minutes(Feed(spark, base).lenient_only("bus_id", "event_ts"))


def bronze_silver_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    feed = Feed(spark, base)
    both = parsing.strict_outcomes(feed.bronze, feed.station_dim, with_lenient=True)
    return audits.bronze_silver_reconciliation(both)


def roster_coverage(spark: SparkSession, base: str) -> DataFrame:
    feed = Feed(spark, base)
    return audits.roster_coverage(feed.lenient_only("bus_id", "event_ts"), feed.roster)


def driver_mismatch_audit(spark: SparkSession, base: str) -> DataFrame:
    feed = Feed(spark, base)
    return audits.driver_mismatch_audit(feed.kept_only("driver_id"), feed.roster)


# Status.
def status_rows(spark: SparkSession, base: str) -> DataFrame:
    return Feed(spark, base).status_rows.drop("broker_ts")


def status_last_write_wins(spark: SparkSession, base: str) -> DataFrame:
    return Feed(spark, base).status_resolved


def current_fleet_state(spark: SparkSession, base: str) -> DataFrame:
    return status.current_fleet_state(Feed(spark, base).status_upserted)


def recent_status_top_n(spark: SparkSession, base: str) -> DataFrame:
    return status.recent_status_top_n(Feed(spark, base).status_upserted, 5)


def fleet_state_at_time(spark: SparkSession, base: str) -> DataFrame:
    return status.fleet_state_at_time(Feed(spark, base).status_upserted, FLEET_STATE_INSTANT)


def status_key_collisions(spark: SparkSession, base: str) -> DataFrame:
    return status.status_key_collisions(Feed(spark, base).labelled)


def label_changes_vs_prior(spark: SparkSession, base: str) -> DataFrame:
    feed = Feed(spark, base)
    return status.label_changes_vs_prior(feed.status_prior, feed.status_resolved)


# Journeys and runs.
def station_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return journeys.station_arrivals(Feed(spark, base).labelled)


def segment_travel_times(spark: SparkSession, base: str) -> DataFrame:
    return journeys.segment_travel_times(journeys.station_arrivals(Feed(spark, base).labelled))


def headway_by_station(spark: SparkSession, base: str) -> DataFrame:
    return journeys.headway_by_station(journeys.station_arrivals(Feed(spark, base).labelled))


def overspeed_episodes(spark: SparkSession, base: str) -> DataFrame:
    return journeys.overspeed_episodes(Feed(spark, base).status_resolved)


def off_route_streaks(spark: SparkSession, base: str) -> DataFrame:
    return journeys.off_route_streaks(Feed(spark, base).status_resolved)


def derive_acceleration(spark: SparkSession, base: str) -> DataFrame:
    return journeys.derive_acceleration(Feed(spark, base).kept_only("acceleration_ms2"))


# Gold inputs (batch form; the table jobs live in ``plans.lake``).
def gold_input(spark: SparkSession, base: str) -> DataFrame:
    feed = Feed(spark, base)
    return gold.gold_input(feed.silver, feed.station_dim, feed.roster)


def station_dwell_times(spark: SparkSession, base: str) -> DataFrame:
    return journeys.station_dwell_times(journeys.station_arrivals(Feed(spark, base).labelled))


def zone_incident_rates(spark: SparkSession, base: str) -> DataFrame:
    return summaries.zone_incident_rates(Feed(spark, base).labelled)


def payload_field_profile(spark: SparkSession, base: str) -> DataFrame:
    return audits.payload_field_profile(Feed(spark, base).bronze)


def off_route_distance(spark: SparkSession, base: str) -> DataFrame:
    feed = Feed(spark, base)
    return corridor.off_route_distance(feed.labelled, feed.stations)


def harsh_brake_si_check(spark: SparkSession, base: str) -> DataFrame:
    return journeys.harsh_brake_si_check(Feed(spark, base).kept_only("acceleration_ms2"))


def bus_trips(spark: SparkSession, base: str) -> DataFrame:
    """The labelled events are stored first: visits and incidents both read them."""
    feed = Feed(spark, base)
    position = ["topic", "partition", "offset", "lat", "lon", "own_key"]
    labelled = stored(feed.labelled.select("bus_id", "next_station", "event_ts", "event_type", *position), "labelled")
    return journeys.bus_trips(stored(journeys.station_arrivals(labelled), "visits"), labelled, feed.stations)


def arrival_forecast(spark: SparkSession, base: str) -> DataFrame:
    """The visits are stored first: the forecast reads them several times."""
    feed = Feed(spark, base)
    return journeys.arrival_forecast(stored(journeys.station_arrivals(feed.labelled), "visits"), feed.stations)


def bus_bunching(spark: SparkSession, base: str) -> DataFrame:
    return journeys.bus_bunching(journeys.station_arrivals(Feed(spark, base).labelled))


def hourly_restatements(spark: SparkSession, base: str) -> DataFrame:
    return summaries.hourly_restatements(Feed(spark, base).labelled)


def repair_rejects(spark: SparkSession, base: str) -> DataFrame:
    feed = Feed(spark, base)
    return repair.repaired_events(repair.repair_rejects(feed.outcomes, feed.stations, feed.roster))
