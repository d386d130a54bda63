"""Incident alerts: state per bus and label that no built-in aggregate can keep.

The first incident of its kind on a bus raises an alert; what follows within five minutes is
folded into it. Where an alert begins depends on the one before, so each key remembers its
latest alert in the stream's state store. The state has one row per bus and label.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetpulse.operators.classify import NORMAL
from fleetpulse.streaming.live import labelled_stream, update_into
from fleetpulse.streaming.sinks import BatchLog, run_to_end

FOLD_SECONDS = 300
ALERT_KEY = ["bus_id", "event_type", "raised_at"]

# Instants are whole microseconds inside the state and the fold.
_ALERT = "raised_us long, topic string, partition int, offset long, driver_id int, next_station int, event_us long, events long"
_ORDER = ["raised_us", "topic", "partition", "offset"]
_FIELDS = [*_ORDER, "driver_id", "next_station", "event_us", "events"]


def fold_incidents(latest: tuple | None, rows: pd.DataFrame, span_us: int) -> list[tuple]:
    """Alerts that ``rows`` of one key raise or add to, in order; the last one is the latest.

    Rows count in order of broker time, topic, partition and offset. A row that shares its
    instant with the latest alert but precedes it takes its place.
    """
    rows = rows.sort_values(_ORDER)
    at = rows["raised_us"].to_numpy()
    values = list(rows[_FIELDS[:-1]].itertuples(index=False, name=None))
    alerts, begin = [], 0
    if latest is not None:
        begin = int(at.searchsorted(latest[0] + span_us))
        if begin:
            first = values[0] if values[0][0] == latest[0] and values[0][:4] < latest[:4] else latest[:-1]
            alerts.append((*first, latest[-1] + begin))
    while begin < len(at):
        end = int(at.searchsorted(at[begin] + span_us))
        alerts.append((*values[begin], end - begin))
        begin = end
    return alerts


def incident_alerts(labelled: DataFrame, fold_seconds: int = FOLD_SECONDS) -> DataFrame:
    """Stream of alerts as they are raised or grow; the newest row of an alert counts."""
    span_us = fold_seconds * 1_000_000

    def fold(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        alerts = fold_incidents(state.get if state.exists else None, pd.concat([*batches]), span_us)
        state.update(alerts[-1])
        found = pd.DataFrame(alerts, columns=_FIELDS)
        found.insert(0, "event_type", key[1])
        found.insert(0, "bus_id", key[0])
        yield found

    incidents = labelled.where(F.col("event_type") != NORMAL).select(
        "bus_id",
        "event_type",
        F.unix_micros("broker_ts").alias("raised_us"),
        "topic",
        "partition",
        "offset",
        "driver_id",
        "next_station",
        F.unix_micros("event_ts").alias("event_us"),
    )
    alerts = incidents.groupBy("bus_id", "event_type").applyInPandasWithState(
        fold, f"bus_id int, event_type string, {_ALERT}", _ALERT, "update", GroupStateTimeout.NoTimeout
    )
    return alerts.select(
        "bus_id",
        "event_type",
        F.timestamp_micros("raised_us").alias("raised_at"),
        "driver_id",
        "next_station",
        F.timestamp_micros("event_us").alias("event_ts"),
        "events",
    )


def stream_incident_alerts(
    spark: SparkSession,
    records: DataFrame,
    station_dim: DataFrame,
    root: str,
    trigger: dict | None = None,
) -> DataFrame:
    """Keep the alert table current: each alert is written in the micro-batch that raises it."""
    log = BatchLog(f"{root}/alerts")
    alerts = incident_alerts(labelled_stream(records, station_dim))
    run_to_end(update_into(alerts, log, f"{root}/_checkpoint", trigger))
    return log.latest_per_key(spark, ALERT_KEY).select(*alerts.columns)
