"""Per-bus 30-second window metrics and their roll-ups.

Window metrics are kept as *partials* - speed sum, row count and label counts per
(bus, window) - which add up exactly. The batch query, the incremental merge and
the live sink all finish the same partials the same way, so they agree row for
row. Each aggregation is a hash aggregate with a map-side partial step: the
shuffle carries one row per (bus, window, task), never raw events, and a bus that
sends a third of the feed still spreads over all its windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.numbers import round_half_even_2
from fleetpulse.operators.classify import HARSH_BRAKE, NORMAL, OFF_ROUTE, OVERSPEED

WINDOW = "30 seconds"

WINDOW_METRIC_COLUMNS = [
    "bus_id",
    "window_ts",
    "avg_speed",
    "overspeed_count",
    "harsh_brake_count",
    "off_route_count",
    "total_events",
]

PARTIAL_COLUMNS = ["bus_id", "window_ts", "speed_sum", "total", "overspeed", "harsh_brake", "off_route"]


def _label_count(label: str) -> Column:
    return F.count_if(F.col("event_type") == F.lit(label))


def window_end(ts: Column, duration: str = WINDOW) -> Column:
    """End of the epoch-aligned, half-open tumbling window holding ``ts``."""
    return F.window(ts, duration).end


def window_partials(labelled: DataFrame, time_col: str = "event_ts", duration: str = WINDOW) -> DataFrame:
    """Additive per-(bus, window) partials of labelled events.

    The speed sum is taken over speeds narrowed to 32-bit float, as stored.
    """
    speed = F.col("speed_kmh").cast("float").cast("double")
    return labelled.groupBy("bus_id", window_end(F.col(time_col), duration).alias("window_ts")).agg(
        F.sum(speed).alias("speed_sum"),
        F.count(F.lit(1)).alias("total"),
        _label_count(OVERSPEED).alias("overspeed"),
        _label_count(HARSH_BRAKE).alias("harsh_brake"),
        _label_count(OFF_ROUTE).alias("off_route"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Adds partials that share a (bus, window)."""
    return partials.groupBy("bus_id", "window_ts").agg(
        F.sum("speed_sum").alias("speed_sum"),
        F.sum("total").alias("total"),
        F.sum("overspeed").alias("overspeed"),
        F.sum("harsh_brake").alias("harsh_brake"),
        F.sum("off_route").alias("off_route"),
    )


def finish_window_metrics(partials: DataFrame) -> DataFrame:
    """Window metric rows from complete partials.

    ``avg_speed`` is the double mean rounded to 2 decimals half-even on the exact
    binary value, then stored as float; a NaN speed makes it NaN.
    """
    mean = F.col("speed_sum") / F.col("total")
    return partials.select(
        F.col("bus_id").cast("int").alias("bus_id"),
        "window_ts",
        round_half_even_2(mean).cast("float").alias("avg_speed"),
        F.col("overspeed").cast("int").alias("overspeed_count"),
        F.col("harsh_brake").cast("int").alias("harsh_brake_count"),
        F.col("off_route").cast("int").alias("off_route_count"),
        F.col("total").cast("int").alias("total_events"),
    )


def bus_window_metrics(labelled: DataFrame, time_col: str = "event_ts", duration: str = WINDOW) -> DataFrame:
    """Per bus and 30-second window of event time: mean speed and incident counts."""
    return finish_window_metrics(window_partials(labelled, time_col, duration))


def window_metrics_by_line(labelled: DataFrame, roster: DataFrame) -> DataFrame:
    """Per service line and window: active buses, incidents and unrounded mean speed.

    The roster is joined on bus id; Spark broadcasts it when its measured size is
    under the broadcast threshold and shuffles otherwise, so nothing assumes the
    register stays small. A bus not listed or unassigned falls in the null line.
    """
    lines = roster.select(F.col("bus_id").alias("r_bus_id"), "route_id")
    joined = labelled.join(lines, labelled["bus_id"].cast("bigint") == lines["r_bus_id"], "left")
    return joined.groupBy("route_id", window_end(F.col("event_ts")).alias("window_ts")).agg(
        F.count_distinct("bus_id").alias("buses"),
        F.count(F.lit(1)).alias("total_events"),
        _label_count(OVERSPEED).alias("overspeed_count"),
        _label_count(HARSH_BRAKE).alias("harsh_brake_count"),
        _label_count(OFF_ROUTE).alias("off_route_count"),
        F.avg("speed_kmh").alias("avg_speed"),
    )


def label_counts() -> list[Column]:
    return [
        _label_count(NORMAL).alias("normal"),
        _label_count(OVERSPEED).alias("overspeed"),
        _label_count(HARSH_BRAKE).alias("harsh_brake"),
        _label_count(OFF_ROUTE).alias("off_route"),
    ]


def _window_sql() -> str:
    from fleetpulse.operators.classify import LABELLED_EVENTS_CTE

    return (
        "WITH "
        + LABELLED_EVENTS_CTE
        + """
SELECT bus_id,
       to_timestamp((epoch_us(event_ts) // 30000000 + 1) * 30) AS window_ts,
       CAST(CAST(printf('%.2f', avg(CAST(CAST(speed_kmh AS FLOAT) AS DOUBLE))) AS DOUBLE) AS FLOAT) AS avg_speed,
       CAST(count(*) FILTER (WHERE event_type = 'OVERSPEED') AS INTEGER) AS overspeed_count,
       CAST(count(*) FILTER (WHERE event_type = 'HARSH_BRAKE') AS INTEGER) AS harsh_brake_count,
       CAST(count(*) FILTER (WHERE event_type = 'OFF_ROUTE') AS INTEGER) AS off_route_count,
       CAST(count(*) AS INTEGER) AS total_events
FROM labelled
GROUP BY ALL"""
    )


# The same result as SQL for DuckDB (tables registered as views under their names), used to
# check the job.
BUS_WINDOW_METRICS_SQL = _window_sql()
