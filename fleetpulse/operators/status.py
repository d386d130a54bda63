"""The serving status table: one row per (bus, millisecond), last write wins.

Writes are ordered by the message's broker coordinates (broker time, then
partition, then offset), never by arrival order, so results do not depend on
partitioning or replays. Resolution is a ``max_by`` aggregate on the key with a
map-side partial step (sort-based, as its buffer is a struct): each key holds
only the few messages that share a bus and millisecond.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators.sequences import seconds_between

STATUS_KEY = ["bus_id", "event_ts"]
STATUS_VALUES = ["driver_id", "lat", "lon", "speed_kmh", "acceleration_ms2", "event_type"]
STATUS_COLUMNS = STATUS_KEY + STATUS_VALUES

# Write order of a status row: later broker time, then partition, then offset.
WRITE_ORDER = ["broker_ts", "partition", "offset"]


def status_rows(labelled: DataFrame) -> DataFrame:
    """Serving rows: event time truncated to the millisecond, measures narrowed to float.

    Labels were set on the double values; narrowing happens after. Broker
    coordinates are kept for write ordering.
    """
    return labelled.select(
        "topic",
        "partition",
        "offset",
        "bus_id",
        F.date_trunc("millisecond", F.col("event_ts")).alias("event_ts"),
        "driver_id",
        F.col("lat").cast("float").alias("lat"),
        F.col("lon").cast("float").alias("lon"),
        F.col("speed_kmh").cast("float").alias("speed_kmh"),
        F.col("acceleration_ms2").cast("float").alias("acceleration_ms2"),
        "event_type",
        "broker_ts",
    )


def _values() -> Column:
    return F.struct(*[F.col(c) for c in STATUS_VALUES])


def last_write_wins(rows: DataFrame, order: list[str] = WRITE_ORDER) -> DataFrame:
    """One row per (bus_id, event_ts): the values of the latest write by ``order``."""
    version = F.struct(*[F.col(c) for c in order])
    resolved = rows.groupBy(*STATUS_KEY).agg(F.max_by(_values(), version).alias("v"))
    return resolved.select(*STATUS_KEY, *[F.col(f"v.{c}").alias(c) for c in STATUS_VALUES])


def merge_status(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: every update replaces the target row with its key or is added.

    Both sides are unioned with a precedence rank and resolved per key, a single
    shuffle on the key with map-side combining.
    """
    tagged = target.select(*STATUS_COLUMNS, F.lit(0).alias("_rank")).unionByName(
        updates.select(*STATUS_COLUMNS, F.lit(1).alias("_rank"))
    )
    return last_write_wins(tagged, ["_rank"])


def current_fleet_state(status: DataFrame) -> DataFrame:
    """Each bus's newest status row (max_by per bus, combined map-side)."""
    newest = status.groupBy("bus_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in STATUS_COLUMNS[1:]]), F.col("event_ts")).alias("v")
    )
    return newest.select("bus_id", *[F.col(f"v.{c}").alias(c) for c in STATUS_COLUMNS[1:]])


def recent_status_top_n(status: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest rows of every bus, ranked from newest.

    ``row_number() <= n`` lets Spark insert a partial window-group limit before
    the shuffle, so each task ships at most ``n`` rows per bus.
    """
    newest_first = Window.partitionBy("bus_id").orderBy(F.col("event_ts").desc())
    ranked = status.withColumn("rank", F.row_number().over(newest_first)).where(F.col("rank") <= n)
    return ranked.select("bus_id", "rank", *STATUS_COLUMNS[1:])


def fleet_state_at_time(status: DataFrame, at: dt.datetime) -> DataFrame:
    """Each bus's latest row not after ``at``, with its age in seconds."""
    instant = F.lit(at).cast("timestamp")
    state = current_fleet_state(status.where(F.col("event_ts") <= instant))
    return state.withColumn("age_seconds", seconds_between(instant, F.col("event_ts")))


def status_key_collisions(labelled: DataFrame) -> DataFrame:
    """(bus, millisecond) keys that several messages or distinct instants map to."""
    keyed = labelled.select(
        "bus_id",
        F.date_trunc("millisecond", F.col("event_ts")).alias("key_ts"),
        F.col("event_ts").alias("instant"),
        "event_id",
    )
    return (
        keyed.groupBy("bus_id", "key_ts")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct("instant").alias("distinct_instants"),
            F.count_distinct("event_id").alias("distinct_event_ids"),
        )
        .where(F.col("messages") > 1)
        .select("bus_id", F.col("key_ts").alias("event_ts"), "messages", "distinct_instants", "distinct_event_ids")
    )


def label_changes_vs_prior(prior: DataFrame, resolved: DataFrame) -> DataFrame:
    """Keys present in both the earlier run's table and the new resolution, with both labels.

    Rows of the earlier table that share a key are copies, so one per key is kept.
    """
    old = prior.dropDuplicates(STATUS_KEY).select(*STATUS_KEY, F.col("event_type").alias("prior_event_type"))
    new = resolved.select(*STATUS_KEY, F.col("event_type").alias("new_event_type"))
    joined = old.join(new, on=STATUS_KEY, how="inner")
    return joined.select(
        *STATUS_KEY,
        "prior_event_type",
        "new_event_type",
        (~F.col("prior_event_type").eqNullSafe(F.col("new_event_type"))).alias("changed"),
    )


def _last_write_wins_sql() -> str:
    from fleetpulse.operators.classify import LABELLED_EVENTS_CTE

    return (
        "WITH "
        + LABELLED_EVENTS_CTE
        + """
SELECT bus_id, date_trunc('millisecond', event_ts) AS event_ts, driver_id,
       CAST(lat AS FLOAT) AS lat, CAST(lon AS FLOAT) AS lon, CAST(speed_kmh AS FLOAT) AS speed_kmh,
       CAST(acceleration_ms2 AS FLOAT) AS acceleration_ms2, event_type
FROM labelled
QUALIFY row_number() OVER (
    PARTITION BY bus_id, date_trunc('millisecond', event_ts)
    ORDER BY broker_ts DESC, "partition" DESC, "offset" DESC) = 1"""
    )


# The same result as SQL for DuckDB (tables registered as views under their names), used to
# check the job.
STATUS_LAST_WRITE_WINS_SQL = _last_write_wins_sql()


def status_sql(select: str) -> str:
    """Statements over ``resolved`` (last write per key) and ``upserted`` (merged into the prior table)."""
    from fleetpulse.operators.classify import LABELLED_EVENTS_CTE

    return (
        "WITH "
        + LABELLED_EVENTS_CTE
        + """, status_rows AS (
    SELECT topic, "partition", "offset", bus_id, date_trunc('millisecond', event_ts) AS event_ts, driver_id,
           CAST(lat AS FLOAT) AS lat, CAST(lon AS FLOAT) AS lon, CAST(speed_kmh AS FLOAT) AS speed_kmh,
           CAST(acceleration_ms2 AS FLOAT) AS acceleration_ms2, event_type, broker_ts
    FROM labelled
), resolved AS (
    SELECT bus_id, event_ts, driver_id, lat, lon, speed_kmh, acceleration_ms2, event_type
    FROM status_rows
    QUALIFY row_number() OVER (PARTITION BY bus_id, event_ts
                               ORDER BY broker_ts DESC, "partition" DESC, "offset" DESC) = 1
), upserted AS (
    SELECT * FROM resolved
    UNION ALL
    SELECT p.bus_id, p.event_ts, p.driver_id, p.lat, p.lon, p.speed_kmh, p.acceleration_ms2, p.event_type
    FROM (SELECT DISTINCT * FROM status_prior) p
    ANTI JOIN resolved r ON r.bus_id = p.bus_id AND r.event_ts = p.event_ts
)
"""
        + select
    )


STATUS_ROWS_SQL = status_sql(
    """SELECT topic, "partition", "offset", bus_id, event_ts, driver_id, lat, lon, speed_kmh,
       acceleration_ms2, event_type FROM status_rows"""
)

UPSERT_STATUS_SQL = status_sql("SELECT * FROM upserted")

CURRENT_FLEET_STATE_SQL = status_sql(
    """SELECT * FROM upserted QUALIFY row_number() OVER (PARTITION BY bus_id ORDER BY event_ts DESC) = 1"""
)

RECENT_STATUS_TOP_N_SQL = status_sql(
    """SELECT bus_id, CAST(row_number() OVER (PARTITION BY bus_id ORDER BY event_ts DESC) AS INTEGER) AS "rank",
       event_ts, driver_id, lat, lon, speed_kmh, acceleration_ms2, event_type
FROM upserted QUALIFY "rank" <= 5"""
)

FLEET_STATE_AT_TIME_SQL = status_sql(
    """SELECT *, (epoch_us(TIMESTAMPTZ '2026-03-03 12:00:00+00') - epoch_us(event_ts)) / 1e6 AS age_seconds
FROM upserted WHERE event_ts <= TIMESTAMPTZ '2026-03-03 12:00:00+00'
QUALIFY row_number() OVER (PARTITION BY bus_id ORDER BY event_ts DESC) = 1"""
)

STATUS_KEY_COLLISIONS_SQL = status_sql(
    """SELECT bus_id, date_trunc('millisecond', event_ts) AS event_ts, count(*) AS messages,
       count(DISTINCT event_ts) AS distinct_instants, count(DISTINCT event_id) AS distinct_event_ids
FROM labelled GROUP BY ALL HAVING count(*) > 1"""
)

LABEL_CHANGES_VS_PRIOR_SQL = status_sql(
    """SELECT p.bus_id, p.event_ts, p.event_type AS prior_event_type, r.event_type AS new_event_type,
       p.event_type IS DISTINCT FROM r.event_type AS changed
FROM (SELECT DISTINCT bus_id, event_ts, event_type FROM status_prior) p
JOIN resolved r ON r.bus_id = p.bus_id AND r.event_ts = p.event_ts"""
)

NEWEST_RESOLVED_PER_BUS_SQL = status_sql(
    """SELECT * FROM resolved QUALIFY row_number() OVER (PARTITION BY bus_id ORDER BY event_ts DESC) = 1"""
)
