"""Labelling accepted events against their next station.

The label is the first rule that holds:

1. ``OFF_ROUTE``  - the position (in whole microdegrees) is none of the next
   station's valid points; other stations' points do not count, NaN never matches;
2. ``OVERSPEED``  - speed strictly above the next station's limit (NaN never is);
3. ``HARSH_BRAKE`` - acceleration strictly below the threshold (-3 by default);
4. ``NORMAL``.

All rules are column expressions over the columns attached by the broadcast
station lookup in ``parsing.strict_outcomes``; labelling adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.numbers import microdegrees
from fleetpulse.operators.parsing import accepted, strict_outcomes
from fleetpulse.operators.route import station_revisions

# The four labels, in rule order; NORMAL is the fallback.
OFF_ROUTE = "OFF_ROUTE"
OVERSPEED = "OVERSPEED"
HARSH_BRAKE = "HARSH_BRAKE"
NORMAL = "NORMAL"
LABELS = (NORMAL, OVERSPEED, HARSH_BRAKE, OFF_ROUTE)

HARSH_BRAKE_THRESHOLD = -3.0

CLASSIFIED_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "bus_id",
    "driver_id",
    "next_station",
    "event_ts",
    "lat",
    "lon",
    "speed_kmh",
    "acceleration_ms2",
    "event_type",
]


def position_key(lat: Column, lon: Column) -> Column:
    return F.struct(microdegrees(lat).alias("lat_e6"), microdegrees(lon).alias("lon_e6"))


def is_on_route(lat: str = "lat", lon: str = "lon", keys: str = "point_keys") -> Column:
    """Position equals one of the next station's valid points at microdegree precision."""
    return F.coalesce(F.array_contains(F.col(keys), position_key(F.col(lat), F.col(lon))), F.lit(False))


def is_overspeed(speed: str = "speed_kmh", limit: str = "max_speed") -> Column:
    """Speed strictly above the limit. Spark orders NaN above every number, so exclude it."""
    s = F.col(speed)
    return F.coalesce((s > F.col(limit)) & ~F.isnan(s), F.lit(False))


def is_harsh_brake(accel: str = "acceleration_ms2", threshold: float = HARSH_BRAKE_THRESHOLD) -> Column:
    """Acceleration strictly below the threshold, in the unit the trackers send."""
    a = F.col(accel)
    return F.coalesce((a < F.lit(threshold)) & ~F.isnan(a), F.lit(False))


def event_type(threshold: float = HARSH_BRAKE_THRESHOLD) -> Column:
    return (
        F.when(~is_on_route(), F.lit(OFF_ROUTE))
        .when(is_overspeed(), F.lit(OVERSPEED))
        .when(is_harsh_brake(threshold=threshold), F.lit(HARSH_BRAKE))
        .otherwise(F.lit(NORMAL))
    )


def label_events(accepted_rows: DataFrame, threshold: float = HARSH_BRAKE_THRESHOLD) -> DataFrame:
    """Adds ``on_route`` and ``event_type`` to accepted rows carrying station columns."""
    return accepted_rows.withColumn("on_route", is_on_route()).withColumn("event_type", event_type(threshold))


def labelled_events(bronze: DataFrame, station_dim: DataFrame, threshold: float = HARSH_BRAKE_THRESHOLD) -> DataFrame:
    """Strict parse, station lookup and labelling of bronze rows, all columns kept."""
    return label_events(accepted(strict_outcomes(bronze, station_dim)), threshold)


def version_in_force(periods: list[tuple]) -> Column:
    """The highest route version announced when the message came in and valid at its event time.

    ``periods`` lists (version, announced_at, valid_from) of every revision; null times mean
    always. A late event from before a change is so judged by the rules of its own time, and
    a message that came in before the announcement is never judged anew.
    """
    version = F.lit(None).cast("int")
    for number, announced_at, valid_from in sorted(periods, key=lambda period: period[0]):
        known = F.lit(True) if announced_at is None else F.col("broker_ts") >= F.lit(announced_at)
        valid = F.lit(True) if valid_from is None else F.col("event_ts") >= F.lit(valid_from)
        version = F.when(known & valid, F.lit(number)).otherwise(version)
    return version


def labelled_by_revision(bronze: DataFrame, revisions: DataFrame) -> DataFrame:
    """Accepted events, each labelled by the route revision in force for it (``route_version``).

    ``revisions`` holds the station dimension of every revision with its ``version``,
    ``announced_at`` and ``valid_from``. Events whose next station that revision lacks are left out.
    """
    periods = revisions.select("version", "announced_at", "valid_from").distinct().collect()
    events = accepted(strict_outcomes(bronze, station_revisions(revisions)))
    events = events.withColumn("route_version", version_in_force(periods))
    events = events.withColumn("_rule", F.try_element_at("rules", F.col("route_version")))
    events = events.where(F.col("_rule").isNotNull()).select("*", "_rule.*")
    return label_events(events).drop("rules", "_rule")


def classify_events(bronze: DataFrame, station_dim: DataFrame) -> DataFrame:
    """Every accepted event with its label."""
    return labelled_events(bronze, station_dim).select(*CLASSIFIED_COLUMNS)


def on_route_events(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("on_route")).select(
        "topic", "partition", "offset", "bus_id", "next_station", "lat", "lon"
    )


def off_route_events(labelled: DataFrame) -> DataFrame:
    return labelled.where(~F.col("on_route")).select(
        "topic", "partition", "offset", "bus_id", "next_station", "lat", "lon"
    )


def overspeed_events(labelled: DataFrame) -> DataFrame:
    """Events above their station's limit whatever their position (off-route ones too)."""
    return labelled.where(is_overspeed()).select(
        "topic",
        "partition",
        "offset",
        "bus_id",
        "next_station",
        "speed_kmh",
        "max_speed",
        (F.col("speed_kmh") - F.col("max_speed")).alias("excess_kmh"),
    )


def harsh_brake_events(labelled: DataFrame, threshold: float = HARSH_BRAKE_THRESHOLD) -> DataFrame:
    """Events braking harder than the threshold whatever their position and speed."""
    return labelled.where(is_harsh_brake(threshold=threshold)).select(
        "topic", "partition", "offset", "bus_id", "event_ts", "acceleration_ms2"
    )


def event_type_totals(labelled: DataFrame) -> DataFrame:
    """All four labels with their counts and share of all labelled events.

    One global aggregate (partial per task, one tiny final merge) unpivoted with
    ``stack``, so labels that never occur still get a zero row.
    """
    counts = labelled.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("event_type") == F.lit(label)).alias(label) for label in LABELS],
    )
    stacked = counts.select(
        "total",
        F.expr(
            "stack(4, "
            + ", ".join(f"'{label}', `{label}`" for label in LABELS)
            + ") as (event_type, events)"
        ),
    )
    return stacked.select(
        "event_type",
        F.col("events").cast("bigint").alias("events"),
        F.when(F.col("total") > 0, F.col("events") / F.col("total")).alias("share"),
    )


# The same results as SQL for DuckDB (tables registered as views under their names), used to
# check the jobs.
def _labelled_cte() -> str:
    from fleetpulse.operators.parsing import strict_outcomes_cte
    from fleetpulse.operators.route import ROUTE_STATIONS_SQL, ROUTE_VALID_POINTS_SQL

    return (
        strict_outcomes_cte(ROUTE_STATIONS_SQL)
        + f""", points AS ({ROUTE_VALID_POINTS_SQL}
), labelled AS (
    SELECT a.*, st.max_speed, st.zone,
        p.station_id IS NOT NULL AS on_route,
        CASE WHEN p.station_id IS NULL THEN 'OFF_ROUTE'
             WHEN NOT isnan(a.speed_kmh) AND a.speed_kmh > st.max_speed THEN 'OVERSPEED'
             WHEN NOT isnan(a.acceleration_ms2) AND a.acceleration_ms2 < -3 THEN 'HARSH_BRAKE'
             ELSE 'NORMAL' END AS event_type
    FROM (SELECT * FROM outcomes WHERE reason IS NULL) a
    JOIN stations st ON st.station_id = a.next_station
    LEFT JOIN points p ON p.station_id = a.next_station
        AND p.lat_e6 = TRY_CAST(round(a.lat * 1000000) AS BIGINT)
        AND p.lon_e6 = TRY_CAST(round(a.lon * 1000000) AS BIGINT)
)"""
    )


LABELLED_EVENTS_CTE = _labelled_cte()

CLASSIFIED_EVENTS_SQL = (
    "WITH "
    + LABELLED_EVENTS_CTE
    + """
SELECT topic, "partition", "offset", bus_id, driver_id, next_station, event_ts, lat, lon,
       speed_kmh, acceleration_ms2, event_type
FROM labelled"""
)

EVENT_TYPE_TOTALS_SQL = (
    "WITH "
    + LABELLED_EVENTS_CTE
    + """, labels AS (
    SELECT * FROM (VALUES ('NORMAL'), ('OVERSPEED'), ('HARSH_BRAKE'), ('OFF_ROUTE')) t(event_type)
)
SELECT l.event_type, count(e.event_type) AS events,
       count(e.event_type) / nullif((SELECT count(*) FROM labelled), 0) AS share
FROM labels l LEFT JOIN labelled e ON e.event_type = l.event_type
GROUP BY l.event_type"""
)


def _labelled_statement(select: str) -> str:
    return "WITH " + LABELLED_EVENTS_CTE + "\n" + select


ON_ROUTE_EVENTS_SQL = _labelled_statement(
    """SELECT topic, "partition", "offset", bus_id, next_station, lat, lon FROM labelled WHERE on_route"""
)

OFF_ROUTE_EVENTS_SQL = _labelled_statement(
    """SELECT topic, "partition", "offset", bus_id, next_station, lat, lon FROM labelled WHERE NOT on_route"""
)

OVERSPEED_EVENTS_SQL = _labelled_statement(
    """SELECT topic, "partition", "offset", bus_id, next_station, speed_kmh, max_speed,
       speed_kmh - max_speed AS excess_kmh
FROM labelled WHERE NOT isnan(speed_kmh) AND speed_kmh > max_speed"""
)

HARSH_BRAKE_EVENTS_SQL = _labelled_statement(
    """SELECT topic, "partition", "offset", bus_id, event_ts, acceleration_ms2
FROM labelled WHERE NOT isnan(acceleration_ms2) AND acceleration_ms2 < -3"""
)

RUNNING_LABEL_TOTALS_SQL = _labelled_statement(
    """SELECT event_type, count(*) AS events FROM labelled GROUP BY event_type"""
)
