"""Sequences of reports: station visits, travel times, headways, incident runs,
derived acceleration. All ordered scans use the sliced helpers in
``sequences`` so a hot bus or a busy station never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.numbers import round_half_even_2
from fleetpulse.operators.classify import (
    HARSH_BRAKE,
    HARSH_BRAKE_THRESHOLD,
    NORMAL,
    OFF_ROUTE,
    OVERSPEED,
    position_key,
)
from fleetpulse.operators.sequences import (
    seconds_between,
    with_previous,
    with_run_start,
    with_running_count,
)

VISIT_GAP_SECONDS = 120.0
MIN_RUN = 3
KMH_PER_MS = 3.6


def station_arrivals(labelled: DataFrame, gap_seconds: float = VISIT_GAP_SECONDS) -> DataFrame:
    """Visits: runs of reports at a station's own position, each within two minutes of the last."""
    at_station = labelled.where(position_key(F.col("lat"), F.col("lon")) == F.col("own_key")).select(
        "bus_id", F.col("next_station").alias("station_id"), "event_ts", "partition", "offset", "topic"
    )
    order = ["event_ts", "topic", "partition", "offset"]
    paired = with_previous(at_station, ["bus_id", "station_id"], order, ["event_ts"], keep_slice=True)
    starts = F.col("prev_event_ts").isNull() | (
        seconds_between(F.col("event_ts"), F.col("prev_event_ts")) > gap_seconds
    )
    runs = with_run_start(paired, ["bus_id", "station_id"], order, starts)
    return runs.groupBy("bus_id", "station_id", "run_start").agg(
        F.min("event_ts").alias("arrived_at"),
        F.max("event_ts").alias("departed_at"),
        F.count(F.lit(1)).alias("reports"),
    ).drop("run_start")


def segment_travel_times(arrivals: DataFrame) -> DataFrame:
    """Travel time from departing one station to arriving at the next, per station pair."""
    paired = with_previous(
        arrivals, ["bus_id"], ["arrived_at", "station_id"], ["station_id", "departed_at"]
    )
    legs = paired.where(F.col("station_id") == F.col("prev_station_id") + 1).select(
        F.col("prev_station_id").alias("from_station"),
        F.col("station_id").alias("to_station"),
        seconds_between(F.col("arrived_at"), F.col("prev_departed_at")).alias("travel"),
    )
    return legs.groupBy("from_station", "to_station").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("travel").alias("mean_seconds"),
        F.min("travel").alias("min_seconds"),
        F.max("travel").alias("max_seconds"),
    )


def headway_by_station(arrivals: DataFrame) -> DataFrame:
    """Seconds between consecutive arrivals of any bus at each station."""
    paired = with_previous(arrivals, ["station_id"], ["arrived_at", "bus_id"], ["arrived_at"])
    headway = seconds_between(F.col("arrived_at"), F.col("prev_arrived_at"))
    agg = paired.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg(headway).alias("mean_headway_seconds"),
        F.max(headway).alias("max_headway_seconds"),
    )
    return agg.where(F.col("visits") >= 2)


def _label_runs(status: DataFrame, label: str, min_rows: int) -> DataFrame:
    flagged = F.col("event_type") == F.lit(label)
    paired = with_previous(status, ["bus_id"], ["event_ts"], ["event_type"], keep_slice=True)
    starts = flagged & ~F.coalesce(F.col("prev_event_type") == F.lit(label), F.lit(False))
    runs = with_run_start(paired, ["bus_id"], ["event_ts"], starts).where(flagged)
    agg = runs.groupBy("bus_id", "run_start").agg(
        F.min("event_ts").alias("start_ts"),
        F.max("event_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("events"),
        F.max("speed_kmh").alias("peak_speed"),
    )
    return agg.where(F.col("events") >= min_rows).drop("run_start")


def overspeed_episodes(status: DataFrame, min_rows: int = MIN_RUN) -> DataFrame:
    """Maximal runs of at least three consecutive speeding status rows of a bus."""
    return _label_runs(status, OVERSPEED, min_rows).select("bus_id", "start_ts", "end_ts", "events", "peak_speed")


def off_route_streaks(status: DataFrame, min_rows: int = MIN_RUN) -> DataFrame:
    """Maximal runs of at least three consecutive off-route status rows of a bus."""
    return _label_runs(status, OFF_ROUTE, min_rows).select("bus_id", "start_ts", "end_ts", "events")


def first_copies(kept_lenient: DataFrame) -> DataFrame:
    """One row per event id: the copy with the smallest broker time, partition, offset."""
    first = F.struct("broker_ts", "partition", "offset")
    cols = ["bus_id", "event_ts", "speed_kmh", "acceleration_ms2"]
    picked = kept_lenient.groupBy("event_id").agg(F.min_by(F.struct(*cols), first).alias("v"))
    return picked.select("event_id", *[F.col(f"v.{c}").alias(c) for c in cols])


def _speed_changes(kept_lenient: DataFrame) -> DataFrame:
    """Each event once, with ``change``: km/h per second since the bus's previous reading.

    The change is null on a first reading, a zero gap or a missing speed.
    """
    events = first_copies(kept_lenient)
    paired = with_previous(events, ["bus_id"], ["event_ts", "event_id"], ["speed_kmh", "event_ts"])
    gap = seconds_between(F.col("event_ts"), F.col("prev_event_ts"))
    change = F.when(gap > 0, (F.col("speed_kmh") - F.col("prev_speed_kmh")) / gap)
    return paired.withColumn("change", change)


def derive_acceleration(kept_lenient: DataFrame, si_units: bool = False) -> DataFrame:
    """Acceleration recomputed from the previous reading of the bus and the real time gap.

    In km/h per second like the feed's field, or in m/s² with ``si_units``; rounded to 2
    decimals half-even on the exact binary value.
    """
    change = F.col("change") / KMH_PER_MS if si_units else F.col("change")
    return _speed_changes(kept_lenient).select(
        "event_id",
        "bus_id",
        "event_ts",
        "speed_kmh",
        round_half_even_2(change).alias("derived_accel"),
        F.col("acceleration_ms2").alias("reported_accel"),
    )


def harsh_brake_si_check(kept_lenient: DataFrame, threshold: float = HARSH_BRAKE_THRESHOLD) -> DataFrame:
    """Events reported as harsh braking, with their true m/s² and whether that is harsh too."""
    reported = F.col("acceleration_ms2")
    harsh = _speed_changes(kept_lenient).where((reported < threshold) & ~F.isnan(reported))
    harsh = harsh.withColumn("accel_si", F.col("change") / KMH_PER_MS)
    return harsh.select(
        "event_id",
        "bus_id",
        "event_ts",
        reported.alias("reported_accel"),
        "accel_si",
        (F.col("accel_si") < threshold).alias("confirmed"),
    )


def bus_trips(arrivals: DataFrame, labelled: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips along the corridor: visits in order until one lies at a lower station than the last.

    Every visit belongs to one trip and trips of a bus never overlap, so an incident belongs
    to the latest trip that began before it, unless that trip had ended.
    """
    order = ["arrived_at", "station_id"]
    visits = with_previous(arrivals, ["bus_id"], order, ["station_id"], keep_slice=True)
    begins = F.col("prev_station_id").isNull() | (F.col("station_id") < F.col("prev_station_id"))
    visits = with_run_start(visits, ["bus_id"], order, begins)
    at = F.struct("arrived_at", "station_id")
    trips = visits.groupBy("bus_id", F.col("run_start").alias("started_at")).agg(
        F.max("arrived_at").alias("ended_at"),
        F.min_by("station_id", at).alias("from_station"),
        F.max_by("station_id", at).alias("to_station"),
        F.size(F.collect_set("station_id")).cast("long").alias("stations"),
    )
    incidents = labelled.where(F.col("event_type") != NORMAL).select("bus_id", F.col("event_ts").alias("ts"), "event_type")
    marks = trips.select("bus_id", F.col("started_at").alias("ts"), F.lit(None).cast("string").alias("event_type"))
    placed = with_run_start(marks.union(incidents), ["bus_id"], ["ts", "event_type"], F.col("event_type").isNull())
    placed = placed.where(F.col("event_type").isNotNull()).withColumnRenamed("run_start", "started_at")
    labels = {"overspeed": OVERSPEED, "harsh_brake": HARSH_BRAKE, "off_route": OFF_ROUTE}
    within = placed.join(trips.select("bus_id", "started_at", "ended_at"), ["bus_id", "started_at"]).where("ts <= ended_at")
    counts = within.groupBy("bus_id", "started_at").agg(
        *[F.count_if(F.col("event_type") == label).alias(name) for name, label in labels.items()]
    )
    last = stations.agg(F.max("station_id").alias("to_station")).withColumn("at_end", F.lit(True))
    complete = (F.col("from_station") == 0) & F.coalesce("at_end", F.lit(False))
    joined = trips.join(last, "to_station", "left").join(counts, ["bus_id", "started_at"], "left")
    return joined.select(
        "bus_id",
        "started_at",
        "ended_at",
        "from_station",
        "to_station",
        "stations",
        complete.alias("complete"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in labels],
    )


def arrival_forecast(arrivals: DataFrame, stations: DataFrame, latest: int = 10) -> DataFrame:
    """Per departure: when the bus reached the next station, and what earlier trips foretold.

    The forecast is the median of the ``latest`` trips over the same stretch, by any bus, that
    had ended when this one departed. Trips are numbered by their end within a stretch, so a
    departure knows the number of the last trip before it and finds that trip's median by
    equality, however busy the stretch.
    """
    order = ["arrived_at", "station_id"]
    legs = with_previous(arrivals, ["bus_id"], order, ["station_id", "arrived_at", "departed_at"])
    finished = (F.col("station_id") == F.col("prev_station_id") + 1) & (F.col("arrived_at") > F.col("prev_departed_at"))
    trips = legs.where(finished).select(
        "bus_id",
        F.col("prev_station_id").alias("station_id"),
        F.col("prev_arrived_at").alias("arrived_at"),
        F.col("arrived_at").alias("next_arrived_at"),
        seconds_between(F.col("arrived_at"), F.col("prev_departed_at")).alias("actual_seconds"),
    )
    terminus = stations.agg(F.max("station_id").alias("station_id"))
    departures = arrivals.join(terminus, "station_id", "left_anti").join(trips, ["bus_id", *order], "left")

    # Each departure stands at its own time and, if it became a trip, again at the trip's end.
    marks = F.array(
        F.struct(F.col("next_arrived_at").alias("at"), F.lit(False).alias("departs")),
        F.struct(F.col("departed_at").alias("at"), F.lit(True).alias("departs")),
    )
    marked = departures.select(
        "bus_id",
        F.col("station_id").alias("from_station"),
        "departed_at",
        "next_arrived_at",
        "actual_seconds",
        F.inline(marks),
    ).where(F.col("at").isNotNull())
    marked = with_running_count(marked, ["from_station"], ["at", "departs", "bus_id"], ~F.col("departs"), "trip")
    ended = marked.where(~F.col("departs"))
    serves = F.explode(F.sequence(F.col("trip"), F.col("trip") + latest - 1)).alias("trip")
    recent = ended.select("from_station", "actual_seconds", serves).groupBy("from_station", "trip").agg(
        F.median("actual_seconds").alias("forecast_seconds"), F.count(F.lit(1)).alias("based_on")
    )
    return marked.where("departs").join(recent, ["from_station", "trip"], "left").select(
        "bus_id",
        "from_station",
        "departed_at",
        "next_arrived_at",
        "actual_seconds",
        "forecast_seconds",
        F.coalesce("based_on", F.lit(0)).alias("based_on"),
    )


def bus_bunching(arrivals: DataFrame, gap_seconds: float = 120.0, min_visits: int = MIN_RUN) -> DataFrame:
    """Buses that follow closely behind the same other bus over at least three visits in a row.

    A visit is bunched when the visit before it at that station is another bus's and at most
    two minutes older; that bus is the leader.
    """
    at_station = ["arrived_at", "bus_id"]
    visits = with_previous(arrivals, ["station_id"], at_station, at_station)
    gap = seconds_between(F.col("arrived_at"), F.col("prev_arrived_at"))
    leader = F.when((F.col("prev_bus_id") != F.col("bus_id")) & (gap <= gap_seconds), F.col("prev_bus_id"))
    visits = visits.select("bus_id", "station_id", "arrived_at", leader.alias("leader_id"), gap.alias("gap"))

    order = ["arrived_at", "station_id"]
    visits = with_previous(visits, ["bus_id"], order, ["leader_id"], keep_slice=True)
    starts = F.col("leader_id").isNotNull() & ~F.col("leader_id").eqNullSafe(F.col("prev_leader_id"))
    runs = with_run_start(visits, ["bus_id"], order, starts).where(F.col("leader_id").isNotNull())
    at = F.struct(*order)
    episodes = runs.groupBy("bus_id", "leader_id", "run_start").agg(
        F.min("arrived_at").alias("started_at"),
        F.min_by("station_id", at).alias("from_station"),
        F.max("arrived_at").alias("ended_at"),
        F.max_by("station_id", at).alias("to_station"),
        F.count(F.lit(1)).alias("visits"),
        F.min("gap").alias("closest_seconds"),
    )
    columns = ["bus_id", "started_at", "from_station", "leader_id", "ended_at", "to_station", "visits", "closest_seconds"]
    return episodes.where(F.col("visits") >= min_visits).select(*columns)


def station_dwell_times(arrivals: DataFrame) -> DataFrame:
    """Per station: visits and how long buses stayed (departure minus arrival of a visit)."""
    dwell = seconds_between(F.col("departed_at"), F.col("arrived_at"))
    return arrivals.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg(dwell).alias("mean_dwell_seconds"),
        F.max(dwell).alias("max_dwell_seconds"),
    )


# The same results as SQL for DuckDB (tables registered as views under their names), used to
# check the jobs. Plain per-key window functions state the sequences directly.
def _runs_sql(label: str, columns: str) -> str:
    from fleetpulse.operators.status import status_sql

    return status_sql(
        f"""SELECT bus_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS events{columns}
FROM (
    SELECT *, sum(CASE WHEN event_type = '{label}' AND coalesce(prev_type, '') <> '{label}' THEN 1 ELSE 0 END)
              OVER (PARTITION BY bus_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS run
    FROM (SELECT *, lag(event_type) OVER (PARTITION BY bus_id ORDER BY event_ts) AS prev_type FROM resolved)
)
WHERE event_type = '{label}'
GROUP BY bus_id, run
HAVING count(*) >= 3"""
    )


OVERSPEED_EPISODES_SQL = _runs_sql("OVERSPEED", ", max(speed_kmh) AS peak_speed")
OFF_ROUTE_STREAKS_SQL = _runs_sql("OFF_ROUTE", "")


def _arrivals_sql() -> str:
    from fleetpulse.operators.classify import LABELLED_EVENTS_CTE

    return (
        "WITH "
        + LABELLED_EVENTS_CTE
        + """, at_station AS (
    SELECT l.bus_id, l.next_station AS station_id, l.event_ts, l.topic, l."partition", l."offset"
    FROM labelled l JOIN points p ON p.station_id = l.next_station AND p.is_station
        AND p.lat_e6 = TRY_CAST(round(l.lat * 1000000) AS BIGINT)
        AND p.lon_e6 = TRY_CAST(round(l.lon * 1000000) AS BIGINT)
), gaps AS (
    SELECT *, epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) AS gap_us
    FROM at_station
    WINDOW w AS (PARTITION BY bus_id, station_id ORDER BY event_ts, topic, "partition", "offset")
), visits AS (
    SELECT *, sum(CASE WHEN gap_us IS NULL OR gap_us > 120000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY bus_id, station_id ORDER BY event_ts, topic, "partition", "offset"
                    ROWS UNBOUNDED PRECEDING) AS visit
    FROM gaps
)
SELECT bus_id, station_id, min(event_ts) AS arrived_at, max(event_ts) AS departed_at, count(*) AS reports
FROM visits GROUP BY bus_id, station_id, visit"""
    )


STATION_ARRIVALS_SQL = _arrivals_sql()


def _derived_acceleration_sql() -> str:
    from fleetpulse.operators.parsing import LENIENT_EVENTS_CTE

    return (
        "WITH "
        + LENIENT_EVENTS_CTE
        + """, kept AS (
    SELECT * FROM lenient
    WHERE event_id IS NOT NULL AND bus_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
      AND event_ts IS NOT NULL AND NOT isnan(lat) AND lat BETWEEN -90 AND 90
      AND NOT isnan(lon) AND lon BETWEEN -180 AND 180 AND speed_kmh IS NOT NULL AND NOT speed_kmh < 0
), firsts AS (
    SELECT * FROM kept
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY broker_ts, "partition", "offset") = 1
), paired AS (
    SELECT *, lag(speed_kmh) OVER w AS prev_speed, lag(event_ts) OVER w AS prev_ts
    FROM firsts WINDOW w AS (PARTITION BY bus_id ORDER BY event_ts, event_id)
)
SELECT event_id, bus_id, event_ts, speed_kmh,
       CASE WHEN prev_ts IS NOT NULL AND epoch_us(event_ts) > epoch_us(prev_ts)
                 AND speed_kmh IS NOT NULL AND prev_speed IS NOT NULL
            THEN CAST(printf('%.2f', (speed_kmh - prev_speed) / ((epoch_us(event_ts) - epoch_us(prev_ts)) / 1e6)) AS DOUBLE)
       END AS derived_accel,
       acceleration_ms2 AS reported_accel
FROM paired"""
    )


DERIVED_ACCELERATION_SQL = _derived_acceleration_sql()
