"""Fleet, bus, driver and station summaries of labelled events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.timefmt import utc_date, utc_floor
from fleetpulse.operators.classify import NORMAL, OFF_ROUTE, is_overspeed
from fleetpulse.operators.metrics import label_counts

QUANTILE_ACCURACY = 10_000  # rank error at most n / 10,000
DISTINCT_RSD = 0.01  # HyperLogLog++ relative standard deviation


def _incidents():
    return F.col("overspeed") + F.col("harsh_brake") + F.col("off_route")


def hourly_fleet_metrics(labelled: DataFrame) -> DataFrame:
    """Per UTC hour of event time: buses reporting, events and events per label."""
    return labelled.groupBy(utc_floor(F.col("event_ts"), 3600).alias("hour_start")).agg(
        F.count_distinct("bus_id").alias("active_buses"),
        F.count(F.lit(1)).alias("events"),
        *label_counts(),
    )


def hourly_restatements(labelled: DataFrame) -> DataFrame:
    """Hours of event time whose figures changed after they closed: first and final counts.

    A row is late when its message reached the broker after its hour had ended. Buses are
    counted from one row per hour and bus, so a busy hour is added up before it is shuffled.
    """
    hour = utc_floor(F.col("event_ts"), 3600)
    on_time = F.col("broker_ts") < F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
    incident = F.col("event_type") != NORMAL
    per_bus = labelled.withColumn("hour_start", hour).groupBy("hour_start", "bus_id").agg(
        F.count_if(on_time).alias("events_first"),
        F.count(F.lit(1)).alias("events_final"),
        F.count_if(on_time & incident).alias("incidents_first"),
        F.count_if(incident).alias("incidents_final"),
        F.max("broker_ts").alias("final_at"),
    )
    counts = ["events_first", "events_final", "incidents_first", "incidents_final"]
    hours = per_bus.groupBy("hour_start").agg(
        *[F.sum(name).alias(name) for name in counts],
        F.count_if(F.col("events_first") > 0).alias("buses_first"),
        F.count(F.lit(1)).alias("buses_final"),
        F.max("final_at").alias("final_at"),
    )
    return hours.where(F.col("events_first") < F.col("events_final"))


def bus_daily_summary(labelled: DataFrame) -> DataFrame:
    """Per bus and UTC day: events, first/last report, speed figures, incident counts."""
    speed = F.when(~F.isnan("speed_kmh"), F.col("speed_kmh"))
    counts = label_counts()
    return labelled.groupBy("bus_id", utc_date(F.col("event_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        F.avg(speed).alias("mean_speed"),
        F.max(speed).alias("max_speed"),
        counts[1],
        counts[2],
        counts[3],
    )


def driver_incident_summary(labelled: DataFrame) -> DataFrame:
    """Per reported driver: events, buses driven, incident counts and incident rate."""
    counts = label_counts()
    agg = labelled.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("bus_id").alias("buses"),
        counts[1],
        counts[2],
        counts[3],
    )
    return agg.withColumn("incident_rate", _incidents() / F.col("events"))


def driver_risk_top_k(summary: DataFrame, k: int = 10, min_events: int = 100) -> DataFrame:
    """The ``k`` drivers with the highest incident rate among those with enough events."""
    order = [F.col("incident_rate").desc(), F.col("events").desc(), F.col("driver_id").asc()]
    best = summary.where(F.col("events") >= min_events).orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "driver_id",
        "events",
        _incidents().alias("incidents"),
        "incident_rate",
    )


def station_incident_hotspots(labelled: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station (all of them): events approaching it and their labels.

    Events are reduced to one row per station before meeting the station list,
    so the join is between two route-sized tables.
    """
    per_station = labelled.groupBy(F.col("next_station").alias("station_id")).agg(
        F.count(F.lit(1)).alias("events"), *label_counts()
    )
    joined = stations.select("station_id", F.col("name").alias("station_name"), "zone").join(
        per_station, on="station_id", how="left"
    )
    filled = joined.select(
        "station_id",
        "station_name",
        "zone",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("events", "normal", "overspeed", "harsh_brake", "off_route")],
    )
    return filled.withColumn(
        "incident_share", F.when(F.col("events") > 0, _incidents() / F.col("events"))
    )


def station_limit_compliance(labelled: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station: on-route events approaching it and the share above its limit."""
    per_station = (
        labelled.where(F.col("on_route"))
        .groupBy(F.col("next_station").alias("station_id"))
        .agg(
            F.count(F.lit(1)).alias("on_route_events"),
            F.count_if(is_overspeed()).alias("overspeed_events"),
        )
    )
    joined = stations.select("station_id", F.col("name").alias("station_name"), "max_speed").join(
        per_station, on="station_id", how="left"
    )
    on = F.coalesce(F.col("on_route_events"), F.lit(0)).cast("bigint")
    over = F.coalesce(F.col("overspeed_events"), F.lit(0)).cast("bigint")
    return joined.select(
        "station_id",
        "station_name",
        "max_speed",
        on.alias("on_route_events"),
        over.alias("overspeed_events"),
        F.when(on > 0, over / on).alias("overspeed_share"),
    )


def approx_active_buses_by_hour(accepted_rows: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC hour: exact message count and a HyperLogLog++ estimate of distinct buses."""
    return accepted_rows.groupBy(utc_floor(F.col("event_ts"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("bus_id", rsd).alias("approx_buses"),
    )


def approx_speed_quantiles_by_station(labelled: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50/p85/p95 of on-route, non-NaN speeds approaching each station."""
    rows = labelled.where((F.col("event_type") != F.lit(OFF_ROUTE)) & ~F.isnan("speed_kmh"))
    agg = rows.groupBy(F.col("next_station").alias("station_id")).agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("speed_kmh", [0.5, 0.85, 0.95], accuracy).alias("q"),
    )
    return agg.select(
        "station_id",
        "events",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p85"),
        F.col("q")[2].alias("p95"),
    )



def zone_incident_rates(labelled: DataFrame) -> DataFrame:
    """Per route zone of the next station: events, labels and incident rate.

    The zone comes with the broadcast station lookup, so this is one map-side
    combined aggregation; stations without a zone form the null zone.
    """
    agg = labelled.groupBy("zone").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("bus_id").alias("buses"),
        *label_counts(),
    )
    return agg.withColumn("incident_rate", _incidents() / F.col("events"))


def _labelled_sql(select: str) -> str:
    from fleetpulse.operators.classify import LABELLED_EVENTS_CTE

    return "WITH " + LABELLED_EVENTS_CTE + "\n" + select


_LABEL_COUNTS_SQL = """count(*) FILTER (WHERE event_type = 'OVERSPEED') AS overspeed,
       count(*) FILTER (WHERE event_type = 'HARSH_BRAKE') AS harsh_brake,
       count(*) FILTER (WHERE event_type = 'OFF_ROUTE') AS off_route"""

# The same results as SQL for DuckDB (tables registered as views under their names), used to
# check the jobs.
HOURLY_FLEET_METRICS_SQL = _labelled_sql(
    f"""SELECT to_timestamp(epoch_us(event_ts) // 3600000000 * 3600) AS hour_start,
       count(DISTINCT bus_id) AS active_buses, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'NORMAL') AS normal,
       {_LABEL_COUNTS_SQL}
FROM labelled GROUP BY ALL"""
)

DRIVER_INCIDENT_SUMMARY_SQL = _labelled_sql(
    f"""SELECT driver_id, count(*) AS events, count(DISTINCT bus_id) AS buses,
       {_LABEL_COUNTS_SQL},
       count(*) FILTER (WHERE event_type <> 'NORMAL') / count(*) AS incident_rate
FROM labelled GROUP BY driver_id"""
)

STATION_INCIDENT_HOTSPOTS_SQL = _labelled_sql(
    f"""SELECT s.station_id, s.name AS station_name, s.zone,
       count(e.event_type) AS events,
       count(*) FILTER (WHERE e.event_type = 'NORMAL') AS normal,
       count(*) FILTER (WHERE e.event_type = 'OVERSPEED') AS overspeed,
       count(*) FILTER (WHERE e.event_type = 'HARSH_BRAKE') AS harsh_brake,
       count(*) FILTER (WHERE e.event_type = 'OFF_ROUTE') AS off_route,
       count(*) FILTER (WHERE e.event_type <> 'NORMAL') / nullif(count(e.event_type), 0) AS incident_share
FROM stations s LEFT JOIN labelled e ON e.next_station = s.station_id
GROUP BY s.station_id, s.name, s.zone"""
)

DRIVER_RISK_TOP_K_SQL = _labelled_sql(
    """SELECT CAST(row_number() OVER (ORDER BY incident_rate DESC, events DESC, driver_id) AS INTEGER) AS "rank",
       driver_id, events, incidents, incident_rate
FROM (
    SELECT driver_id, count(*) AS events, count(*) FILTER (WHERE event_type <> 'NORMAL') AS incidents,
           count(*) FILTER (WHERE event_type <> 'NORMAL') / count(*) AS incident_rate
    FROM labelled GROUP BY driver_id HAVING count(*) >= 100
)
QUALIFY "rank" <= 10"""
)

STATION_LIMIT_COMPLIANCE_SQL = _labelled_sql(
    """SELECT s.station_id, s.name AS station_name, s.max_speed,
       count(e.event_type) AS on_route_events,
       count(*) FILTER (WHERE NOT isnan(e.speed_kmh) AND e.speed_kmh > s.max_speed) AS overspeed_events,
       count(*) FILTER (WHERE NOT isnan(e.speed_kmh) AND e.speed_kmh > s.max_speed)
           / nullif(count(e.event_type), 0) AS overspeed_share
FROM stations s LEFT JOIN labelled e ON e.next_station = s.station_id AND e.on_route
GROUP BY s.station_id, s.name, s.max_speed"""
)

ZONE_INCIDENT_RATES_SQL = _labelled_sql(
    """SELECT zone, count(*) AS events, count(DISTINCT bus_id) AS buses,
       count(*) FILTER (WHERE event_type = 'NORMAL') AS normal,
       """
    + _LABEL_COUNTS_SQL
    + """,
       count(*) FILTER (WHERE event_type <> 'NORMAL') / count(*) AS incident_rate
FROM labelled GROUP BY zone"""
)
