"""Gold: route, zone and risk-level metrics of labelled silver events.

Silver carries no label, service line or zone, so ``gold_input`` supplies them:
the label from the route (as the live path would give it), the service line from
the bus register and the zone from the route. Rows that cannot be labelled keep a
null label and count only in the mean and the total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.classify import HARSH_BRAKE, NORMAL, OFF_ROUTE, OVERSPEED, event_type

# Risk level of each label.
RISK_LEVELS = {NORMAL: "LOW", HARSH_BRAKE: "MEDIUM", OVERSPEED: "HIGH", OFF_ROUTE: "HIGH"}

GOLD_INPUT_COLUMNS = [
    "event_id",
    "bus_id",
    "next_station",
    "event_ts",
    "speed_kmh",
    "acceleration_ms2",
    "event_type",
    "route_id",
    "zone",
    "risk_level",
]

GOLD_KEYS = ["route_id", "zone", "risk_level"]
GOLD_COLUMNS = GOLD_KEYS + ["avg_speed", "total_events", "overspeed_events", "harsh_brakes"]


def risk_level(label: Column) -> Column:
    """LOW, MEDIUM or HIGH for a label; null for a null label."""
    (first, first_level), *rest = RISK_LEVELS.items()
    expr = F.when(label == F.lit(first), F.lit(first_level))
    for name, level in rest:
        expr = expr.when(label == F.lit(name), F.lit(level))
    return expr


def gold_input(silver: DataFrame, station_dim: DataFrame, roster: DataFrame) -> DataFrame:
    """Every silver row with label, service line, zone and risk level.

    Station lookup is a broadcast join against the route-sized dimension; the
    register join is left to the planner, which broadcasts it only when its
    measured size allows.
    """
    with_station = silver.join(
        F.broadcast(station_dim), silver["next_station"] == station_dim["station_id"], "left"
    )
    labellable = (
        F.col("station_id").isNotNull() & F.col("speed_kmh").isNotNull() & F.col("acceleration_ms2").isNotNull()
    )
    labelled = with_station.withColumn("event_type", F.when(labellable, event_type()))
    lines = roster.select(F.col("bus_id").alias("r_bus_id"), "route_id")
    joined = labelled.join(lines, labelled["bus_id"].cast("bigint") == lines["r_bus_id"], "left")
    return joined.select(
        "event_id",
        "bus_id",
        "next_station",
        "event_ts",
        "speed_kmh",
        "acceleration_ms2",
        "event_type",
        "route_id",
        "zone",
        risk_level(F.col("event_type")).alias("risk_level"),
    )


def route_metrics(gold_rows: DataFrame, keys: list[str] = GOLD_KEYS) -> DataFrame:
    """Unrounded mean speed, row count, overspeed and harsh-brake counts per key.

    Null keys form groups of their own. Off-route rows count only in the mean and
    total. A partial hash aggregate per task keeps the shuffle to one row per
    group and task.
    """
    return gold_rows.groupBy(*keys).agg(
        F.avg("speed_kmh").alias("avg_speed"),
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("event_type") == F.lit(OVERSPEED)).alias("overspeed_events"),
        F.count_if(F.col("event_type") == F.lit(HARSH_BRAKE)).alias("harsh_brakes"),
    )


def _gold_input_sql() -> str:
    from fleetpulse.operators.parsing import LENIENT_EVENTS_CTE
    from fleetpulse.operators.route import ROUTE_STATIONS_SQL, ROUTE_VALID_POINTS_SQL

    return (
        "WITH "
        + LENIENT_EVENTS_CTE
        + f""", stations AS ({ROUTE_STATIONS_SQL}
), points AS ({ROUTE_VALID_POINTS_SQL}
), silver AS (
    SELECT * FROM lenient
    WHERE event_id IS NOT NULL AND bus_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
      AND event_ts IS NOT NULL AND NOT isnan(lat) AND lat BETWEEN -90 AND 90
      AND NOT isnan(lon) AND lon BETWEEN -180 AND 180 AND speed_kmh IS NOT NULL AND NOT speed_kmh < 0
), labelled AS (
    SELECT s.*, st.zone,
        CASE WHEN st.station_id IS NULL OR s.acceleration_ms2 IS NULL THEN NULL
             WHEN p.station_id IS NULL THEN 'OFF_ROUTE'
             WHEN NOT isnan(s.speed_kmh) AND s.speed_kmh > st.max_speed THEN 'OVERSPEED'
             WHEN NOT isnan(s.acceleration_ms2) AND s.acceleration_ms2 < -3 THEN 'HARSH_BRAKE'
             ELSE 'NORMAL' END AS event_type
    FROM silver s
    LEFT JOIN stations st ON st.station_id = s.next_station
    LEFT JOIN points p ON p.station_id = s.next_station
        AND p.lat_e6 = TRY_CAST(round(s.lat * 1000000) AS BIGINT)
        AND p.lon_e6 = TRY_CAST(round(s.lon * 1000000) AS BIGINT)
)
SELECT l.event_id, l.bus_id, l.next_station, l.event_ts, l.speed_kmh, l.acceleration_ms2, l.event_type,
       r.route_id, l.zone,
       CASE l.event_type WHEN 'NORMAL' THEN 'LOW' WHEN 'HARSH_BRAKE' THEN 'MEDIUM'
                         WHEN 'OVERSPEED' THEN 'HIGH' WHEN 'OFF_ROUTE' THEN 'HIGH' END AS risk_level
FROM labelled l LEFT JOIN fleet_roster r ON r.bus_id = CAST(l.bus_id AS BIGINT)"""
    )


# The same result as SQL for DuckDB (tables registered as views under their names), used to
# check the job.
GOLD_INPUT_SQL = _gold_input_sql()
