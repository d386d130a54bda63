"""Silver validation: which lenient rows the lake keeps, and why others are dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOURCE_TOPIC = "bus_raw_events"

SILVER_COLUMNS = [
    "event_id",
    "bus_id",
    "driver_id",
    "next_station",
    "lat",
    "lon",
    "speed_kmh",
    "acceleration_ms2",
    "ingestion_ts",
    "event_ts",
    "processed_at",
    "source_topic",
]

KEPT = "kept"

# Lenient fields the silver checks read.
CHECKED_FIELDS = ("event_id", "bus_id", "lat", "lon", "event_ts", "speed_kmh")


def _out_of_range(x: Column, bound: float) -> Column:
    return F.isnan(x) | (x < -bound) | (x > bound)


def silver_outcome(prefix: str = "") -> Column:
    """The first failing silver check of a lenient row, or ``kept``.

    Null driver, station, acceleration and ingestion time are allowed; NaN
    coordinates are out of range; a NaN speed passes ``>= 0``. ``prefix`` names
    lenient columns carried under a prefix (``l_`` from a shared parse).
    """

    def c(name: str) -> Column:
        return F.col(prefix + name)

    return (
        F.when(c("event_id").isNull(), F.lit("missing_event_id"))
        .when(c("bus_id").isNull(), F.lit("missing_bus_id"))
        .when(c("lat").isNull(), F.lit("missing_lat"))
        .when(c("lon").isNull(), F.lit("missing_lon"))
        .when(c("event_ts").isNull(), F.lit("missing_event_ts"))
        .when(_out_of_range(c("lat"), 90.0), F.lit("lat_out_of_range"))
        .when(_out_of_range(c("lon"), 180.0), F.lit("lon_out_of_range"))
        .when(c("speed_kmh").isNull() | (c("speed_kmh") < 0), F.lit("bad_speed"))
        .otherwise(F.lit(KEPT))
    )


def is_kept(prefix: str = "") -> Column:
    return silver_outcome(prefix) == F.lit(KEPT)


def silver_rows(lenient: DataFrame, processed_at: Column | None = None, topic: str = SOURCE_TOPIC) -> DataFrame:
    """Lenient rows passing the silver checks, typed and stamped with lineage.

    ``processed_at`` defaults to the query's start time, one value for all rows.
    """
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    return lenient.where(is_kept()).select(
        *SILVER_COLUMNS[:10], stamp.alias("processed_at"), F.lit(topic).alias("source_topic")
    )


def silver_drop_report(lenient: DataFrame) -> DataFrame:
    """Row count per silver outcome: kept, or the first failed check."""
    return lenient.groupBy(silver_outcome().alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))


def _drop_report_sql() -> str:
    from fleetpulse.operators.parsing import LENIENT_EVENTS_CTE

    return (
        "WITH "
        + LENIENT_EVENTS_CTE
        + """
SELECT CASE WHEN event_id IS NULL THEN 'missing_event_id'
            WHEN bus_id IS NULL THEN 'missing_bus_id'
            WHEN lat IS NULL THEN 'missing_lat'
            WHEN lon IS NULL THEN 'missing_lon'
            WHEN event_ts IS NULL THEN 'missing_event_ts'
            WHEN isnan(lat) OR lat < -90 OR lat > 90 THEN 'lat_out_of_range'
            WHEN isnan(lon) OR lon < -180 OR lon > 180 THEN 'lon_out_of_range'
            WHEN speed_kmh IS NULL OR speed_kmh < 0 THEN 'bad_speed'
            ELSE 'kept' END AS outcome,
       count(*) AS "rows"
FROM lenient
GROUP BY ALL"""
    )


# The same result as SQL for DuckDB (tables registered as views under their names), used to
# check the job.
SILVER_DROP_REPORT_SQL = _drop_report_sql()
