"""Winning back rejected messages that lack only a usable driver or next station.

The driver then comes from the bus register and the station from the position, provided one
station alone has it among its valid points. Values that passed are never changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.classify import label_events, position_key
from fleetpulse.operators.parsing import KEY_COLUMNS
from fleetpulse.operators.route import route_valid_points, station_dimension

_KEPT = ["bus_id", "event_ts", "lat", "lon", "speed_kmh", "acceleration_ms2"]


def repair_rejects(outcomes: DataFrame, stations: DataFrame, roster: DataFrame) -> DataFrame:
    """All rejected messages; ``event_type`` is set on the repaired ones and null on the rest.

    ``outcomes`` are those of ``parsing.strict_outcomes``, where a failed field is null. The
    station lookups are bounded by the route document; the register joins by its size.
    """
    rejects = outcomes.where(F.col("reason").isNotNull())
    no_station = F.col("station_id").isNull()
    whole = F.lit(True)
    for name in _KEPT:
        whole = whole & F.col(name).isNotNull()
    rejects = rejects.select(
        *KEY_COLUMNS,
        "value",
        "reason",
        *_KEPT,
        "driver_id",
        F.when(~no_station, F.col("next_station")).alias("next_station"),
        (whole & F.col("driver_id").isNull()).alias("driver_repaired"),
        (whole & no_station).alias("station_repaired"),
        F.when(whole, position_key(F.col("lat"), F.col("lon"))).alias("position"),
    )
    drivers = roster.select(F.col("bus_id").cast("int").alias("bus_id"), F.col("driver_id").alias("listed_driver"))
    points = route_valid_points(stations).groupBy(F.struct("lat_e6", "lon_e6").alias("position"))
    places = points.agg(F.min("station_id").alias("place"), F.count("*").alias("stations")).where("stations = 1")
    found = rejects.join(drivers.where("bus_id IS NOT NULL"), "bus_id", "left")
    found = found.join(F.broadcast(places), "position", "left")
    found = found.withColumn("driver_id", F.when(F.col("driver_repaired"), F.col("listed_driver")).otherwise(F.col("driver_id")))
    found = found.withColumn("next_station", F.when(F.col("station_repaired"), F.col("place")).otherwise(F.col("next_station")))
    dimension = F.broadcast(station_dimension(stations))
    found = found.join(dimension, found["next_station"] == dimension["station_id"], "left")
    repaired = (F.col("driver_repaired") | F.col("station_repaired")) & F.col("driver_id").isNotNull() & F.col("station_id").isNotNull()
    labelled = label_events(found)
    return labelled.select(
        *KEY_COLUMNS,
        "value",
        "reason",
        "bus_id",
        "driver_id",
        "next_station",
        "event_ts",
        F.when(repaired, F.col("event_type")).alias("event_type"),
        "driver_repaired",
        "station_repaired",
    )


def repaired_events(repairs: DataFrame) -> DataFrame:
    """The messages won back, with their new values and label."""
    columns = ["bus_id", "driver_id", "next_station", "event_ts", "event_type", "driver_repaired", "station_repaired"]
    return repairs.where(F.col("event_type").isNotNull()).select(*KEY_COLUMNS, *columns)


def still_rejected(repairs: DataFrame) -> DataFrame:
    """The messages that stay in quarantine, with their first reason."""
    return repairs.where(F.col("event_type").isNull()).select(*KEY_COLUMNS, "value", "reason")
