"""How far off-route events lay from the corridor.

Distances are compared as chords between points on the unit sphere, which needs no
trigonometry per route point, and only the nearest one is turned into metres.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def _on_sphere(lat: Column, lon: Column) -> Column:
    lat, lon = F.radians(lat), F.radians(lon)
    return F.struct(
        (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")
    )


def corridor_points(stations: DataFrame) -> DataFrame:
    """One row: every valid point of the whole route on the unit sphere, with its lowest station."""
    own = F.struct(F.col("lat").alias("lat"), F.col("lon").alias("lon"))
    points = F.explode(F.concat(F.array(own), F.coalesce(F.col("previous"), F.array())))
    located = stations.select("station_id", points.alias("p")).where("p.lat IS NOT NULL AND p.lon IS NOT NULL")
    distinct = located.groupBy(_on_sphere(F.col("p.lat"), F.col("p.lon")).alias("at")).agg(F.min("station_id").alias("station_id"))
    return distinct.agg(F.collect_list(F.struct("at.x", "at.y", "at.z", "station_id")).alias("corridor"))


def off_route_distance(labelled: DataFrame, stations: DataFrame) -> DataFrame:
    """Per off-route event: the nearest valid point of any station and the metres to it.

    Of equally near points the one of the lowest station counts. Positions that are NaN or
    outside the globe have no distance. The points come with the event's own station, so the
    join is an equality; what is broadcast depends on the route document alone.
    """
    # One copy of the corridor for each station that an event can be heading for.
    lookup = stations.select("station_id", F.lit(0).alias("route")).join(
        corridor_points(stations).withColumn("route", F.lit(0)), "route"
    )
    off_route = labelled.where(~F.col("on_route")).select(
        "topic", "partition", "offset", "bus_id", "next_station", "lat", "lon"
    )
    events = off_route.join(
        F.broadcast(lookup.select(F.col("station_id").alias("next_station"), "corridor")), "next_station"
    )
    # NaN sorts above every number, so it fails both range checks.
    valid = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    events = events.withColumn("at", F.when(valid, _on_sphere(F.col("lat"), F.col("lon"))))

    def squared_chord(point: Column) -> Column:
        return sum((F.col(f"at.{axis}") - point[axis]) * (F.col(f"at.{axis}") - point[axis]) for axis in "xyz")

    ranked = F.transform("corridor", lambda p: F.struct(squared_chord(p).alias("chord2"), p["station_id"].alias("station_id")))
    events = events.withColumn("nearest", F.when(valid, F.array_min(ranked)))
    half_chord = F.sqrt(F.col("nearest.chord2")) / 2
    half_chord = F.when(half_chord > 1, 1.0).otherwise(half_chord)
    return events.select(
        "topic",
        "partition",
        "offset",
        "bus_id",
        "next_station",
        F.col("nearest.station_id").alias("nearest_station_id"),
        (2 * EARTH_RADIUS_M * F.asin(half_chord)).alias("distance_m"),
    )
