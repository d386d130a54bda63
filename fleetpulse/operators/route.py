"""The route dimension: stations, their limits and their valid positions.

A route is one JSON document whose array position is the station id. Everything
here derives from that single document, so its size is bounded by the document
and it is safe to broadcast to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.numbers import microdegrees

ROUTE_BODY_SCHEMA = (
    "array<struct<name:string,lat:double,lon:double,"
    "previous:array<struct<lat:double,lon:double>>,"
    "max_speed:double,avg_speed:double,zone:string>>"
)

STATION_COLUMNS = ["station_id", "name", "lat", "lon", "previous", "max_speed", "avg_speed", "zone"]


def load_route(route_docs: DataFrame) -> DataFrame:
    """One row per station of the latest route revision; array position is ``station_id``."""
    latest = route_docs.groupBy().agg(F.max_by("body", "version").alias("body"))
    exploded = latest.select(F.posexplode(F.from_json("body", ROUTE_BODY_SCHEMA)).alias("pos", "s"))
    return exploded.select(
        F.col("pos").cast("int").alias("station_id"),
        F.col("s.name").alias("name"),
        F.col("s.lat").alias("lat"),
        F.col("s.lon").alias("lon"),
        F.col("s.previous").alias("previous"),
        F.col("s.max_speed").alias("max_speed"),
        F.col("s.avg_speed").alias("avg_speed"),
        F.col("s.zone").alias("zone"),
    )


def _key(lat: Column, lon: Column) -> Column:
    return F.struct(microdegrees(lat).alias("lat_e6"), microdegrees(lon).alias("lon_e6"))


def station_dimension(stations: DataFrame) -> DataFrame:
    """Per station: name, limit, zone, its points and their microdegree match keys.

    ``point_keys`` holds the station's own key and those of its approach points,
    de-duplicated; ``own_key`` is the station's own position. Computed once on the
    dimension instead of once per event.
    """
    previous = F.coalesce(F.col("previous"), F.array())
    points = F.concat(F.array(F.struct(F.col("lat").alias("lat"), F.col("lon").alias("lon"))), previous)
    own = _key(F.col("lat"), F.col("lon"))
    keys = F.array_distinct(
        F.concat(F.array(own), F.transform(previous, lambda pt: _key(pt["lat"], pt["lon"])))
    )
    return stations.select(
        "station_id",
        F.col("name").alias("station_name"),
        "max_speed",
        "zone",
        points.alias("points"),
        keys.alias("point_keys"),
        own.alias("own_key"),
    )


def station_revisions(revisions: DataFrame) -> DataFrame:
    """One row per station of any revision, with its limit and points under each ``version``.

    ``revisions`` holds the station dimension of every revision, each row with its ``version``.
    """
    rule = F.struct("version", F.struct("max_speed", "point_keys"))
    return revisions.groupBy("station_id").agg(F.map_from_entries(F.collect_list(rule)).alias("rules"))


def route_valid_points(stations: DataFrame) -> DataFrame:
    """Each station's valid positions as microdegree keys, one row per distinct key."""
    previous = F.coalesce(F.col("previous"), F.array())
    tagged = F.concat(
        F.array(F.struct(F.col("lat").alias("lat"), F.col("lon").alias("lon"), F.lit(True).alias("own"))),
        F.transform(previous, lambda pt: F.struct(pt["lat"].alias("lat"), pt["lon"].alias("lon"), F.lit(False).alias("own"))),
    )
    exploded = stations.select("station_id", F.explode(tagged).alias("pt"))
    keyed = exploded.select(
        "station_id",
        microdegrees(F.col("pt.lat")).alias("lat_e6"),
        microdegrees(F.col("pt.lon")).alias("lon_e6"),
        F.col("pt.own").alias("own"),
    )
    return keyed.groupBy("station_id", "lat_e6", "lon_e6").agg(F.bool_or("own").alias("is_station"))


def attach_station(accepted_rows: DataFrame) -> DataFrame:
    """Accepted rows with their next station's name, limit and unrounded points.

    Expects the output of ``parsing.strict_outcomes`` filtered to accepted rows,
    which already carries the station columns from its broadcast lookup.
    """
    return accepted_rows.select(
        "topic", "partition", "offset", "bus_id", "next_station", "station_name", "max_speed", "points"
    )


# The same results as SQL for DuckDB (tables registered as views under their names), used to check the jobs.
ROUTE_STATIONS_SQL = """
WITH latest AS (
    SELECT body FROM route_docs ORDER BY version DESC LIMIT 1
), parsed AS (
    SELECT from_json(body, '[{"name":"VARCHAR","lat":"DOUBLE","lon":"DOUBLE",
        "previous":[{"lat":"DOUBLE","lon":"DOUBLE"}],"max_speed":"DOUBLE",
        "avg_speed":"DOUBLE","zone":"VARCHAR"}]') AS stations
    FROM latest
), numbered AS (
    SELECT CAST(generate_subscripts(stations, 1) - 1 AS INTEGER) AS station_id, unnest(stations) AS s
    FROM parsed
)
SELECT station_id, s.name AS name, s.lat AS lat, s.lon AS lon, s.previous AS previous,
       s.max_speed AS max_speed, s.avg_speed AS avg_speed, s.zone AS zone
FROM numbered
"""

ROUTE_VALID_POINTS_SQL = """
WITH stations AS (""" + ROUTE_STATIONS_SQL + """
), points AS (
    SELECT station_id, lat, lon, TRUE AS own FROM stations
    UNION ALL
    SELECT station_id, p.lat, p.lon, FALSE AS own
    FROM (SELECT station_id, unnest(previous) AS p FROM stations)
)
SELECT station_id,
       CAST(round(lat * 1000000) AS BIGINT) AS lat_e6,
       CAST(round(lon * 1000000) AS BIGINT) AS lon_e6,
       bool_or(own) AS is_station
FROM points
GROUP BY ALL
"""
