"""Declared schemas of the inputs and of the serving tables. Nothing is inferred."""

from pyspark.sql import types as T

# One broker record of the GPS topic, as the topic source delivers it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Bronze: the broker record with key and value decoded to text.
BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

ROUTE_DOC_SCHEMA = T.StructType(
    [
        T.StructField("route_id", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

ROSTER_SCHEMA = T.StructType(
    [
        T.StructField("bus_id", T.LongType()),
        T.StructField("plate", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("depot", T.StringType()),
        T.StructField("driver_id", T.IntegerType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("commissioned", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# The serving status table, keyed by (bus_id, event_ts).
STATUS_SCHEMA = T.StructType(
    [
        T.StructField("bus_id", T.IntegerType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("driver_id", T.IntegerType()),
        T.StructField("lat", T.FloatType()),
        T.StructField("lon", T.FloatType()),
        T.StructField("speed_kmh", T.FloatType()),
        T.StructField("acceleration_ms2", T.FloatType()),
        T.StructField("event_type", T.StringType()),
    ]
)

# Window metrics, keyed by (bus_id, window_ts).
WINDOW_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("bus_id", T.IntegerType()),
        T.StructField("window_ts", T.TimestampType()),
        T.StructField("avg_speed", T.FloatType()),
        T.StructField("overspeed_count", T.IntegerType()),
        T.StructField("harsh_brake_count", T.IntegerType()),
        T.StructField("off_route_count", T.IntegerType()),
        T.StructField("total_events", T.IntegerType()),
    ]
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("route_id", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("risk_level", T.StringType()),
        T.StructField("avg_speed", T.DoubleType()),
        T.StructField("total_events", T.LongType()),
        T.StructField("overspeed_events", T.LongType()),
        T.StructField("harsh_brakes", T.LongType()),
    ]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("bus_id", T.IntegerType()),
        T.StructField("driver_id", T.IntegerType()),
        T.StructField("next_station", T.IntegerType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("speed_kmh", T.DoubleType()),
        T.StructField("acceleration_ms2", T.DoubleType()),
        T.StructField("ingestion_ts", T.TimestampType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("source_topic", T.StringType()),
    ]
)
