"""Broker records: decoding to bronze rows and topic-level bookkeeping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.timefmt import utf8_text

BRONZE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def decode_envelopes(messages: DataFrame) -> DataFrame:
    """Bronze rows: key and value as UTF-8 text, broker metadata kept.

    Nothing is trimmed, parsed or dropped; resent payloads stay separate rows.
    A narrow projection, so it fuses into the scan's codegen stage.
    """
    return messages.select(
        utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("value")).alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def partition_offset_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: row count, offset range and gaps, broker time span, keyed share.

    One shuffle on (topic, partition) after a map-side partial aggregate, so the
    exchange carries one row per input split and partition, not per message.
    """
    agg = messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count("key").alias("keyed"),
    )
    return agg.select(
        "topic",
        "partition",
        "messages",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("offset_gaps"),
        "first_ts",
        "last_ts",
        (F.col("keyed") / F.col("messages")).alias("keyed_share"),
    )


# The same results as SQL for DuckDB (tables registered as views under their names), used to check the jobs.
PARTITION_OFFSET_SUMMARY_SQL = """
SELECT topic, "partition",
       count(*) AS messages,
       min("offset") AS min_offset,
       max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS offset_gaps,
       min("timestamp") AS first_ts,
       max("timestamp") AS last_ts,
       count("key") / count(*) AS keyed_share
FROM bus_messages
GROUP BY topic, "partition"
"""

DECODED_ENVELOPES_SQL = """
SELECT decode("key") AS "key", decode("value") AS "value", topic, "partition", "offset", "timestamp"
FROM bus_messages
"""
