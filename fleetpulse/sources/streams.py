"""Streaming readers of the GPS topic.

On a cluster the topic is read from Kafka (``read_envelope_stream(spark,
kafka={...})``). Offline, the same broker records are read from Parquet files
holding the envelope columns; new files are picked up as new offsets. Both give
the same columns, so every downstream operator is source-agnostic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.timefmt import utf8_text
from fleetpulse.sources.schemas import ENVELOPE_SCHEMA
from fleetpulse.sources.tables import table_path


def table_stream_path(base: str, name: str) -> str:
    """Where a stream reads one table of a feed folder, be it a single file or a folder of parts.

    A stream refuses the plain path of a file but takes a pattern, and this one matches only the table.
    """
    return f"{table_path(base, name)[:-1]}[t]"


def read_table_stream(
    spark: SparkSession,
    folder: str,
    schema=ENVELOPE_SCHEMA,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    spread_to: int | None = None,
) -> DataFrame:
    """A folder of Parquet files as a stream, under a declared schema.

    ``file_glob`` picks the files of one table inside a shared folder (for example
    ``bus_messages.parquet``); the file source tracks which files it has served in
    its checkpoint, so a restart resumes where the last run stopped. A replay from
    a few large files reads each micro-batch in as many tasks; ``spread_to`` deals
    the records round-robin over that many tasks before the parse.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(folder)
    return stream.repartition(spread_to) if spread_to else stream


def read_envelope_stream(
    spark: SparkSession,
    folder: str | None = None,
    file_glob: str | None = None,
    kafka: dict | None = None,
    max_files_per_trigger: int | None = None,
    spread_to: int | None = None,
) -> DataFrame:
    """Broker records (key, value, topic, partition, offset, timestamp, timestampType).

    With ``kafka`` options (``kafka.bootstrap.servers``, ``subscribe``, ...) the
    Kafka source is used from the earliest offset unless told otherwise. A topic
    with few partitions would otherwise be read - and parsed - by as few tasks;
    ``minPartitions`` defaults to the cluster's parallelism so offset ranges are
    split across all cores.
    """
    if kafka is not None:
        opts = {
            "startingOffsets": "earliest",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **kafka,
        }
        return spark.readStream.format("kafka").options(**opts).load().select(*ENVELOPE_SCHEMA.names)
    if folder is None:
        raise ValueError("either a folder or kafka options are required")
    return read_table_stream(spark, folder, ENVELOPE_SCHEMA, file_glob, max_files_per_trigger, spread_to)


def read_payload_stream(
    spark: SparkSession,
    folder: str | None = None,
    file_glob: str | None = None,
    kafka: dict | None = None,
    max_files_per_trigger: int | None = None,
    spread_to: int | None = None,
) -> DataFrame:
    """Payload texts as the live path consumes them, with their record coordinates."""
    envelopes = read_envelope_stream(spark, folder, file_glob, kafka, max_files_per_trigger, spread_to)
    return envelopes.select("topic", "partition", "offset", utf8_text(F.col("value")).alias("value"))


# The same results as SQL for DuckDB (tables registered as views under their names), used to
# check the stream readers: every record once, as stored, or as payload text.
ENVELOPE_RECORDS_SQL = """
SELECT "key", "value", topic, "partition", "offset", "timestamp", "timestampType" FROM bus_messages
"""

PAYLOAD_TEXTS_SQL = """
SELECT topic, "partition", "offset", decode("value") AS "value" FROM bus_messages
"""
