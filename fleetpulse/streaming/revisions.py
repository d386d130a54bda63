"""Route revisions that take effect while the labelling stream runs.

Revisions are published to a table. The stream reads that table anew for every micro-batch, so
a revision needs no restart. Which revision judges an event follows from the message alone
(see ``classify.version_in_force``), so neither the cut into micro-batches nor a restart matters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.operators import classify, envelopes
from fleetpulse.streaming.sinks import BatchLog

REVISED_COLUMNS = ["topic", "partition", "offset", "bus_id", "event_ts", "route_version", "event_type"]


def publish_revision(
    station_dim: DataFrame,
    table: str,
    version: int,
    announced_at: dt.datetime | None = None,
    valid_from: dt.datetime | None = None,
) -> None:
    """Add a route revision to the table that running streams follow.

    ``announced_at`` is the broker time from which messages know of it; announce a revision
    no earlier than it is published. Without times, a revision has always been in force.
    """
    times = {"announced_at": announced_at, "valid_from": valid_from}
    revision = station_dim.withColumn("version", F.lit(version).cast("int")).withColumns(
        {name: F.lit(time).cast("timestamp") for name, time in times.items()}
    )
    # One file, so that a revision becomes visible as a whole.
    revision.coalesce(1).write.mode("append").parquet(table)


def label_by_revision(
    records: DataFrame, table: str, log: BatchLog, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start labelling a topic, each event by the route revision in force for it."""

    def labelled(batch: DataFrame) -> DataFrame:
        revisions = batch.sparkSession.read.parquet(table)
        events = classify.labelled_by_revision(envelopes.decode_envelopes(batch), revisions)
        return events.select(*REVISED_COLUMNS)

    writer = records.writeStream.foreachBatch(log.foreach_batch(labelled)).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
