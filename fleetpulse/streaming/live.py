"""Structured Streaming jobs over the GPS topic.

Every job reads broker records as a stream, applies the same operators as the
batch jobs (strict parse, broadcast station lookup, labelling), and writes
through a sink that is idempotent per micro-batch (see ``sinks``). Jobs run
``availableNow`` by default: drain what is there, commit, stop; pass
``trigger={"processingTime": "10 seconds"}`` to run continuously.

State:

* ``live_monitoring`` keeps no Spark state at all: each micro-batch's status rows
  and window partials go to per-batch logs, resolved on read. Late messages of
  any age still land in their window, and state never grows with time.
* ``stream_window_metrics_event_time`` uses Spark's watermark (10 minutes) so
  window state is bounded; rows behind it are dropped and counted.
* ``stream_current_fleet_state`` and ``stream_label_totals`` keep one state row
  per bus / label.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.operators import classify, envelopes, metrics, parsing, quality, status
from fleetpulse.operators.classify import CLASSIFIED_COLUMNS
from fleetpulse.sources.tables import spread
from fleetpulse.streaming.sinks import BatchLog, run_to_end, start_append_files, start_append_table

REJECT_COLUMNS = [*parsing.KEY_COLUMNS, "value", "reason"]


VERSION_COLUMNS = ["_rank", "broker_ts", "partition", "offset"]


def _versioned(prior: DataFrame | None, logged: DataFrame) -> DataFrame:
    """Prior rows (rank 0) and logged stream rows (rank 1) with their write-order columns."""
    rows = logged.select(*status.STATUS_COLUMNS, "broker_ts", "partition", "offset", F.lit(1).alias("_rank"))
    if prior is not None:
        old = prior.select(
            *status.STATUS_COLUMNS,
            F.lit(None).cast("timestamp").alias("broker_ts"),
            F.lit(None).cast("int").alias("partition"),
            F.lit(None).cast("bigint").alias("offset"),
            F.lit(0).alias("_rank"),
        )
        rows = old.unionByName(rows)
    return rows


def _latest_versions(rows: DataFrame) -> DataFrame:
    """One row per status key, the latest write, keeping its write-order columns."""
    values = F.struct(*[F.col(c) for c in [*status.STATUS_VALUES, *VERSION_COLUMNS]])
    order = F.struct(*[F.col(c) for c in VERSION_COLUMNS])
    picked = rows.groupBy(*status.STATUS_KEY).agg(F.max_by(values, order).alias("v"))
    return picked.select(*status.STATUS_KEY, *[F.col(f"v.{c}").alias(c) for c in [*status.STATUS_VALUES, *VERSION_COLUMNS]])


class WindowPartialsLog(BatchLog):
    """Window metrics as additive partials, one folder per micro-batch and a compacted snapshot."""

    def start_from(self, labelled: DataFrame) -> None:
        """Begin with the metrics of events that no stream will deliver."""
        self.write_snapshot(metrics.window_partials(labelled), -1)

    def rows(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The stored partials: the snapshot and the batches after it, to ``upto`` or all."""
        base, done = self.snapshot(spark)
        if base is not None and not self.exists(spark):
            return base.select(*metrics.PARTIAL_COLUMNS)
        parts = self.read(spark).where(F.col("batch_id") > done)
        if upto is not None:
            parts = parts.where(F.col("batch_id") <= upto)
        parts = parts.select(*metrics.PARTIAL_COLUMNS)
        return parts if base is None else base.select(*parts.columns).unionByName(parts)

    def table(self, spark: SparkSession) -> DataFrame:
        """The window metrics: partials added per bus and window."""
        return metrics.finish_window_metrics(metrics.merge_partials(self.rows(spark)))

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Fold the batches up to ``upto`` into one row per bus and window."""
        if upto > self.snapshot(spark)[1]:
            self.write_snapshot(metrics.merge_partials(self.rows(spark, upto)), upto)


@dataclass
class LiveTables:
    """Where the live job keeps its outputs and checkpoint."""

    root: str
    checkpoint: str = field(init=False)
    quarantine: BatchLog = field(init=False)
    status_log: BatchLog = field(init=False)
    metrics_log: WindowPartialsLog = field(init=False)

    def __post_init__(self):
        self.root = self.root.rstrip("/")
        self.checkpoint = f"{self.root}/_checkpoint"
        self.quarantine = BatchLog(f"{self.root}/quarantine")
        self.status_log = BatchLog(f"{self.root}/status_log")
        self.metrics_log = WindowPartialsLog(f"{self.root}/window_partials")

    def status_versions(self, spark: SparkSession, prior: DataFrame | None, upto: int | None = None) -> DataFrame:
        """The stored status rows, several per key until compacted."""
        base, done = self.status_log.snapshot(spark)
        logged = self.status_log.read(spark).where(F.col("batch_id") > done)
        if upto is not None:
            logged = logged.where(F.col("batch_id") <= upto)
        rows = _versioned(None if base is not None else prior, logged)
        return rows if base is None else base.select(*rows.columns).unionByName(rows)

    def status(self, spark: SparkSession, prior: DataFrame | None) -> DataFrame:
        """The status table: one row per bus and instant, the latest write."""
        return _latest_versions(self.status_versions(spark, prior)).select(*status.STATUS_COLUMNS)

    def window_metrics(self, spark: SparkSession) -> DataFrame:
        return self.metrics_log.table(spark)

    def compact(self, spark: SparkSession, prior: DataFrame | None, upto: int) -> None:
        """Fold the prior table and every batch up to ``upto`` into new base snapshots.

        Later reads start from the snapshots and only the batches after ``upto``,
        so reads stay proportional to the table, not to the stream's history. A
        snapshot is written before it is used and has its own mark, so after a
        compaction that failed half-way the next one completes each of them. The folders
        of folded batches are no longer read and can be removed.
        """
        if upto > self.status_log.snapshot(spark)[1]:
            self.status_log.write_snapshot(_latest_versions(self.status_versions(spark, prior, upto)), upto)
        self.metrics_log.compact(spark, upto)

    def rejects(self, spark: SparkSession) -> DataFrame:
        return self.quarantine.read(spark).select(*REJECT_COLUMNS)


def live_monitoring(
    records: DataFrame,
    station_dim: DataFrame,
    tables: LiveTables,
    trigger: dict | None = None,
    prior: DataFrame | None = None,
    compact_every: int | None = None,
):
    """Start the live job: strict parse, quarantine, labels, status upsert, window partials.

    One parsed and labelled micro-batch feeds all three outputs; it is cached, without
    the stations' points, for the three writes and released after. A failed write raises, which fails the batch, and
    the batch is replayed from the checkpoint. With ``compact_every``, the job folds its tables
    (and the status table ``prior`` it continues) after each so many micro-batches.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        outcomes = parsing.strict_outcomes(envelopes.decode_envelopes(spread(batch)), station_dim)
        outcomes = classify.label_events(outcomes).drop("points", "point_keys").persist()
        try:
            tables.quarantine.write(outcomes.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS), batch_id)
            labelled = parsing.accepted(outcomes)
            tables.status_log.write(status.status_rows(labelled), batch_id)
            tables.metrics_log.write(metrics.window_partials(labelled), batch_id)
        finally:
            outcomes.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            tables.compact(batch.sparkSession, prior, batch_id)

    writer = records.writeStream.foreachBatch(process).option("checkpointLocation", tables.checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def merge_window_metrics(
    records: DataFrame, station_dim: DataFrame, log: WindowPartialsLog, checkpoint: str, trigger: dict | None = None
):
    """Start folding the messages not yet merged into a window metrics table.

    The stream's checkpoint knows what was merged: running it again adds nothing, and messages
    that arrive during a merge are left to the next.
    """

    def partials(batch: DataFrame) -> DataFrame:
        return metrics.window_partials(classify.labelled_events(envelopes.decode_envelopes(batch), station_dim))

    writer = records.writeStream.foreachBatch(log.foreach_batch(partials)).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def labelled_stream(records: DataFrame, station_dim: DataFrame) -> DataFrame:
    """Stream of labelled events (stream-static broadcast join with the route)."""
    return classify.labelled_events(envelopes.decode_envelopes(records), station_dim)


def update_into(agg: DataFrame, log: BatchLog, checkpoint: str, trigger: dict | None):
    """Start writing each micro-batch's changed rows to a log that keeps the latest per key."""
    writer = agg.writeStream.outputMode("update").foreachBatch(log.foreach_batch()).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _window_partial_columns(window_col: str = "window") -> list:
    return [
        "bus_id",
        F.col(f"{window_col}.end").alias("window_ts"),
        "speed_sum",
        "total",
        "overspeed",
        "harsh_brake",
        "off_route",
    ]


def _windowed(labelled: DataFrame, time_col: str) -> DataFrame:
    speed = F.col("speed_kmh").cast("float").cast("double")
    return labelled.groupBy("bus_id", F.window(time_col, metrics.WINDOW)).agg(
        F.sum(speed).alias("speed_sum"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("event_type") == classify.OVERSPEED).alias("overspeed"),
        F.count_if(F.col("event_type") == classify.HARSH_BRAKE).alias("harsh_brake"),
        F.count_if(F.col("event_type") == classify.OFF_ROUTE).alias("off_route"),
    ).select(*_window_partial_columns())


def stream_window_metrics_event_time(
    spark: SparkSession,
    records: DataFrame,
    station_dim: DataFrame,
    root: str,
    delay: str = "10 minutes",
    trigger: dict | None = None,
) -> DataFrame:
    """30-second bus metrics on event time behind a watermark; update mode into a keyed log.

    Another stream over the same records first counts the accepted events of every window.
    What the windows lack of them was dropped behind the watermark; it is stored beside the
    metrics (see ``late_row_drops``). Messages that arrive between the two are counted by the
    windows only, so they never pass for dropped; the next run counts them on both sides.
    ``trigger`` must be one that ends by itself.
    """
    windows, accepted = BatchLog(f"{root}/windows"), BatchLog(f"{root}/accepted")
    labelled = labelled_stream(records, station_dim)
    arrivals = labelled.select("bus_id", "event_ts").writeStream.foreachBatch(
        accepted.foreach_batch(_events_per_window)
    )
    arrivals = arrivals.option("checkpointLocation", f"{root}/_checkpoint_accepted")
    run_to_end(arrivals.trigger(**(trigger or {"availableNow": True})).start())
    agg = _windowed(labelled.withWatermark("event_ts", delay), "event_ts")
    run_to_end(update_into(agg, windows, f"{root}/_checkpoint", trigger))
    partials = windows.latest_per_key(spark, ["bus_id", "window_ts"])
    _dropped_per_window(accepted.read(spark), partials).write.mode("overwrite").parquet(f"{root}/late_rows")
    return metrics.finish_window_metrics(partials)


def _events_per_window(labelled: DataFrame) -> DataFrame:
    window_ts = metrics.window_end(F.col("event_ts"), metrics.WINDOW).alias("window_ts")
    return labelled.groupBy("bus_id", window_ts).agg(F.count(F.lit(1)).alias("events"))


def _dropped_per_window(accepted: DataFrame, partials: DataFrame) -> DataFrame:
    arrived = accepted.groupBy("bus_id", "window_ts").agg(F.sum("events").alias("accepted"))
    counted = partials.select("bus_id", "window_ts", F.col("total").alias("counted"))
    both = arrived.join(counted, ["bus_id", "window_ts"], "left").fillna(0, ["counted"])
    return both.withColumn("dropped", F.col("accepted") - F.col("counted")).where("dropped > 0")


def late_row_drops(spark: SparkSession, root: str) -> DataFrame:
    """Windows that lack events dropped behind the watermark, with each bus's total.

    ``root`` is the folder of a ``stream_window_metrics_event_time`` run.
    """
    late = spark.read.parquet(f"{root}/late_rows")
    return late.withColumn("bus_dropped", F.sum("dropped").over(Window.partitionBy("bus_id")))


def stream_window_metrics_processing_time(
    spark: SparkSession,
    records: DataFrame,
    station_dim: DataFrame,
    root: str,
    trigger: dict | None = None,
    clock: str | None = None,
) -> DataFrame:
    """The original live metrics: 30-second windows of arrival time, labelled by window end.

    The clock is the time at which Spark takes in a message. A replay names a column that
    holds the arrival instead, such as ``broker_ts``, and gives the same windows every time.
    """
    log = BatchLog(f"{root}/windows")
    now = F.col(clock) if clock else F.current_timestamp()
    arrived = labelled_stream(records, station_dim).withColumn("arrived_at", now)
    agg = _windowed(arrived.withWatermark("arrived_at", "0 seconds"), "arrived_at")
    run_to_end(update_into(agg, log, f"{root}/_checkpoint", trigger))
    return metrics.finish_window_metrics(log.latest_per_key(spark, ["bus_id", "window_ts"]))


def stream_current_fleet_state(
    spark: SparkSession,
    records: DataFrame,
    station_dim: DataFrame,
    root: str,
    trigger: dict | None = None,
) -> DataFrame:
    """Each bus's newest status row, kept as one state row per bus."""
    rows = status.status_rows(labelled_stream(records, station_dim))
    version = F.struct("event_ts", "broker_ts", "partition", "offset")
    values = F.struct(*[F.col(c) for c in status.STATUS_COLUMNS[1:]])
    agg = rows.groupBy("bus_id").agg(F.max_by(values, version).alias("v"))
    log = BatchLog(f"{root}/fleet_state")
    run_to_end(update_into(agg, log, f"{root}/_checkpoint", trigger))
    latest = log.latest_per_key(spark, ["bus_id"])
    return latest.select("bus_id", *[F.col(f"v.{c}").alias(c) for c in status.STATUS_COLUMNS[1:]])


def stream_label_totals(
    spark: SparkSession,
    records: DataFrame,
    station_dim: DataFrame,
    root: str,
    trigger: dict | None = None,
) -> DataFrame:
    """Running count per label, rewritten as it changes."""
    agg = labelled_stream(records, station_dim).groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
    log = BatchLog(f"{root}/label_totals")
    run_to_end(update_into(agg, log, f"{root}/_checkpoint", trigger))
    return log.latest_per_key(spark, ["event_type"])


def stream_classified_events(
    spark: SparkSession,
    records: DataFrame,
    station_dim: DataFrame,
    root: str,
    trigger: dict | None = None,
) -> DataFrame:
    """Labelled events appended to a folder of files, each exactly once."""
    out = f"{root}/classified"
    rows = labelled_stream(records, station_dim).select(*CLASSIFIED_COLUMNS)
    run_to_end(start_append_files(rows, out, f"{root}/_checkpoint", trigger))
    return spark.read.parquet(out)


def stream_rejects_quarantine(
    spark: SparkSession,
    records: DataFrame,
    station_dim: DataFrame,
    root: str,
    trigger: dict | None = None,
) -> DataFrame:
    """Refused payloads with their reason, appended to a quarantine folder; the stream goes on."""
    out = f"{root}/quarantine"
    outcomes = parsing.strict_outcomes(envelopes.decode_envelopes(records), station_dim)
    rows = outcomes.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    run_to_end(start_append_files(rows, out, f"{root}/_checkpoint", trigger))
    return spark.read.parquet(out)


def copy_stream(spark: SparkSession, rows: DataFrame, root: str, trigger: dict | None = None) -> DataFrame:
    """Append a stream to a folder (checkpointed) and read back what landed."""
    out = f"{root}/rows"
    run_to_end(start_append_files(rows, out, f"{root}/_checkpoint", trigger))
    return spark.read.parquet(out)


def stream_silver_append(
    spark: SparkSession,
    bronze_stream: DataFrame,
    silver_table: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> DataFrame:
    """Refine bronze into silver incrementally; ``processed_at`` is the micro-batch time."""
    rows = quality.silver_rows(parsing.parse_lenient(bronze_stream))
    run_to_end(start_append_table(rows, silver_table, checkpoint, trigger))
    spark.sql(f"REFRESH TABLE {silver_table}")
    return spark.table(silver_table)
