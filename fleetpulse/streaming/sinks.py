"""Streaming sinks with exactly-once results across replays and restarts.

* ``start_append_files`` / ``start_append_table`` use Spark's file sink, whose
  commit log makes every micro-batch land once even when it is replayed.
* ``BatchLog`` is a keyed table kept as a log of micro-batches. ``foreachBatch``
  writes batch ``N`` into its own folder ``batch_id=N`` with overwrite, so a
  replayed batch (same id, same rows after a restart from the checkpoint)
  rewrites the same folder instead of adding rows. Readers resolve the log per
  key: by batch order (``latest_per_key``) or by adding partial aggregates
  (``metrics.merge_partials``). Writes are O(batch), never O(table), and a
  failed write raises inside ``foreachBatch``, which fails the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.session import path_exists

BATCH_COLUMN = "batch_id"


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, output_mode: str = "append"):
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True}))


def start_append_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append each micro-batch to a folder of Parquet files."""
    w = _writer(df, checkpoint, trigger).format("parquet").option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.start()


def start_append_table(df: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each micro-batch to an existing catalog table."""
    return _writer(df, checkpoint, trigger).toTable(table)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to drain its input; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


class BatchLog:
    """A keyed table stored as one overwrite-idempotent folder per micro-batch."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.batch_path(batch_id))

    def foreach_batch(self, transform: Callable[[DataFrame], DataFrame] | None = None):
        """A ``foreachBatch`` function writing (optionally transformed) batches to the log."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            self.write(transform(batch) if transform else batch, batch_id)

        return write_batch

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.path)

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        """All batches, with their ``batch_id`` partition column."""
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path)

    def newest(self, spark: SparkSession) -> int:
        """The number of the last batch written (-1 if none)."""
        last = self.read(spark).agg(F.max(BATCH_COLUMN)).first()[0] if self.exists(spark) else None
        return -1 if last is None else last

    def snapshot(self, spark: SparkSession) -> tuple[DataFrame | None, int]:
        """The newest compacted snapshot and the last batch it covers (-1 if none)."""
        if not path_exists(spark, f"{self.path}_base"):
            return None, -1
        marks = spark.read.parquet(f"{self.path}_base").select("upto").distinct().collect()
        upto = max(r["upto"] for r in marks)
        return spark.read.parquet(f"{self.path}_base/upto={upto}"), upto

    def write_snapshot(self, rows: DataFrame, upto: int) -> None:
        """Store what the batches up to ``upto`` amount to; readers use it once it is complete."""
        rows.write.mode("overwrite").parquet(f"{self.path}_base/upto={upto}")

    def _with_base(self, spark: SparkSession, schema=None) -> DataFrame:
        base, upto = self.snapshot(spark)
        log = self.read(spark, schema).where(F.col(BATCH_COLUMN) > upto)
        return log if base is None else base.select(*log.columns).unionByName(log)

    def latest_per_key(self, spark: SparkSession, keys: Sequence[str], schema=None) -> DataFrame:
        """Per key, the row from the latest batch (update-mode aggregates resolve this way).

        Reads the compacted snapshot (if any) plus the batches after it; ``max_by``
        per key with a map-side partial step.
        """
        log = self._with_base(spark, schema)
        values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
        picked = log.groupBy(*keys).agg(F.max_by(F.struct(*values, F.col(BATCH_COLUMN)), F.col(BATCH_COLUMN)).alias("v"))
        return picked.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])

    def compact_latest(self, spark: SparkSession, keys: Sequence[str], upto: int) -> None:
        """Fold batches up to ``upto`` into a snapshot holding each key's latest row.

        The snapshot keeps each row's batch id, so later batches still win; it is
        visible only once fully written.
        """
        _, done = self.snapshot(spark)
        if upto <= done:
            return
        log = self._with_base(spark).where(F.col(BATCH_COLUMN) <= upto)
        values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
        picked = log.groupBy(*keys).agg(F.max_by(F.struct(*values, F.col(BATCH_COLUMN)), F.col(BATCH_COLUMN)).alias("v"))
        snapshot = picked.select(*keys, *[F.col(f"v.{c}").alias(c) for c in [*values, BATCH_COLUMN]])
        self.write_snapshot(snapshot, upto)

