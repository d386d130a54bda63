"""The serving status table, maintained by merging new rows into what exists.

The table is partitioned by UTC event date. An upsert reads only the partitions its updates
touch, resolves each key (updates win), and rewrites just those partitions with dynamic
partition overwrite. The merged rows are checkpointed first, which cuts the lineage back to
the partitions being replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.functions.timefmt import utc_date
from fleetpulse.operators import status
from fleetpulse.session import stored
from fleetpulse.sources.schemas import STATUS_SCHEMA

STATUS_PARTITION = "event_date"
DATED_STATUS_SCHEMA = T.StructType(STATUS_SCHEMA.fields + [T.StructField(STATUS_PARTITION, T.DateType())])


def _dated(df: DataFrame) -> DataFrame:
    return df.select(*status.STATUS_COLUMNS).withColumn(STATUS_PARTITION, utc_date(F.col("event_ts")))


def create_status_table(rows: DataFrame, path: str) -> None:
    """Write an initial status table (one row per key) partitioned by event date."""
    _dated(status.last_write_wins(rows.withColumn("_rank", F.lit(0)), ["_rank"])).write.mode(
        "errorifexists"
    ).partitionBy(STATUS_PARTITION).parquet(path)


def read_status_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DATED_STATUS_SCHEMA).parquet(path).select(
        *status.STATUS_COLUMNS
    )


def upsert_status_table(spark: SparkSession, path: str, updates: DataFrame) -> None:
    """Merge status rows into the table by (bus_id, event_ts); updates replace existing rows."""
    # Read twice below: for the days it touches and for the merge.
    dated = stored(_dated(updates), "status-updates")
    # One value per UTC day the updates cover: a bounded list that prunes the scan to those partitions.
    touched = [r[STATUS_PARTITION] for r in dated.select(STATUS_PARTITION).distinct().collect()]
    table = spark.read.schema(DATED_STATUS_SCHEMA).parquet(path)
    existing = table.where(F.col(STATUS_PARTITION).isin(touched))
    merged = _dated(status.merge_status(existing, dated)).checkpoint(eager=True)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        STATUS_PARTITION
    ).parquet(path)
