"""Catalog tables in Parquet: creation, atomic replacement and partition overwrite.

On a cluster with a table format (Iceberg, Delta) the same jobs would use
``writeTo(...).createOrReplace()`` / ``overwritePartitions()``. With plain Parquet
in the session catalog:

* ``replace_table`` writes the new content into a fresh version folder and then
  points the table at it with one ``ALTER TABLE ... SET LOCATION``. Readers see
  the old or the new version, never a half-written one, and a failed write
  leaves the table untouched.
* ``overwrite_partitions`` replaces only the partitions present in the new data
  (dynamic partition overwrite); the others keep their files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _quote(path: str) -> str:
    return path.replace("'", "\\'")


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """``CREATE NAMESPACE IF NOT EXISTS``."""
    where = f" LOCATION '{_quote(location)}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}{where}")


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str | None = None,
    partition_by: tuple[str, ...] = (),
) -> None:
    """``CREATE TABLE IF NOT EXISTS ... USING parquet`` with exactly ``schema``'s columns."""
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    where = f" LOCATION '{_quote(location)}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl_columns(schema)}) USING parquet{parts}{where}")


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def replace_table(spark: SparkSession, df: DataFrame, name: str, root: str) -> str:
    """Atomically replace a table's whole content with ``df``.

    The table must exist; its columns are matched by name. Returns the new
    version folder.
    """
    columns = spark.table(name).columns
    version = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    df.select(*columns).write.mode("errorifexists").parquet(version)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{_quote(version)}'")
    spark.sql(f"REFRESH TABLE {name}")
    return version


PARTITION_OVERWRITE_CONF = "spark.sql.sources.partitionOverwriteMode"


def overwrite_partitions(df: DataFrame, name: str) -> None:
    """Replace the partitions of ``name`` present in ``df``; keep all others.

    Catalog inserts take the overwrite mode from the session, so dynamic mode is
    switched on for this write only and the previous setting restored after.
    """
    spark = df.sparkSession
    columns = spark.table(name).columns
    previous = spark.conf.get(PARTITION_OVERWRITE_CONF)
    spark.conf.set(PARTITION_OVERWRITE_CONF, "dynamic")
    try:
        df.select(*columns).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(PARTITION_OVERWRITE_CONF, previous)
