"""Session-level helpers: where jobs keep their tables, checkpoints and state.

Jobs never invent a machine-local folder. Everything a job writes (streaming
checkpoints, sink folders, intermediate tables) lives under the shared folder the
cluster names in ``spark.checkpoint.dir``. Each run takes a fresh sub-folder so
runs never see each other's state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for job state, read from the session."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of a job under the shared work root."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the shared work root and read it back.

    What several later steps read is then computed once, and a lost executor costs only the
    tasks it ran.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_last_of_repeated_names(spark: SparkSession) -> None:
    """Let a JSON object repeat a name; its last value counts, as in most JSON readers."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; every instant in the feed is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def compile_long_steps(spark: SparkSession) -> None:
    """Keep each generated method short enough for the JVM to compile it.

    HotSpot only interprets methods of more than 8000 bytes. The payload parse and what follows
    it in the same stage can exceed that; Spark then generates several shorter methods.
    """
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)
