"""Replays stored broker records as a topic that arrives piece by piece."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetpulse.sources.schemas import ENVELOPE_SCHEMA


def write_in_broker_order(records: DataFrame, folder: str, pieces: int, files_per_piece: int = 1) -> None:
    """Write the records to a new folder as about ``pieces`` spans of broker time, each in so many files.

    One pass over the records; the files hold about equally many, whatever the traffic. A file
    stream serves older files first, so the files get modification times in broker order.
    Read them with ``files_per_piece`` files per trigger for one micro-batch per span, which as
    many tasks then read at once.
    """
    ranged = records.select(*ENVELOPE_SCHEMA.names).repartitionByRange(pieces * files_per_piece, "timestamp")
    ranged.sortWithinPartitions("timestamp").write.parquet(folder)
    jvm_path = records.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = jvm_path.getFileSystem(records.sparkSession.sparkContext._jsc.hadoopConfiguration())
    parts = [s.getPath() for s in files.listStatus(jvm_path) if s.getPath().getName().startswith("part-")]
    parts.sort(key=lambda part: part.getName())
    newest = files.getFileStatus(jvm_path).getModificationTime()
    for place, part in enumerate(parts):
        files.setTimes(part, newest - 1000 * (len(parts) - place), -1)
