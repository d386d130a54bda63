"""From raw documents to packed training sequences, in five stages.

Each stage reads all that the one before kept. The stages before packing return the columns
of ``documents``, whatever others it has beside ``doc_id`` and ``text``; texts change only
where personal data is replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import (
    decontamination,
    language_id,
    packing,
    personal_data,
    simhash_dedup,
)
from fleetpulse.llm.links import stored
from fleetpulse.sources.tables import read_table


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key that also tells rows of one doc_id, or of none, apart by their text."""
    number = F.lpad(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), 20, "0")
    key = _unused(docs, "row_key")
    return docs.withColumn(key, F.concat_ws(":", number, F.hex(F.xxhash64("text")))), key


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language stays ambiguous."""
    found = _unused(docs, "found_language")
    docs_found = language_id.identify_languages(docs, language_id.fit(docs), found)
    known = F.col(f"{found}.lang") != language_id.UNDETERMINED
    return docs_found.where(known & ~F.col(f"{found}.ambiguous")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates, repeated rows once."""
    keyed, key = _keyed(docs)
    groups = simhash_dedup.group_near_duplicates(keyed, key)
    first = stored(groups.where(F.col(key) == F.col("component_id")).select(key).distinct(), "first")
    return keyed.join(first, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    keyed, key = _keyed(docs)
    leaks = decontamination.find_passages(keyed, read_table(spark, sf_dir, "benchmark"), key)
    leaks = stored(leaks.select(key).distinct(), "leaks")
    return keyed.join(leaks, key, "left_anti").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and remove terms that give it away."""
    spans = _unused(docs, "found_spans")
    found = personal_data.find_personal_data(docs, docs.columns, into=spans)
    clean = personal_data.sanitised(F.col("text"), F.col(spans))
    found = found.withColumn("text", clean)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of at most 2048."""
    return packing.pack_documents(docs)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written and read before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
