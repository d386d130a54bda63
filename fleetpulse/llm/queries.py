"""Corpus jobs over the tables ``documents``, ``labels``, ``embeddings`` and ``benchmark`` of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import (
    class_lm,
    decontamination,
    embedding_dedup,
    language_id,
    packing,
    personal_data,
    ranked_search,
    repeated_passages,
    repeated_text,
    secret_scan,
    simhash_dedup,
    token_counts,
    toxicity,
)
from fleetpulse.sources.tables import read_table


def _held_out(key: str, parts: int) -> Column:
    """Whether a row belongs to the part that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == 2, F.lit(False))


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")


def secrets_in_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per document: secrets found by pattern, their digest, and all spans with the lexer's."""
    found = secret_scan.find_secrets(read_table(spark, base, "documents").select("doc_id", "text"))
    spans = F.col("secrets")
    by_pattern = F.filter(spans, lambda s: s.kind != secret_scan.LITERAL)
    return found.select(
        "doc_id",
        *[_count(spans, kind) for kind in secret_scan.PATTERN_KINDS],
        F.sha2(_joined(by_pattern).cast("binary"), 256).alias("base_sha256"),
        _joined(spans).alias("spans"),
    )


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per document: bytes, tokens of the piece vocabulary and whether it exceeds 4096."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs).drop("text")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Per document: predicted language and score, learned from the documents not held out."""
    docs = read_table(spark, base, "documents").withColumn("held_out", _held_out("doc_id", 4))
    model = language_id.fit(docs.where(~F.col("held_out")))
    found = language_id.identify_languages(docs.select("doc_id", "held_out", "text"), model)
    return found.select(
        "doc_id",
        "held_out",
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.ambiguous").alias("ambiguous"),
    )


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per piece of a document: its place in sequences of at most 2048 tokens."""
    return packing.pack_documents(read_table(spark, base, "documents"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per document: SimHash fingerprint and the smallest document of its near-duplicate group."""
    return simhash_dedup.group_near_duplicates(read_table(spark, base, "documents"))


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Per vector: number of close vectors of its label and the smallest vector of its group."""
    return embedding_dedup.group_near_duplicates(read_table(spark, base, "embeddings"))


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Per document: log10 probability under a class-based model and a plain unigram one."""
    docs = read_table(spark, base, "documents").withColumn("held_out", _held_out("doc_id", 7))
    model, counts = class_lm.fit(docs.where(~F.col("held_out")))
    return class_lm.score_texts(docs, model, counts, ["doc_id", "held_out"])


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Per document and benchmark item found in it: latent cosine and share of the item's words."""
    docs, benchmark = (read_table(spark, base, name) for name in ("documents", "benchmark"))
    return decontamination.find_passages(docs, benchmark)


def personal_data_in_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per document: personal data found by pattern, its digest, and all spans with disclosing terms."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, ["doc_id"])
    spans = F.col("spans")
    by_pattern = F.filter(spans, lambda s: s.kind != personal_data.TERM)
    return found.select(
        "doc_id",
        *[_count(spans, kind) for kind in personal_data.PATTERNS],
        F.sha2(_joined(by_pattern).cast("binary"), 256).alias("base_sha256"),
        _joined(spans).alias("spans"),
    )


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Per document: bytes in 400-byte strings that occur elsewhere too, and a digest of the rest.

    ``n_shared`` is above 0 where a passage of over 50 words also stands in another document, be
    it shorter than 400 bytes.
    """
    docs = read_table(spark, base, "documents")
    # The digest comes first, so that the join moves no texts.
    digest = F.sha2("kept", 256).alias("kept_sha256")
    found = repeated_text.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", digest)
    return found.join(repeated_passages.count_shared_windows(docs), "doc_id", "left").fillna(0, ["n_shared"])


def benchmark_search(spark: SparkSession, base: str) -> DataFrame:
    """Per benchmark item: the ten documents that match its words best."""
    docs, benchmark = (read_table(spark, base, name) for name in ("documents", "benchmark"))
    return ranked_search.rank_documents(docs, benchmark)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Per document: probability that it is toxic, learned from the documents not held out."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", _held_out("doc_id", 4).alias("held_out"))
    labels = read_table(spark, base, "labels").where(~_held_out("doc_id", 4))
    model = toxicity.fit(docs.where(~F.col("held_out")), labels)
    found = toxicity.score_toxicity(docs, model, into="score")
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
