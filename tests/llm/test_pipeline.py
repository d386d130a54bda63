"""Each stage of the corpus pipeline on documents with planted cases and clashing column names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fleetpulse.sources.tables import read_table

pipeline = pytest.importorskip("corpus_pipeline")

CLASHING = ["_email", "_row", "_forms", "row_key", "found_language", "found_spans", "spans", "carried_0", "code", "key"]
FIRST = 10_000_000


@pytest.fixture(scope="module")
def docs(spark):
    """Stored documents, and made-up ones that each stage must act on."""
    base = data_dir("sf0.001")
    table = read_table(spark, base, "documents").select("doc_id", "text", "lang", "source")
    own = table.where("lang = 'en' AND length(text) > 300").orderBy("doc_id").first()["text"]
    passage = max((r["text"] or "" for r in read_table(spark, base, "benchmark").collect()), key=len)
    planted = [
        (FIRST, "12345 ... 67890"),
        (FIRST + 1, own),
        (FIRST + 2, f"Notes from the reading group this week. {passage} We will go on with it on Monday."),
        (FIRST + 3, "Please send the signed form to made.up@example.org before the end of the week, thank you."),
        (FIRST + 4, None),
    ]
    planted = spark.createDataFrame(planted, "doc_id bigint, text string").selectExpr("*", "'en' AS lang", "'web' AS source")
    rows = table.unionByName(planted)
    return rows.select("*", *[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in CLASHING]).cache()


def run(spark, docs, name):
    stage = dict(pipeline.STAGES)[name]
    kept = stage(spark, docs, data_dir("sf0.001"))
    assert name == "packing" or kept.columns == docs.columns
    rows = {r["doc_id"]: r for r in kept.collect()}
    if name != "packing":
        assert all(r[c] == f"{c} {r['doc_id']}" for r in rows.values() for c in CLASHING)
    return rows


def planted(rows):
    return {key - FIRST for key in rows if key >= FIRST}


def test_documents_without_a_language_go(spark, docs):
    rows = run(spark, docs, "language_id")
    assert planted(rows) == {1, 2, 3}
    assert len(rows) > 0.9 * docs.count()


def test_one_of_each_group_of_copies_stays(spark, docs):
    rows = run(spark, docs, "near_duplicates")
    assert planted(rows) == {0, 2, 3, 4}


def test_documents_with_benchmark_passages_go(spark, docs):
    rows = run(spark, docs, "decontamination")
    assert planted(rows) == {0, 1, 3, 4}


def test_personal_data_is_replaced(spark, docs):
    rows = run(spark, docs, "personal_data")
    assert len(rows) == docs.count()
    assert "to [EMAIL] before" in rows[FIRST + 3]["text"]
    assert rows[FIRST]["text"] == "12345 ... 67890" and rows[FIRST + 4]["text"] is None


def test_every_document_is_packed(spark, docs):
    assert len(run(spark, docs, "packing")) == docs.count()
