"""Ranked search, the conversation trie and toxicity against plain versions; all texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fleetpulse.llm import queries, toxicity
from fleetpulse.llm.prefix_trie import NODE_COLUMNS, gather_turns, prefix_trie
from fleetpulse.llm.ranked_search import rank_documents, share_sums
from fleetpulse.sources.tables import read_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return [word.translate(LOWER) for word in TERM.findall(text or "")]


def plain_search(docs, items, top=10):
    """Each item against each document, one score at a time."""
    counts = [(key, Counter(terms(text))) for key, text in docs]
    counts = [(key, c) for key, c in counts if c]
    n, length = len(counts), sum(sum(c.values()) for _, c in counts)
    found = []
    for item, text in items:
        scored = []
        for key, c in counts:
            m = 25 + 75 * sum(c.values()) * n // length
            score = 0
            for t in terms(text):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in d for _, d in counts) + 1)))
                score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scored.append((-score, key is None, key or 0, key))
        found += [(item, rank, key, -score) for rank, (score, _, _, key) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found, key=repr)


def test_search_equals_plain_scores(spark):
    draw = random.Random(5)
    words = ["The", "bus", "Straße", "naïve", "42", "stop", "ß", "line", "zone", "İ", "of"]
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 30))) for _ in range(60)]
    texts += [None, "", "...", texts[0], texts[0], "bus," * 5000, "日本語-bus"]
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, "bus bus stop"), (7, texts[7])]
    items = [(1, "the BUS stop, the bus"), (2, "bus stop of the line"), (3, None), (4, "unheard"), (5, "42 zone of the bus stop")]
    items += [(6, "bus stop of the line")]
    table = spark.createDataFrame([(k, t, "x", 1) for k, t in docs], "doc_id long, text string, score string, rank int")
    queries_ = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, doc_id int")
    want = plain_search(docs, items)
    for block in (1_000_000, 6):  # one block, then several
        found = rank_documents(table, queries_, block_terms=block)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted((tuple(r) for r in found.collect()), key=repr) == want


def test_search_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0


def test_shared_sums_are_computed_once():
    draw = np.random.default_rng(3)
    shared = [draw.choice(40, 8, replace=False).tolist() for _ in range(5)]
    items = [shared[i % 5] + shared[(i * 3 + 1) % 5][:4] + draw.choice(40, 3).tolist() for i in range(60)]
    plan = share_sums(items)
    values = draw.integers(0, 1000, (40, 6))
    assert (plan.evaluate(values) == np.array([values[words].sum(0) for words in items])).all()
    additions = sum(len(left) for left, _ in plan.steps) + len(plan.nodes) - len(items)
    assert additions < 0.5 * sum(len(words) - 1 for words in items)


def plain_trie(conversations):
    """Every prefix of every conversation, its members listed."""
    members, children = defaultdict(list), defaultdict(set)
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(key)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved, found = Counter(), Counter(), []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * (len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0)
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    for node, keys in members.items():
        ends = ",".join(str(k) for k in sorted(keys) if conversations[k] == node)
        above = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        found.append((min(keys), len(node), above, len(keys), len(children[node]), leaves[node], saved[node], digest))
    return sorted(found, key=repr)


@pytest.mark.parametrize("size", [1, 40, 3000])
def test_trie_equals_all_prefixes(spark, size):
    draw = random.Random(size)
    said = [("user", "hi there"), ("user", ""), ("assistant", "hi  there\tyou"), ("user", "日本 語"), ("", "x")]
    conversations = {i: tuple(draw.choices(said, (9, 1, 1, 1, 1), k=draw.randint(0, 5))) for i in range(size)}
    conversations[10**6] = tuple(said[:2] * 300)
    rows = [(k, [{"role": r or None, "text": t} for r, t in turns], "x", 3) for k, turns in conversations.items()]
    rows += [rows[0], (None, [], "x", 3)]
    schema = "conv_id long, turns array<struct<role:string,text:string>>, words string, depth int"
    found = prefix_trie(spark.createDataFrame(rows, schema).repartition(5))
    assert sorted((tuple(r) for r in found.select(*NODE_COLUMNS).collect()), key=repr) == plain_trie(conversations)


def test_trie_of_nothing_and_of_turnless_conversations(spark):
    schema = "conv_id long, turns array<struct<role:string,text:string>>"
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0
    found = prefix_trie(spark.createDataFrame([(3, None), (2, [])], schema)).collect()
    assert [tuple(r) for r in found] == plain_trie({2: (), 3: ()})


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (2, 0, "user", "z"), (None, 0, "user", "q")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in gather_turns(table).collect()}
    assert found == {1: [("", "a"), ("user", ""), ("user", "c")], 2: [("user", "z")]}


def made_up_corpus(size):
    """Texts of invented words; the toxic ones hold an invented insult in one of many forms."""
    draw = random.Random(11)
    rows, labels = [], []
    for i in range(size):
        words = ["".join(draw.choices(("ba", "lo", "ti", "re", "mu"), k=draw.randint(1, 4))) for _ in range(60)]
        toxic = i % 8 == 0
        if toxic:
            words[draw.randrange(60)] = draw.choice(("grobnik", "Vexxar")) + draw.choice(("", "en", "ish", "oti"))
        rows.append((i, " ".join(words)))
        if i % 3:
            labels.append((i, int(toxic)))
    return rows, labels


def test_toxicity_on_held_out_texts(spark):
    rows, labels = made_up_corpus(1200)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit(docs.where("doc_id < 800"), known.where("doc_id < 800"))
    odd = spark.createDataFrame([(9000, None), (9001, ""), (9002, "日本語"), (9003, "lo " * 50_000)], "doc_id long, text string")
    found = toxicity.score_toxicity(docs.where("doc_id >= 800").union(odd), model).collect()
    assert all(0 <= r["toxicity"] <= 1 for r in found)
    for r in found:
        assert (r["toxicity"] >= 0.3) == (r["doc_id"] < 9000 and r["doc_id"] % 8 == 0), r["text"]


def test_toxicity_without_examples(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        found = toxicity.score_toxicity(docs, toxicity.fit(docs, known))
        assert [r["toxicity"] < 0.01 for r in found.collect()] == [True, True]


def test_clean_risk_never_falls_below_zero():
    """Where toxic and mixed texts share nothing but chance, scores stay near the prior."""
    draw = np.random.default_rng(1)
    held = (draw.random((2000, 50)) < 0.2).astype(np.float32)
    weights, bias = toxicity.train(held, np.arange(2000) < 500, prior=0.1)
    scores = 1 / (1 + np.exp(-(held @ weights + bias)))
    assert 0.03 < np.median(scores) < 0.3


def test_queries_over_the_tables(spark):
    base = data_dir("sf0.01")
    found = queries.benchmark_search(spark, base)
    docs = [tuple(r) for r in read_table(spark, base, "documents").select("doc_id", "text").collect()]
    items = [tuple(r) for r in read_table(spark, base, "benchmark").limit(3).collect()]
    want = plain_search(docs, items)
    held = found.where(F.col("item_id").isin([i for i, _ in items])).collect()
    assert sorted((tuple(r) for r in held), key=repr) == want
    scored = queries.document_toxicity(spark, base)
    judged = scored.where("held_out").join(read_table(spark, base, "labels").where("toxic IS NOT NULL"), "doc_id")
    wrong, total = judged.agg(F.count_if(F.col("predicted") != F.col("toxic")), F.count("*")).first()
    assert total > 50 and wrong <= 0.1 * total
    assert scored.count() == len(docs)
