"""The class-based language model against a plain one; all texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fleetpulse.llm import class_lm


@pytest.fixture(scope="module")
def corpus(spark):
    """Two invented languages whose words never mix; most words are rare."""
    draw = random.Random(2)
    texts = []
    for i in range(600):
        syllables = ("ba", "do", "ku", "mi") if i % 2 else ("Sel", "tor", "ven", "ash")
        texts.append(" ".join("".join(draw.choices(syllables, k=draw.choice((1, 1, 2, 4)))) for _ in range(80)))
    texts += [None, "", "zzz unheard zzz", "ba " * 3000]
    return texts, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_every_word_has_a_class_of_its_language(corpus):
    _, docs = corpus
    _, lexicon = class_lm.fit(docs.where("doc_id < 400"), classes=6, core_words=12)
    rows = [r for r in lexicon.collect() if r["word"]]
    assert len(rows) > 400
    of = {}
    for r in rows:
        own = of.setdefault(r["member"], [0, 0])
        own[bytes(r["word"])[:2] in (b"ba", b"do", b"ku", b"mi")] += 1
    assert sum(min(pair) for pair in of.values()) < 0.02 * len(rows)


def test_words_among_rare_ones_join_the_class_of_the_nearest_common_words(spark):
    """In these made-up texts, the middle one of three rare words never stands beside a common word."""
    texts = [f"{a} {b} " * 20 + f"{a} x{i}{a} mid{i}{a} y{i}{a} {b}" for i in range(40) for a, b in (("ba", "do"), ("sel", "tor"))]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    _, lexicon = class_lm.fit(docs, classes=5, core_words=4)
    of = {bytes(r["word"]).decode(): r["member"] for r in lexicon.collect()}
    assert len(of) == 5 + 2 * 3 * 40
    one, other = ({of[f"mid{i}{a}"] for i in range(40)} for a in ("ba", "sel"))
    assert len(one) == len(other) == 1 and one != other


@pytest.mark.parametrize("table", [5, 100_000])
def test_score_is_the_sum_of_moves_and_emissions(corpus, table):
    texts, docs = corpus
    model, lexicon = class_lm.fit(docs.where("doc_id < 400"), classes=6, core_words=12, table_words=table)
    words = {bytes(r["word"]): (r["n"], r["member"], r["emission"]) for r in lexicon.collect()}
    found = class_lm.score_texts(docs, model, lexicon, ["doc_id"]).collect()
    assert len(found) == len(texts)
    for r in found:
        tokens = [*class_lm.words_of(texts[r["doc_id"]]), class_lm.END]
        kinds = [words.get(w, (0, 6, 0.0)) for w in tokens]
        before = [words[class_lm.END], *kinds]
        want = sum(model.transition[a[1], b[1]] + b[2] for a, b in zip(before, kinds))
        assert r["score"] == pytest.approx(want)
        assert (r["n_tokens"], r["n_known"]) == (len(tokens), sum(k[0] > 0 for k in kinds))


def test_held_out_texts_are_clearly_likelier_than_by_word_counts(corpus):
    _, docs = corpus
    model, lexicon = class_lm.fit(docs.where("doc_id < 400"), classes=6, core_words=12)
    rows = class_lm.score_texts(docs.where("doc_id BETWEEN 400 AND 599"), model, lexicon, ["doc_id"]).collect()
    gain = sum(r["score"] - r["base_score"] for r in rows) / sum(r["n_tokens"] for r in rows)
    assert gain > 0.15


def test_probabilities_add_up_to_one_at_most(corpus):
    _, docs = corpus
    model, lexicon = class_lm.fit(docs.where("doc_id < 400"), classes=6, core_words=12)
    rows = lexicon.collect()
    for kind in range(7):
        total = sum(10 ** (model.transition[kind, r["member"]] + r["emission"]) for r in rows)
        assert 0.9 < total + 10 ** model.transition[kind, 6] < 1 + 1e-9


def test_exchange_separates_two_groups():
    pairs = np.kron(np.eye(2), np.ones((5, 5))) * 20 + 1
    member = class_lm.exchange_classes(pairs, 2)
    assert len(set(member[:5])) == len(set(member[5:])) == 1 and member[0] != member[9]
