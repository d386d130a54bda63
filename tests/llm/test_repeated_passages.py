"""Passages shared by documents against a comparison of all windows; texts are made up."""

from __future__ import annotations

import random
from collections import defaultdict

from fleetpulse.llm.repeated_passages import count_shared_windows


def sharing(docs, size):
    """Documents that hold ``size`` words in a row that another holds too."""
    holders = defaultdict(set)
    for key, text in docs:
        words = (text or "").split()
        for at in range(len(words) - size + 1):
            holders[tuple(words[at : at + size])].add(key)
    return {key for keys in holders.values() if len(keys) > 1 for key in keys}


def test_long_passages_are_found_and_short_ones_are_not(spark):
    draw = random.Random(4)

    def prose(n):
        return ["".join(draw.choices(("ba", "do", "é", "ku"), k=draw.randint(1, 5))) for _ in range(n)]

    passages = [prose(n) for n in (20, 31, 51, 52, 51, 70)]
    texts = []
    for i in range(80):
        words = prose(draw.randint(0, 90))
        for passage in draw.sample(passages, draw.randint(0, 2)):
            words += passage + prose(draw.randint(0, 60))
        texts.append((" " if i % 2 else "\n").join(words))
    texts += [None, "", " ".join(["same"] * 400), " ".join(["same"] * 60), texts[3], texts[3]]
    docs = list(enumerate(texts))
    table = spark.createDataFrame([(k, t, 1, "x") for k, t in docs], "doc_id long, text string, at int, code string")
    found = {r["doc_id"]: r["n_shared"] for r in count_shared_windows(table.repartition(4)).collect()}
    assert sharing(docs, 51) <= found.keys() <= sharing(docs, 32)
    assert 20 < len(found) < 75 and min(found.values()) > 0
    assert count_shared_windows(table.limit(0)).count() == 0
