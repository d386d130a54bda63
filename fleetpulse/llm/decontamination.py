"""Benchmark passages in a corpus, found by latent semantic retrieval and checked word by word.

A randomised SVD of the benchmark's TF-IDF passages, run as joins and sums, gives every
benchmark term a latent vector. Windows of several lengths, down to about that of the
shortest passage, slide over each whole document; those whose latent
vector lies close to a passage's are candidates. A candidate counts if the longest common
subsequence of words covers most of the passage, and if the passage's last sentence, its
answer, is there too. Both checks allow inserted, dropped and replaced words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.links import stored

_PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)


def plain_words(text: str | None) -> list[bytes]:
    """Words in lower case (A-Z), without ASCII punctuation."""
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


def common_subsequence(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence of two word lists, by bit-parallel rows."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        match = row & places.get(word, 0)
        row = ((row + match) | (row - match)) & full
    return len(a) - row.bit_count()


@dataclass
class PassageIndex:
    """Latent vectors of a bounded block of benchmark passages and of their terms."""

    terms: dict[bytes, int]
    latent: np.ndarray
    items: list
    words: list[list[bytes]]
    answers: list[list[bytes]]
    passages: np.ndarray
    lengths: np.ndarray
    holders: list[np.ndarray]

    def matches(
        self, words: list[bytes], cosine: float, overlap: float, window: int
    ) -> Iterator[tuple[int, float, float]]:
        """(passage, cosine, share of its words in order) for passages found in a document."""
        if not words or not self.items:
            return
        index = np.array([self.terms.get(w, -1) for w in words])
        known = np.unique(index[index >= 0])
        if not len(known):
            return
        # Only passages that share enough words with the whole document can be in it.
        shared = np.bincount(np.concatenate([self.holders[t] for t in known]), minlength=len(self.items))
        possible = np.flatnonzero(shared >= overlap * self.lengths)
        if not len(possible):
            return
        held = np.append(0, np.cumsum(index >= 0))
        sums = np.vstack((np.zeros(self.latent.shape[1]), np.cumsum(self.latent[index], axis=0)))
        # Longer windows would drown a short passage in the words around it.
        sizes, shortest = [window], self.lengths.min()
        while 2 * sizes[-1] > 3 * shortest:
            sizes.append(max(int(shortest), sizes[-1] // 2))
        steps = [max(1, size // 2) for size in sizes]
        begins = [np.arange(0, max(1, len(words) - step), step) for step in steps]
        begin = np.concatenate(begins)
        end = np.minimum(begin + np.repeat(sizes, [len(b) for b in begins]), len(words))
        latent = (sums[end] - sums[begin]).astype(np.float32)
        latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
        parts, vectors = [], self.passages[possible].T
        for first in range(0, len(latent), 1024):
            near = latent[first : first + 1024] @ vectors
            rows, columns = np.nonzero(near >= cosine)
            parts.append((rows + first, possible[columns], near[rows, columns]))
        found, passages, cosines = (np.concatenate(part) for part in zip(*parts, strict=True))
        # A passage can't be where fewer benchmark words stand than it must share.
        own = self.lengths[passages]
        around = held[np.minimum(end[found] + own, len(words))] - held[np.maximum(begin[found] - own, 0)]
        enough = around >= overlap * own
        best: dict[int, tuple[float, float]] = {}
        for at, passage, near in zip(found[enough], passages[enough], cosines[enough], strict=True):
            own = self.words[passage]
            if best.get(passage, (0, 0))[1] == 1.0:
                continue
            region = words[max(0, begin[at] - len(own)) : end[at] + len(own)]
            if sum(map(set(region).__contains__, own)) < overlap * len(own):
                continue
            share = common_subsequence(own, region) / len(own)
            if share < overlap:
                continue
            answer = self.answers[passage]
            if common_subsequence(answer, region) < len(answer) * overlap:
                continue
            if share > best.get(passage, (0, 0))[1]:
                best[passage] = (float(near), share)
        yield from ((passage, *found) for passage, found in best.items())


def _multiply(cells: DataFrame, vectors: DataFrame, over: str, to: str) -> DataFrame:
    """Product of the sparse matrix ``cells`` (passage, term, weight) with a set of vectors."""
    product = F.sum(F.col("weight") * F.col("value")).alias("value")
    return cells.join(vectors, over).groupBy(to, "i").agg(product)


def document_frequencies(docs: DataFrame, terms: dict[bytes, int]) -> tuple[int, np.ndarray]:
    """Number of documents, and of those that hold each term, over all of ``docs`` (``text``)."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            seen[-1] += len(batch)
            for content in batch["text"]:
                held = terms.keys() & set(plain_words(content))
                seen[[terms[w] for w in held]] += 1
        yield pd.DataFrame({"term": np.arange(len(seen)), "n": seen})

    rows = docs.select("text").mapInPandas(counted, "term int, n long")
    totals = np.zeros(len(terms) + 1)
    for row in rows.groupBy("term").agg(F.sum("n").alias("n")).collect():
        totals[row["term"]] = row["n"]
    return int(totals[-1]), totals[:-1]


def index_passages(
    benchmark: DataFrame,
    docs: DataFrame,
    key: str = "item_id",
    text: str = "text",
    rank: int = 96,
) -> PassageIndex:
    """Fit the latent space of one block of benchmark passages and place them in it.

    Terms weigh by how few of all documents (``docs``, column ``text``) hold them.
    Items without a word are left out; repeated items stay, each under its own key.
    """
    rows = benchmark.select(F.col(key), F.col(text)).collect()
    rows = sorted((r for r in rows if plain_words(r[1])), key=lambda r: (str(r[0]), r[1]))
    words = [plain_words(r[1]) for r in rows]
    terms = {w: i for i, w in enumerate(sorted({w for own in words for w in own}))}
    spark = benchmark.sparkSession
    pairs = [(p, terms[w]) for p, own in enumerate(words) for w in own]
    if not pairs:
        return PassageIndex({}, np.zeros((0, rank)), [], [], [], np.zeros((0, rank)), np.zeros(0), [])
    total, frequency = document_frequencies(docs, terms)
    weight = np.log((total + 2) / (frequency + 1))
    cells = pd.DataFrame(pairs, columns=["passage", "term"])
    cells["weight"] = weight[cells["term"]]
    cells = spark.createDataFrame(cells.groupby(["passage", "term"], as_index=False).sum())
    cells = stored(cells.repartition("passage"), "passages")
    numbers = F.explode(F.sequence(F.lit(0), F.lit(rank - 1))).alias("i")
    sign = F.when(F.xxhash64("passage", "i") % 2 == 0, 1.0).otherwise(-1.0)
    vectors = cells.select("passage").distinct().select("passage", numbers)
    vectors = _multiply(cells, vectors.withColumn("value", sign), "passage", "term")
    vectors = _multiply(cells, _multiply(cells, vectors, "term", "passage"), "passage", "term")
    found = vectors.toArrow().to_pandas()
    basis = np.zeros((len(terms), rank))
    basis[found["term"], found["i"]] = found["value"]
    basis = np.linalg.svd(basis / np.abs(basis).max(), full_matrices=False)[0]
    latent = np.vstack((basis * weight[:, None], np.zeros(basis.shape[1])))
    passages = np.array([latent[[terms[w] for w in own]].sum(0) for own in words])
    passages /= np.maximum(np.linalg.norm(passages, axis=1, keepdims=True), 1e-9)
    answers = []
    for row, own in zip(rows, words, strict=True):
        parts = [p for p in map(plain_words, row[1].replace("?", ".").split(".")) if p]
        answers.append(parts[-1] if parts else own)
    items = [r[0] for r in rows]
    lengths = np.array([len(own) for own in words])
    holders: list[list[int]] = [[] for _ in terms]
    for passage, term in pairs:
        holders[term].append(passage)
    return PassageIndex(
        terms, latent, items, words, answers, passages.astype(np.float32), lengths, [np.array(h) for h in holders]
    )


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    item: str = "item_id",
    text: str = "text",
    cosine: float = 0.5,
    overlap: float = 0.7,
    window: int = 32,
    block_items: int = 5000,
) -> DataFrame:
    """(``key``, ``item``, ``cosine``, ``overlap``) for every benchmark passage in a document.

    The benchmark is taken in blocks of about ``block_items``, each held against all
    documents. Null and empty texts match nothing; repeated rows each give their matches; an
    empty table on either side gives no rows; other columns are left out.
    """
    blocks = -(-benchmark.count() // block_items)
    place = F.pmod(F.xxhash64(item), F.lit(max(1, blocks)))
    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kinds = f"{key} {docs.schema[key].dataType.simpleString()}, "
    kinds += f"{item} {benchmark.schema[item].dataType.simpleString()}, cosine double, overlap double"
    names = [key, item, "cosine", "overlap"]
    found = None
    for block in range(max(1, blocks)):
        index = index_passages(benchmark.where(place == block), narrow, item, text)

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [
                    (document, index.items[passage], near, share)
                    for document, content in zip(batch["key"], batch["text"], strict=True)
                    for passage, near, share in index.matches(
                        plain_words(content), cosine, overlap, window
                    )
                ]
                yield pd.DataFrame(rows, columns=names)

        part = narrow.mapInPandas(search, kinds)
        found = part if found is None else found.union(part)
    return found
