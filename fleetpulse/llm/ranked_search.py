"""Ranked lexical search of many queries at once over all documents.

Items (queries) often share words. Before any document is scored, the sets of terms that
several items share are mined and arranged as a graph: a node is the sum of two others, an
item the sum of a few nodes. For each group of documents every shared sum is computed once
and serves all items above it.

Scores are whole numbers: a term weighs ``floor(1000 ln((2N+2)/(2df+1)))``, and its weight is
multiplied by a saturating, length-adjusted term frequency (the BM25 form with k1 = 0.8, b = 0.75).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from fleetpulse.llm.links import stored

#: Bytes to their folded form: A-Z in lower case; ASCII that is no letter or digit is a space.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Numbers held at once when a group of documents is scored.
_CELLS = 4_000_000


def terms(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters in UTF-8, A-Z in lower case."""
    return (text or b"").translate(_FOLD).split()


@dataclass
class SharedSums:
    """Sums of terms that items share, in the order in which they can be computed."""

    leaves: np.ndarray
    """The term of each leaf node; a term that an item repeats has a leaf per repeat."""
    steps: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    """Left and right summand of the nodes that each step adds."""
    nodes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    """What remains to be added up for the items, one item after the other."""
    starts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def size(self) -> int:
        return len(self.leaves) + sum(len(left) for left, _ in self.steps)

    def evaluate(self, values: np.ndarray) -> np.ndarray:
        """Sum of every item (rows) in every document (columns), from the terms' values."""
        sums = np.empty((self.size, values.shape[1]), np.int64)
        done = len(self.leaves)
        sums[:done] = values[self.leaves]
        for left, right in self.steps:
            np.add(sums[left], sums[right], out=sums[done : done + len(left)])
            done += len(left)
        return np.add.reduceat(sums[self.nodes], self.starts, axis=0)


def share_sums(items: list[list[int]]) -> SharedSums:
    """Mine the sets of terms that several items share; every item holds one term at least.

    An item's nodes are kept in order of their frequency, so common sets lie side by side.
    Neighbours that occur together in two or more items become one node, again and again
    until no pair is shared, or a step saves less than a thousandth of the work left.
    """
    leaf_of: dict[tuple[int, int], int] = {}
    flat = []
    for words in items:
        seen: Counter = Counter()
        for word in words:
            flat.append(leaf_of.setdefault((word, seen[word]), len(leaf_of)))
            seen[word] += 1
    node = np.array(flat, np.int64)
    item = np.repeat(np.arange(len(items)), [len(words) for words in items])
    plan = SharedSums(np.array([word for word, _ in leaf_of], np.int64))
    total = len(leaf_of)
    while True:
        uses = np.bincount(node, minlength=total)
        order = np.lexsort((node, -uses[node], item))
        node, item = node[order], item[order]
        pair = np.where(item[1:] == item[:-1], node[:-1] * total + node[1:], -1)
        _, which, count = np.unique(pair, return_inverse=True, return_counts=True)
        rank = np.where((pair >= 0) & (count[which] > 1), count[which] * (len(count) + 1) + which + 1, 0)
        beside = np.maximum(np.r_[0, rank[:-1]], np.r_[rank[1:], 0]) if len(rank) else rank
        chosen = np.flatnonzero(rank > beside)
        made, which, count = np.unique(pair[chosen], return_inverse=True, return_counts=True)
        shared = count[which] > 1
        chosen, made = chosen[shared], made[count > 1]
        if len(chosen) - len(made) <= len(node) // 1000:
            break
        plan.steps.append((made // total, made % total))
        node[chosen] = total + np.searchsorted(made, pair[chosen])
        keep = np.ones(len(node), bool)
        keep[chosen + 1] = False
        node, item = node[keep], item[keep]
        total += len(made)
    plan.nodes = node
    plan.starts = np.flatnonzero(np.r_[True, item[1:] != item[:-1]])
    return plan


def _blocks(items: DataFrame, item: str, text: str, limit: int) -> Iterator[tuple[list, list[list[bytes]]]]:
    """Ids and terms of the items that have any, in blocks of about ``limit`` terms."""
    ids, words, size = [], [], 0
    for name, raw in items.select(item, F.col(text).cast("binary")).toLocalIterator():
        found = terms(raw)
        if found:
            ids.append(name)
            words.append(found)
            size += len(found)
        if size >= limit:
            yield ids, words
            ids, words, size = [], [], 0
    if ids:
        yield ids, words


def _count_terms(docs: DataFrame, key: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with a term: its number of terms, and which of the vocabulary it holds how often."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lengths, held, often = [], [], [], []
            for row, raw in enumerate(batch.column(1)):
                words = terms(raw.as_py())
                if words:
                    counts = Counter(words)
                    known = [word for word in counts if word in vocabulary]
                    rows.append(row)
                    lengths.append(len(words))
                    held.append([vocabulary[word] for word in known])
                    often.append([counts[word] for word in known])
            columns = [
                batch.column(0).take(pa.array(rows, pa.int64())),
                pa.array(lengths, pa.int64()),
                pa.array(held, pa.list_(pa.int32())),
                pa.array(often, pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["key", "length", "terms", "often"])

    schema = StructType([StructField("key", docs.schema[key].dataType), StructField("length", LongType())])
    schema = schema.add("terms", ArrayType(IntegerType())).add("often", ArrayType(LongType()))
    return docs.select(F.col(key).alias("key"), F.col(text).cast("binary")).mapInArrow(counted, schema)


class _Best:
    """The best documents of every item so far; equal scores by the smaller key, none last."""

    def __init__(self, items: int, top: int):
        self.top, self.rows = top, None
        self.least = np.ones(items, np.int64)

    def add(self, scores: np.ndarray, keys: pa.Array) -> None:
        item, doc = np.nonzero(scores >= self.least[:, None])
        found = pa.table({"item": item.astype(np.int32), "key": keys.take(pa.array(doc)), "score": scores[item, doc]})
        rows = found if self.rows is None else pa.concat_tables([self.rows, found])
        rows = rows.sort_by([("item", "ascending"), ("score", "descending"), ("key", "ascending")])
        item = rows["item"].to_numpy()
        place = np.arange(len(item)) - np.searchsorted(item, item)
        last = place == self.top - 1
        self.least[item[last]] = rows["score"].to_numpy()[last]
        self.rows = rows.filter(pa.array(place < self.top)).combine_chunks()


def _score(counts: DataFrame, plan: SharedSums, weights: np.ndarray, docs: int, length: int, top: int) -> DataFrame:
    """The ``top`` documents of every item in each partition."""
    group = max(1, _CELLS // plan.size)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(plan.starts), top)
        for whole in batches:
            for begin in range(0, whole.num_rows, group):
                batch = whole.slice(begin, group)
                held = batch.column(2)
                doc = np.repeat(np.arange(len(held)), np.diff(held.offsets.to_numpy()))
                term = held.flatten().to_numpy()
                often = batch.column(3).flatten().to_numpy()
                norm = 25 + 75 * batch.column(1).to_numpy() * docs // length
                values = np.zeros((len(weights), len(held)), np.int64)
                values[term, doc] = weights[term] * (1_000_000_000 * often // (1000 * often + 8 * norm[doc]))
                best.add(plan.evaluate(values), batch.column(0))
        if best.rows is not None:
            yield from best.rows.to_batches()

    schema = StructType([StructField("item", IntegerType()), counts.schema["key"], StructField("score", LongType())])
    return counts.where(F.size("terms") > 0).mapInArrow(scored, schema)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    item: str = "item_id",
    text: str = "text",
    top: int = 10,
    block_terms: int = 1_000_000,
) -> DataFrame:
    """(item, rank, key, score) of the ``top`` documents with the highest scores for each item.

    Only scores above 0 count; equal scores rank by key, documents without a key last. Null
    and empty texts match nothing. Repeated rows each take a place of their own, and a
    repeated item is answered once per row. Without documents or items there are no rows.
    Other columns of either table are ignored.

    Items are read in blocks of about ``block_terms`` terms, which bounds what is sent to the
    executors; each block reads the documents' texts once.
    """
    spark = docs.sparkSession
    schema = StructType([StructField("item", IntegerType()), StructField("name", items.schema[item].dataType)])
    columns = [F.col("name").alias(item), "rank", F.col("key").alias(key), "score"]
    found = spark.createDataFrame(
        [],
        StructType([schema["name"], StructField("rank", IntegerType())])
        .add("key", docs.schema[key].dataType)
        .add("score", LongType()),
    ).select(*columns)
    for names, words in _blocks(items, item, text, block_terms):
        vocabulary = {word: i for i, word in enumerate(dict.fromkeys(w for ws in words for w in ws))}
        plan = share_sums([[vocabulary[word] for word in ws] for ws in words])
        counts = stored(_count_terms(docs, key, text, vocabulary), "terms")
        total, length = counts.agg(F.count("*"), F.sum("length")).first()
        if not total:
            break
        holding = np.zeros(len(vocabulary), np.int64)
        for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in holding.tolist()])
        best = _score(counts, plan, weights, total, length, top)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("key"))
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        found = found.union(best.join(spark.createDataFrame(list(enumerate(names)), schema), "item").select(*columns))
    return found
