"""Prefix trie of conversations: which openings are shared, by how many, and what sharing saves.

Every distinct beginning of a conversation is a node. Conversations are sorted by their turns
and dealt into range shards; equal conversations arrive as few rows that carry many ids. Each
shard numbers its distinct turns in a dictionary and inserts its conversations into a ternary
search tree, medians first, so that the tree stays balanced. One pass over the tree, children
before parents, adds up members, leaves and savings.

Only the nodes on the paths of a shard's first and last conversation can occur in other shards
too. These boundary nodes, two paths a shard, are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, IntegerType, LongType, StringType, StructType

from fleetpulse.llm.links import stored

#: Bytes that name a turn: the MD5 digest of its role and text.
_NAME = 16
#: Ids that one row of equal conversations carries at most.
_IDS = 512
_NO_ENDS = hashlib.sha256().hexdigest()

_NODE = (
    StructType()
    .add("shard", IntegerType())
    .add("place", IntegerType())
    .add("parent", IntegerType())
    .add("edge", BooleanType())
    .add("parent_edge", BooleanType())
    .add("turn", BinaryType())
    .add("conv_id", LongType())
    .add("parent_conv_id", LongType())
    .add("depth", LongType())
    .add("words", LongType())
    .add("n_convs", LongType())
    .add("n_children", LongType())
    .add("n_leaves", LongType())
    .add("saved_tokens", LongType())
    .add("ends_sha256", StringType())
)
NODE_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
]


def gather_turns(
    rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation with its turns in order, as an array of (role, text).

    Null turn numbers come first, equal ones in the order of their role and text; a null role
    or text is empty. Repeated rows are turns of their own. Rows without a key are left out.
    """
    said = [F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))]
    entry = F.struct(F.col(turn).isNotNull().alias("numbered"), F.col(turn).alias("turn"), *said)
    grouped = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.sort_array(F.collect_list(entry)).alias("turns"))
    return grouped.withColumn("turns", F.transform("turns", lambda t: F.struct(t.role, t.text)))


def _turn_name(turn: Column) -> Column:
    role, text = F.coalesce(turn.role, F.lit("")), F.coalesce(turn.text, F.lit(""))
    return F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary"))


def _paths(conversations: DataFrame, key: str, turns: str) -> DataFrame:
    """Equal conversations together: their turns' names and words, and up to 512 ids a row, ascending."""
    number = F.col(key).cast("long")
    words = F.transform(turns, lambda t: F.regexp_count(F.coalesce(t.text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")))
    named = conversations.where(number.isNotNull()).select(
        number.alias("id"),
        F.coalesce(F.unhex(F.array_join(F.transform(turns, _turn_name), "")), F.lit(b"")).alias("path"),
        F.coalesce(words, F.array().cast("array<int>")).alias("words"),
    )
    part = F.floor(F.col("id") / _IDS).alias("part")
    return named.groupBy("path", "words", part).agg(F.sort_array(F.collect_set("id")).alias("ids"))


class _Shard:
    """The distinct conversations of one range of paths and their trie."""

    def __init__(self) -> None:
        self.paths: list[bytes] = []
        self.words: list[np.ndarray] = []
        self.members: list[int] = []
        self.first_id: list[int] = []
        self.ends: list = []

    def add(self, path: bytes, words: np.ndarray, ids: np.ndarray) -> None:
        """Take in a row of equal conversations; rows come sorted by path and ids."""
        text = ",".join(map(str, ids.tolist())).encode()
        if self.paths and self.paths[-1] == path:
            self.members[-1] += len(ids)
            self.ends[-1].update(b"," + text)
            return
        self.paths.append(path)
        self.words.append(words)
        self.members.append(len(ids))
        self.first_id.append(int(ids[0]))
        self.ends.append(hashlib.sha256(text))

    def nodes(self, shard: int) -> pd.DataFrame:
        """All nodes with what this shard knows of them; sums of boundary nodes lack other boundary nodes."""
        names, codes = np.unique(np.frombuffer(b"".join(self.paths), f"S{_NAME}"), return_inverse=True)
        begins = np.cumsum([0, *(len(path) // _NAME for path in self.paths)]).tolist()
        codes = codes.tolist()
        # Ternary search tree: a node's turn, its smaller and larger siblings, its first child.
        turn, smaller, larger, child, parent, depth, words = [-1], [0], [0], [0], [-1], [0], [0]
        end_node = [0] * len(self.paths)
        for i in _medians_first(len(self.paths)):
            at = 0
            for step, code in enumerate(codes[begins[i] : begins[i + 1]]):
                links, owner, above = child, at, at
                at = child[at]
                while at and turn[at] != code:
                    links, owner = (smaller, at) if code < turn[at] else (larger, at)
                    at = links[at]
                if not at:
                    at = links[owner] = len(turn)
                    for column, value in (
                        (turn, code),
                        (smaller, 0),
                        (larger, 0),
                        (child, 0),
                        (parent, above),
                        (depth, step + 1),
                        (words, int(self.words[i][step])),
                    ):
                        column.append(value)
            end_node[i] = at
        size = len(turn)
        edge = [False] * size
        for i in (0, len(self.paths) - 1):
            at = end_node[i]
            while at >= 0 and not edge[at]:
                edge[at] = True
                at = parent[at]
        members, first = [0] * size, [2**63 - 1] * size
        ends: list[str] = [_NO_ENDS] * size
        for i, at in enumerate(end_node):
            members[at], first[at], ends[at] = self.members[i], self.first_id[i], self.ends[i].hexdigest()
        children, leaves, saved = [0] * size, [0] * size, [0] * size
        for at in range(size - 1, -1, -1):  # a node is always made after its parent
            if not edge[at]:
                leaves[at] += not children[at]
                saved[at] += (members[at] - 1) * words[at]
            above = parent[at]
            if above >= 0:
                members[above] += members[at]
                first[above] = min(first[above], first[at])
                if not edge[at]:
                    children[above] += 1
                    leaves[above] += leaves[at]
                    saved[above] += saved[at]
        table = pd.DataFrame({"shard": shard, "place": range(size), "parent": parent, "edge": edge})
        table["parent_edge"] = [p >= 0 and edge[p] for p in parent]
        table["turn"] = [names[t].ljust(_NAME, b"\0") if e and t >= 0 else None for t, e in zip(turn, edge, strict=True)]
        table["conv_id"] = first
        table["parent_conv_id"] = [first[max(p, 0)] for p in parent]
        for name, values in (
            ("depth", depth),
            ("words", words),
            ("n_convs", members),
            ("n_children", children),
            ("n_leaves", leaves),
            ("saved_tokens", saved),
            ("ends_sha256", ends),
        ):
            table[name] = values
        return table


def _medians_first(size: int) -> Iterator[int]:
    """0 to ``size`` - 1, the median first, then the medians of both halves, and so on."""
    ranges = [(0, size)]
    for begin, end in ranges:
        if begin < end:
            middle = (begin + end) // 2
            yield middle
            ranges += [(begin, middle), (middle + 1, end)]


def _shard_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    shard, number = _Shard(), 0
    for batch in batches:
        for path, words, ids, number in zip(batch["path"], batch["words"], batch["ids"], batch["shard"], strict=True):
            shard.add(bytes(path), words, ids)
    if shard.paths:
        nodes = shard.nodes(int(number))
        for begin in range(0, len(nodes), 10_000):
            yield nodes[begin : begin + 10_000]


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Boundary nodes of all shards with their final values; the first copy of each is marked ``edge``.

    Rows come sorted by shard and place, so parents precede their children.
    """
    rows = pd.concat([*batches], ignore_index=True)
    node_of: dict[tuple[int, int], int] = {}
    known: dict[tuple[int, bytes], int] = {}
    parents, nodes, firsts = [], [], []
    for shard, place, parent, turn in zip(rows["shard"], rows["place"], rows["parent"], rows["turn"], strict=True):
        above = -1 if parent < 0 else node_of[shard, parent]
        name = (above, b"" if parent < 0 else bytes(turn))
        firsts.append(name not in known)
        node = known.setdefault(name, len(known))
        if firsts[-1]:
            parents.append(above)
        node_of[shard, place] = node
        nodes.append(node)
    if not nodes:
        return
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    grouped = rows.groupby(nodes)
    total = grouped[sums].sum()
    total["conv_id"], total["words"] = grouped["conv_id"].min(), grouped["words"].first()
    total["ends_sha256"] = rows["ends_sha256"].where(rows["ends_sha256"] != _NO_ENDS).groupby(nodes).first()
    values = {name: total[name].tolist() for name in [*sums, "words"]}
    for at in range(len(parents) - 1, -1, -1):
        values["n_leaves"][at] += not values["n_children"][at]
        values["saved_tokens"][at] += (values["n_convs"][at] - 1) * values["words"][at]
        if parents[at] >= 0:
            values["n_children"][parents[at]] += 1
            for name in ("n_leaves", "saved_tokens"):
                values[name][parents[at]] += values[name][at]
    for name in [*sums, "conv_id", "ends_sha256"]:
        rows[name] = np.array(values.get(name, total[name].tolist()), object)[nodes]
    rows["ends_sha256"] = rows["ends_sha256"].fillna(_NO_ENDS)
    first_id = total["conv_id"].tolist()
    above = [parents[node] for node in nodes]
    rows["parent_conv_id"] = pd.array([first_id[p] if p >= 0 else None for p in above], "Int64")
    rows["edge"] = firsts
    yield rows


def prefix_trie(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """Every distinct beginning of the conversations, from the root without turns down.

    ``turns`` is an array of (role, text). Per node: the smallest member's id, the depth, the
    parent's smallest member (null for the root), members, children, leaves below, the words
    that storing shared turns once would save below, and a SHA-256 digest of the ids of the
    conversations that end there.

    A null array is a conversation without turns, a null role or text is empty, rows without an
    integer key are left out, and a repeated conversation counts once. No conversations give no
    nodes. Other columns are ignored. A single conversation must fit in a task.
    """
    paths = _paths(conversations, key, turns).repartitionByRange("path")
    paths = paths.sortWithinPartitions("path", "part").withColumn("shard", F.spark_partition_id())
    nodes = stored(paths.select("path", "words", "ids", "shard").mapInPandas(_shard_nodes, _NODE), "nodes")
    edges = nodes.where("edge").repartition(1).sortWithinPartitions("shard", "place")
    edges = stored(edges.mapInPandas(_merged, _NODE), "boundary")
    above = edges.select("shard", F.col("place").alias("parent"), F.col("conv_id").alias("above"))
    below = nodes.where("NOT edge AND parent_edge").join(above, ["shard", "parent"])
    below = below.withColumn("parent_conv_id", F.col("above"))
    inner = nodes.where("NOT edge AND NOT parent_edge")
    parts = [part.select(*NODE_COLUMNS) for part in (inner, below, edges.where("edge"))]
    return parts[0].union(parts[1]).union(parts[2])
