"""Packing of tokenised documents into fixed windows by the sum-of-squares rule.

Each task packs the documents it reads, online. A document's last part goes to the fill
level that keeps the sum of squared counts of partly filled windows smallest; a level
array holds those counts. When a task ends, the windows still open are cut and joined
into full ones, and the rest becomes windows whose length is a power of two, so a task
leaves no padding behind.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, StructType

END_ID = 1
_PIECES = (
    StructType()
    .add("start", LongType())
    .add("length", LongType())
    .add("ids_crc32", LongType())
    .add("doc_tokens", LongType())
    .add("sequence_id", LongType())
    .add("offset", LongType())
    .add("capacity", IntegerType())
)
#: Split rule of byte-level vocabularies: contractions, letters, digits, other, spaces.
_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Cuts that no token crosses; where no space precedes another one, spaces begin them.
_CUTS = re.compile(r" ?\S+|\s+(?!\S)|\s+")
#: Control characters that only some libraries take for spaces.
_CONTROL = re.compile("[\x1c-\x1f]")
_FEW = [struct.Struct(f"<{n}I") for n in range(65)]
_SPACED = re.compile(r" \s")


class Encoder(dict):
    """Token ids of texts under a byte-level vocabulary file; remembers frequent cuts."""

    def __init__(self, path: str, remembered: int = 500_000) -> None:
        super().__init__()
        self.full = tokenizers.Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"] for t in spec["added_tokens"]}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shifted = [b for b in range(256) if b not in printable]
        to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(shifted)}
        ranks = {
            bytes(to_byte[c] for c in piece): i
            for piece, i in spec["model"]["vocab"].items()
            if piece not in special
        }
        self.plain = tiktoken.Encoding(
            "plain", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}
        )
        self.special = sorted(special)
        self.remembered = remembered

    def __missing__(self, cut: str) -> bytes:
        if len(self) >= self.remembered:
            self.clear()
        long_space = len(cut) > 1000 and cut.isspace()
        ids = self.full.encode(cut).ids if long_space else self.plain.encode_ordinary(cut)
        ids = np.array(ids, "<u4").tobytes() if len(ids) > 64 else _FEW[len(ids)].pack(*ids)
        if len(cut) < 64:
            self[cut] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        if _CONTROL.search(text) or any(s in text for s in self.special):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4")
        if _SPACED.search(text):
            cuts = _CUTS.findall(text)
        else:
            first, *rest = text.split(" ")
            cuts = [first, *[" " + c for c in rest]]
        return np.frombuffer(b"".join([self[c] for c in cuts]), "<u4")


@functools.lru_cache(maxsize=2)
def encoder_of(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file, with what it remembers."""
    return Encoder(path)


class WindowPacker:
    """Online sum-of-squares packing; ``emit`` gets (sequence, capacity, pieces) when one closes.

    A piece is (document, start, ids).
    """

    def __init__(self, size: int, emit: Callable, max_open: int = 1024) -> None:
        self.size, self.emit, self.max_open = size, emit, max_open
        self.levels = np.zeros(size + 1, np.int64)  # open windows per fill level
        self.open: list[list[list]] = [[] for _ in range(size + 1)]
        self.closed = 0

    def add(self, document, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            self._close([(document, start, ids[start : start + self.size])], self.size)
        if whole < len(ids):
            self._place((document, whole, ids[whole:].copy()))

    def _place(self, piece: tuple) -> None:
        n = len(piece[2])
        before = self.levels[: self.size - n + 1]
        growth = self.levels[n:] - before  # half the change of the sum of squares
        growth = np.where(before > 0, growth, self.size**3)
        growth[0] = self.levels[n] if n < self.size else 0
        level = len(growth) - 1 - int(np.argmin(growth[::-1]))
        window = self.open[level].pop() if level else []
        self.levels[level] -= level > 0
        window.append(piece)
        if level + n == self.size:
            self._close(window, self.size)
            return
        self.open[level + n].append(window)
        self.levels[level + n] += 1
        if self.levels.sum() > self.max_open:
            self._join(final=False)

    def _join(self, final: bool) -> None:
        """Cut and join the pieces of all open windows into full ones."""
        rest = [p for windows in self.open for window in windows for p in window]
        self.open = [[] for _ in range(self.size + 1)]
        self.levels[:] = 0
        left = sum(len(p[2]) for p in rest)
        while left:
            room = self.size if left >= self.size or not final else 1 << (left.bit_length() - 1)
            capacity, window = room, []
            while room and rest:
                document, start, ids = rest.pop()
                window.append((document, start, ids[:room]))
                if len(ids) > room:
                    rest.append((document, start + room, ids[room:]))
                room -= len(window[-1][2])
            left -= capacity - room
            if room:
                self.open[capacity - room].append(window)
                self.levels[capacity - room] += 1
            else:
                self._close(window, capacity)

    def finish(self) -> None:
        self._join(final=True)

    def _close(self, window: list, capacity: int) -> None:
        self.emit(self.closed, capacity, window)
        self.closed += 1


def pack_documents(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    tokenizer_path: str | None = None,
    size: int = 2048,
) -> DataFrame:
    """One row per piece of a document: which sequence holds it, where, and a CRC of its ids.

    A document is its token ids and an end marker; every id lies in exactly one piece.
    ``capacity`` is the sequence's length, ``size`` or a power of two below it, and always
    filled. Null and empty texts are one end marker. Repeated rows are packed each by
    itself, an empty table gives no rows, and columns other than ``key`` are left out.
    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    names = [key, *_PIECES.names]

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_of(path)
        first = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def emit(sequence: int, capacity: int, window: list) -> None:
            offset = 0
            for (document, total), start, ids in window:
                crc = zlib.crc32(ids.tobytes())
                rows.append(
                    (document, start, len(ids), crc, total, first + sequence, offset, capacity)
                )
                offset += len(ids)

        packer = WindowPacker(size, emit)
        for batch in batches:
            for document, content in zip(batch["key"], batch["text"], strict=True):
                ids = np.append(encoder.encode(content or ""), np.uint32(END_ID)).astype("<u4")
                packer.add((document, len(ids)), ids)
                if len(rows) >= 10_000:
                    yield pd.DataFrame(rows, columns=names)
                    rows.clear()
        packer.finish()
        yield pd.DataFrame(rows, columns=names)

    schema = StructType([docs.select(docs[key].alias(key)).schema[0], *_PIECES])
    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInPandas(packed, schema)
