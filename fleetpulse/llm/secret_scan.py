"""Secrets in texts: fixed credential patterns plus assignment-aware lexing.

The patterns find what looks like a credential by itself. The lexer reads a text that
holds an assignment as source code or configuration, pairs names with the literals given
to them, past types, brackets and line ends, follows constants (``k = "..."; password = k``) and joined
literals, and scores each literal by how sensitive the name it ends up under is.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

PATTERN_KINDS = ("assign", "access", "hex")
LITERAL = "literal"

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
# Whole runs only, so a long run of other length is scanned once.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

_TOKEN = re.compile(
    r""""(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'|\n\s*|:=|=>|[=:+]|[^\s"'=:+,;(){}\[\]]+|[,;(){}\[\]]"""
)
_OPERATORS = frozenset((":=", "=>", "=", ":"))
_NAME = re.compile(r"[A-Za-z_$][\w$.-]*")
_BEFORE_NAME = re.compile(r"[^\w$.-]")
_PREFIX = re.compile(r"[A-Za-z]{1,2}|[@$]")
_MARKS = "=:+,;(){}[]\n"
_TYPES = frozenset(("str", "string", "bytes"))
_TYPE_LINKS = frozenset(("|", "&", "static", "const"))
_PLACEHOLDER = re.compile(r"[$<%{]|example|change_?me|placeholder|your[_-]|(.)\1{5}", re.IGNORECASE)

#: How sensitive a name is, by the words it contains (lower case, separators removed).
NAME_WEIGHTS = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "pwd": 0.9,
    "secret": 1.0,
    "privatekey": 1.0,
    "accesskey": 1.0,
    "apikey": 1.0,
    "credential": 0.9,
    "token": 0.9,
    "auth": 0.7,
}


@lru_cache(10_000)
def name_weight(name: str) -> float:
    """Sensitivity of a variable or setting name, 0 to 1."""
    plain = re.sub(r"[^a-z]", "", name.lower())
    return max((w for word, w in NAME_WEIGHTS.items() if word in plain), default=0.0)


class _Value:
    """A literal or a joined value, with as much of its text as scoring needs.

    Joining two values costs no more for long ones, so a constant that grows line by line is
    scored in time proportional to the text.
    """

    #: One less than the longest placeholder, which may span the joint of two parts.
    _EDGE = 10

    def __init__(self, parts: list, literals: list[str]):
        """``parts`` are the places of literals (whose texts ``literals`` holds) and other values."""
        self.parts = parts
        self.reported = False
        texts = iter(literals)
        self.counts: dict[str, int] = {}
        self.head = self.tail = ""
        self.placeholder = False
        for part in parts:
            self._append(part if isinstance(part, _Value) else next(texts))

    def _append(self, part: _Value | str) -> None:
        if isinstance(part, str):
            counts, head, tail = Counter(part), part[: self._EDGE], part[-self._EDGE :]
            placeholder = _PLACEHOLDER.search(part)
        else:
            counts, head, tail, placeholder = part.counts, part.head, part.tail, part.placeholder
        self.placeholder |= bool(placeholder or _PLACEHOLDER.search(self.tail + head))
        if not self.counts:
            self.counts = dict(counts)
        else:
            for letter, n in counts.items():
                self.counts[letter] = self.counts.get(letter, 0) + n
        self.head = (self.head + head)[: self._EDGE]
        self.tail = (self.tail + tail)[-self._EDGE :]

    def strength(self) -> float:
        """How much the text looks like a generated value rather than a word, 0 to 1."""
        length = sum(self.counts.values())
        if length < 8 or self.placeholder or any(map(str.isspace, self.counts)):
            return 0.0
        if all(map(str.isalpha, self.counts)):
            capitals = sum(n for letter, n in self.counts.items() if letter.isupper())
            if capitals == 0 or capitals == 1 and self.head[0].isupper():
                return 0.0
        bits = -sum(n / length * math.log2(n / length) for n in self.counts.values())
        return min(1.0, bits / 3.0)

    def unreported(self) -> list[int]:
        """Places of the literals that no earlier call has returned."""
        places, left = [], [self]
        while left:
            part = left.pop()
            if isinstance(part, int):
                places.append(part)
            elif not part.reported:
                part.reported = True
                left.extend(part.parts)
        return places


def _assigned_name(words: list[str], at: int) -> str:
    """The name that the operator at ``at`` gives a value to, or an empty text."""
    last = at - 1
    if words[last] == "]":
        begin = last - 1
        while begin > 0 and words[begin][0] not in "[=:\n":
            begin -= 1
        if words[begin] != "[":
            return ""
        if last - begin == 2 and words[begin + 1][0] in "\"'":
            return words[begin + 1][1:-1]
        last = begin - 1
    if words[last] == "string" and last > 0 and _NAME.fullmatch(words[last - 1]):
        last -= 1
    word = words[last].strip("\"'").rstrip("?!" if words[at] == ":" else "?")
    name = _BEFORE_NAME.split(word)[-1].lstrip("-.")
    return name if _NAME.fullmatch(name) and name not in _TYPES else ""


def _after_type(words: list[str], at: int) -> int:
    """Place of the equals sign behind the type that follows the colon at ``at``, or ``at``."""
    depth, place, named = 0, at + 1, False
    while place < len(words):
        word = words[place]
        if word in ("[", "("):
            depth += 1
        elif word in ("]", ")"):
            depth -= 1
        elif word == "=":
            return place if depth == 0 and named else at
        elif word[0] in "\"':+;{}":
            return at
        elif depth == 0:
            if word == "," or word[0] == "\n" and words[place + 1 : place + 2] != ["="]:
                return at
            if word[0] != "\n":
                if named and words[place - 1] not in _TYPE_LINKS and word not in _TYPE_LINKS:
                    return at
                named = True
        if depth < 0:
            return at
        place += 1
    return at


def _values(words: list[str], ends: list[tuple[int, int]], at: int, constants: dict[str, _Value]) -> list[list]:
    """The values from place ``at`` on, several in a list; each is made of places and constants."""
    values: list[list] = [[]]
    depth, crossed = 0, False
    while True:
        word = words[at]
        if word[0] == "\n" or word in ("(", "[", "{"):
            crossed |= word[0] == "\n"
            depth += word[0] != "\n"
            at += 1
            if at >= len(words):
                break
            continue
        quoted = word[0] in "\"'"
        following = words[at + 1] if at + 1 < len(words) else "\n"
        if not quoted and following[0] in "\"'" and ends[at][1] == ends[at + 1][0] and _PREFIX.fullmatch(word):
            at += 1
            continue
        if word[0] in _MARKS or (crossed or depth) and following in _OPERATORS:
            break
        # Without quotes or brackets, a value on a line of its own is the whole line.
        if crossed and not (quoted or depth or values[-1] or following[0] == "\n"):
            break
        values[-1].append(constants[word] if word in constants else at)
        at += 1
        if at + 1 < len(words) and words[at][0] == "\n" and (depth or words[at + 1] == "+"):
            at += 1
        if at + 1 >= len(words):
            break
        if words[at] == "+":
            at += 1
        elif words[at] == "," and depth:
            values.append([])
            at += 1
        elif not (quoted and words[at][0] in "\"'" and words[at + 1] not in _OPERATORS):
            break
    return [value for value in values if value]


def _unquoted(word: str) -> str:
    return word[1:-1] if word[0] in "\"'" else word


def assigned_secrets(text: str, threshold: float = 0.6) -> list[tuple[int, int]]:
    """Spans of literals that end up, directly or through constants, under a sensitive name."""
    if "=" not in text and ":" not in text:
        return []
    tokens = list(_TOKEN.finditer(text))
    words, ends = [m[0] for m in tokens], [m.span() for m in tokens]
    constants: dict[str, _Value] = {}
    spans: set[tuple[int, int]] = set()
    for i in range(1, len(words) - 1):
        if words[i] not in _OPERATORS:
            continue
        name = _assigned_name(words, i)
        if not name:
            continue
        begin = _after_type(words, i) if words[i] == ":" else i
        values = _values(words, ends, begin + 1, constants) if begin + 1 < len(words) else []
        if not values:
            continue
        joined = []
        for value in values:
            literals = [_unquoted(words[place]) for place in value if isinstance(place, int)]
            joined.append(_Value(value, literals))
        constants[name] = joined[0] if len(joined) == 1 else _Value(joined, [])
        weight = name_weight(name)
        for value in joined if weight >= threshold else ():
            if weight * value.strength() >= threshold:
                for place in value.unreported():
                    quote = int(words[place][0] in "\"'")
                    spans.add((ends[place][0] + quote, ends[place][1] - quote))
    return sorted(s for s in spans if s[0] < s[1])


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind; ends are exclusive."""
    spans = []
    if "=" in text or ":" in text:
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    spans += [(LITERAL, *s) for s in assigned_secrets(text)]
    order = {k: i for i, k in enumerate((*PATTERN_KINDS, LITERAL))}
    return sorted(spans, key=lambda s: (s[1], order[s[0]], s[2]))


_SPAN = (
    StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType())
)


@F.pandas_udf(ArrayType(_SPAN))
def _spans(texts: pd.Series) -> pd.Series:
    return pd.Series(
        [[{"kind": k, "start": s, "end": e} for k, s, e in secret_spans(t or "")] for t in texts],
        dtype=object,
    )


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add the secrets of each whole text as an array of (kind, start, end).

    Offsets count code points. A null or empty text has none; repeated rows each get
    their own result; an empty table stays empty; other columns pass through, and a
    column already named ``into`` is replaced.
    """
    return docs.withColumn(into, _spans(F.col(text)))
