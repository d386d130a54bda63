"""Class-based bigram language model in the manner of Brown et al.

An exchange algorithm sorts the commonest words into classes so that the classes of
neighbouring words tell most about each other. Every further word of the training texts, however
rare, joins the class that fits the classes of its neighbours best, or of the nearest common words
where it only stands among rare ones. A text's probability is the product, over its tokens, of
class transition and word emission.

Words, counts and classes form a table that grows with the corpus. Its commonest words travel to
the tasks in a table of bounded size; all others are joined to the texts they occur in.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.links import stored

#: The end of a text, counted as a token; no word is empty.
END = b""
_ALPHA = 0.1


def words_of(text: str | None) -> list[bytes]:
    """A text's words, split at ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def count_words(texts: DataFrame, text: str = "text", held: int = 300_000) -> DataFrame:
    """(word, n) over all texts, with one end token per text."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for content in batch["text"]:
                seen.update(words_of(content))
                if len(seen) > held:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen = Counter()
            seen[END] += len(batch)
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    found = texts.select(F.col(text).alias("text")).mapInPandas(counted, "word binary, n long")
    return found.where("n > 0").groupBy("word").agg(F.sum("n").alias("n"))


def exchange_classes(pairs: np.ndarray, classes: int, sweeps: int = 6) -> np.ndarray:
    """Class of each unit, moved one by one to where the classes' mutual information is largest.

    ``pairs`` counts how often one unit follows another.
    """

    def info(n: np.ndarray) -> np.ndarray:
        return n * np.log(np.maximum(n, 1))

    units = len(pairs)
    count = pairs.sum(0)
    member = np.empty(units, np.int64)
    member[np.argsort(-count, kind="stable")] = np.arange(units) % classes
    one_hot = np.eye(classes)[member]
    table = one_hot.T @ pairs @ one_hot
    total = one_hot.T @ count
    for _ in range(sweeps):
        moved = 0
        for unit in np.argsort(-count, kind="stable"):
            old = member[unit]
            own = pairs[unit, unit]
            after = np.bincount(member, pairs[unit], classes)
            before = np.bincount(member, pairs[:, unit], classes)
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            total[old] -= count[unit]
            rows = info(table + after) - info(table)
            columns = info(table + before[:, None]) - info(table)
            diagonal = table.diagonal()
            gain = rows.sum(1) - rows.diagonal() + columns.sum(0) - columns.diagonal()
            gain += info(diagonal + after + before + own) - info(diagonal)
            gain -= 2 * (info(total + count[unit]) - info(total))
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-6 else old
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            total[new] += count[unit]
            member[unit] = new
            moved += new != old
        if not moved:
            break
    return member


@dataclass
class ClassModel:
    """What every task needs to score texts; the size does not grow with the corpus.

    Class number ``classes`` stands for words that training never saw.
    """

    tokens: int
    distinct: int
    opening: int
    """Class of what stands before a text: the end of another."""
    known: dict[bytes, int]
    """Place of each of the commonest words in the next three arrays."""
    counts: np.ndarray
    member: np.ndarray
    emission: np.ndarray
    """log10 probability of the word within its class."""
    transition: np.ndarray
    """log10 probability of a class (columns) after another (rows); for unseen words, of the word."""


def _core_pairs(texts: DataFrame, core: dict[bytes, int]) -> np.ndarray:
    """How often one core word follows another; END also opens every text."""
    size = len(core)

    def followed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = np.zeros(size * size, np.int64)
        for batch in batches:
            for content in batch["text"]:
                unit = np.array([core.get(w, -1) for w in (END, *words_of(content), END)])
                both = (unit[:-1] >= 0) & (unit[1:] >= 0)
                np.add.at(pairs, unit[:-1][both] * size + unit[1:][both], 1)
        at = np.flatnonzero(pairs)
        yield pd.DataFrame({"pair": at, "n": pairs[at]})

    found = texts.mapInPandas(followed, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    found = found.toArrow().to_pandas()
    pairs = np.zeros(size * size)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    return pairs.reshape(size, size)


def _neighbours(texts: DataFrame, core: dict[bytes, int], member: np.ndarray, classes: int) -> DataFrame:
    """(word, side, n) of all other words: classes of core words before (side < classes) and after them.

    From ``2 * classes`` on, sides count the nearest core words before and after places with no core word
    beside them. Every text lies between two ends, which are core, so every word has some. They are
    meant for words that have no others, and left out where a word is known to have.
    """
    kinds = np.append(member, -1)
    sides, held = 4 * classes, 2_000_000

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place: dict[bytes, int] = {}
        codes: list[np.ndarray] = []
        size = 0

        def summed() -> pd.DataFrame:
            code, n = np.unique(np.concatenate([np.zeros(0, np.int64), *codes]), return_counts=True)
            words = np.array([*place, None], object)[:-1]
            word, side = np.divmod(code, sides)
            beside = np.zeros(len(words), bool)
            beside[word[side < 2 * classes]] = True
            kept = (side < 2 * classes) | ~beside[word]
            return pd.DataFrame({"word": words[word[kept]], "side": side[kept], "n": n[kept]})

        for batch in batches:
            for content in batch["text"]:
                words = [END, *words_of(content), END]
                kind = kinds[[core.get(w, -1) for w in words]]
                rare = np.flatnonzero(kind < 0)
                own = np.array([place.setdefault(words[i], len(place)) for i in rare], np.int64) * sides
                before, after = kind[rare - 1], kind[(rare + 1) % len(kind)]
                codes += [(own + before)[before >= 0], (own + classes + after)[after >= 0]]
                far = (before < 0) & (after < 0)
                common = np.flatnonzero(kind >= 0)
                later = np.searchsorted(common, rare[far])
                own = own[far] + 2 * classes
                codes += [own + kind[common[later - 1]], own + classes + kind[common[later]]]
                size += len(rare)
                if size > held:
                    yield summed()
                    place, codes, size = {}, [], 0
        yield summed()

    found = texts.mapInPandas(counted, "word binary, side int, n long")
    return found.repartition("word").groupBy("word", "side").agg(F.sum("n").alias("n"))


def _log_share(table: np.ndarray) -> np.ndarray:
    """log10 of each row's shares, half a count added to all."""
    return np.log10((table + 0.5) / (table + 0.5).sum(-1, keepdims=True))


def fit(
    texts: DataFrame, text: str = "text", classes: int = 64, core_words: int = 1000, table_words: int = 100_000
) -> tuple[ClassModel, DataFrame]:
    """Count all words of ``texts`` and give each a class.

    The ``core_words`` commonest words are sorted by exchange, all others by their neighbours;
    for those that never stand beside a core word, the nearest ones count. ``table_words`` bounds
    the table sent to every task. Returns the model and the lexicon of all words:
    ``word``, ``n``, ``member`` (the class) and ``emission``.
    """
    texts = texts.select(F.col(text).alias("text"))
    counts = stored(count_words(texts), "words")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    commonest = counts.where(F.col("word") != F.lit(END)).orderBy(F.desc("n"), "word").limit(core_words)
    core = {END: 0} | {bytes(r["word"]): i for i, r in enumerate(commonest.collect(), 1)}
    pairs = _core_pairs(texts, core)
    member = exchange_classes(pairs, classes)
    one_hot = np.eye(classes)[member]
    table = one_hot.T @ pairs @ one_hot

    # A word fits a class by how much likelier its neighbours make the class than chance does.
    after, before = _log_share(table), _log_share(table.T)
    fit_of = np.vstack([after - _log_share(table.sum(0)), before - _log_share(table.sum(1))] * 2)

    @F.pandas_udf("int")
    def best_class(neighbours: pd.Series) -> pd.Series:
        best = []
        for begin in range(0, len(neighbours), 500):
            part = neighbours.iloc[begin : begin + 500].tolist()
            n, side = np.divmod(np.concatenate(part), 4 * classes)
            sizes = [*map(len, part)]
            starts = np.cumsum([0, *sizes[:-1]])
            beside = np.repeat(np.logical_or.reduceat(side < 2 * classes, starts), sizes)
            n[beside & (side >= 2 * classes)] = 0
            best.append(np.add.reduceat(n[:, None] * fit_of[side], starts).argmax(1))
        return pd.Series(np.concatenate([np.zeros(0, int), *best]), dtype="int32")

    sides = F.collect_list(F.col("n") * (4 * classes) + F.col("side")).alias("neighbours")
    others = _neighbours(texts, core, member, classes).groupBy("word").agg(sides)
    others = stored(others.withColumn("member", best_class("neighbours")), "classes")
    # What follows a core word: other core words, counted above, and the words classed just now.
    entered = others.select("member", F.explode("neighbours").alias("code"))
    entered = entered.select("member", (F.col("code") % (4 * classes)).alias("side"), F.expr(f"code div {4 * classes}").alias("n"))
    for row in entered.where(F.col("side") < classes).groupBy("member", "side").agg(F.sum("n").alias("n")).collect():
        table[row["side"], row["member"]] += row["n"]

    spark = texts.sparkSession
    sorted_core = spark.createDataFrame([(w, int(member[i])) for w, i in core.items()], "word binary, member int")
    lexicon = stored(counts.join(others.select("word", "member").union(sorted_core), "word"), "lexicon")
    sizes = np.zeros((2, classes))
    for row in lexicon.groupBy("member").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        sizes[:, row["member"]] = row["n"], row["words"]
    weight = np.log10(sizes[0] + _ALPHA * (sizes[1] + 1))
    weights = F.array(*[F.lit(float(w)) for w in weight])
    lexicon = lexicon.withColumn("emission", F.log10(F.col("n") + _ALPHA) - F.get(weights, F.col("member")))

    # A word never seen may come from any class, and says nothing about the next one.
    rows = np.vstack([_log_share(table), _log_share(table.sum(0))])
    unseen = np.log10((10**rows * 10 ** (np.log10(_ALPHA) - weight)).sum(1, keepdims=True))
    top = lexicon.orderBy(F.desc("n"), "word").limit(table_words).collect()
    model = ClassModel(
        tokens,
        distinct,
        int(member[0]),
        {bytes(r["word"]): i for i, r in enumerate(top)},
        np.array([r["n"] for r in top], np.int64),
        np.array([r["member"] for r in top], np.uint8),
        np.array([r["emission"] for r in top], float),
        np.hstack([rows, unseen]),
    )
    return model, lexicon


def score_texts(
    docs: DataFrame, model: ClassModel, lexicon: DataFrame, keep: list[str], text: str = "text"
) -> DataFrame:
    """The ``keep`` columns with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    ``base_score`` is the add-one unigram log10 probability of the whole text, ``score`` the
    class model's. Null and empty texts are one end token. Repeated rows are scored each by
    itself, an empty table gives no rows, and all other columns are left out.
    """
    floor = float(np.log10(model.tokens + model.distinct + 1))
    unseen = len(model.transition) - 1

    def read(texts: pd.Series) -> pd.DataFrame:
        base_log = np.append(np.log10(model.counts + 1.0), 0.0)
        emission, member = np.append(model.emission, 0.0), np.append(model.member, unseen).astype(np.uint8)
        found = []
        for content in texts:
            words = [*words_of(content), END]
            index = np.array([model.known.get(w, -1) for w in words])
            rare = np.flatnonzero(index < 0)
            base = base_log[index].sum() - len(index) * floor
            own, kinds = emission[index].sum(), member[index].tobytes()
            found.append((len(index), len(index) - len(rare), base, own, kinds, rare, [words[i] for i in rare]))
        return pd.DataFrame(found, columns=["tokens", "known", "base", "own", "kinds", "at", "word"])

    @F.pandas_udf("double")
    def moves(kinds: pd.Series, rare: pd.Series) -> pd.Series:
        found = []
        for own, others in zip(kinds, rare, strict=True):
            kind = np.frombuffer(bytes([model.opening]) + bytes(own), np.uint8).copy()
            if others is not None:
                at, member = np.divmod(others, 256)
                kind[at + 1] = member
            found.append(model.transition[kind[:-1], kind[1:]].sum())
        return pd.Series(found, dtype="float64")

    kind = "tokens long, known long, base double, own double, kinds binary, at array<int>, word array<binary>"
    rows = docs.select(*keep, F.pandas_udf(read, kind)(text).alias("found"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = rows.select("row", F.inline(F.arrays_zip("found.at", "found.word")))
    rare = rare.join(lexicon, "word", "left").where("n IS NOT NULL")
    rare = rare.groupBy("row").agg(
        F.count("n").alias("known"),
        F.sum(F.log10(F.col("n") + 1)).alias("base"),
        F.sum("emission").alias("own"),
        F.collect_list(F.col("at").cast("long") * 256 + F.col("member")).alias("others"),
    )
    both = rows.join(rare, "row", "left")
    plus = {c: F.col(f"found.{c}") + F.coalesce(c, F.lit(0)) for c in ("known", "base", "own")}
    return both.select(
        *keep,
        F.col("found.tokens").alias("n_tokens"),
        plus["known"].alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        plus["base"].alias("base_score"),
        (plus["own"] + moves("found.kinds", "others")).alias("score"),
    )
