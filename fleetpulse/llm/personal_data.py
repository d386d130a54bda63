"""Personal data in texts, with Spark SQL functions only.

Patterns find addresses and numbers that name a person. Corpus statistics then find terms
that give such an entity away: if a word stands mostly in texts with one and the same entity, it
tells nearly as much as the entity itself. Such terms are marked too, wherever they occur:
where the entity is missing, the term is what reveals it. Sanitising generalises or removes
all that is marked.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.links import stored

#: Patterns without backtracking. A match starts where its run of characters starts or where
#: the last match ended; any other start would end the same way.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A character without which a pattern can't match.
_NEEDED = {"email": "@", "ip": ".", "phone": "+"}
_OCTETS = r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"
TERM = "term"
_LETTER = r"[\p{L}\p{M}\p{N}]"
_GAP = r"[^\p{L}\p{M}\p{N}]+"
_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def luhn_valid(digits: Column) -> Column:
    """Whether a text of digits passes the Luhn check."""
    figures = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    doubled = F.transform(figures, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 % 10 + (d >= 5).cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, spans: Column) -> Column:
    """The spans whose value passes its kind's check."""

    def passes(span: Column) -> Column:
        value = span["value"]
        digits = F.regexp_replace(value, "[^0-9]", "")
        if kind == "card":
            return F.length(digits).between(13, 19) & luhn_valid(digits)
        if kind == "phone":
            return F.length(digits).between(9, 15)
        return value.rlike(_OCTETS) if kind == "ip" else F.lit(True)

    return F.filter(spans, passes)


def pattern_spans(text: Column, kind: str, pattern: Column, matches: Column) -> Column:
    """Spans of ``matches``, all matches of ``pattern``, placed by the lengths of the gaps."""
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(matches))
    pairs = F.zip_with(gaps, matches, lambda g, m: F.struct(F.length(g).alias("gap"), m.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def placed(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        end = begin + F.length(pair["value"])
        span = F.struct(
            F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["value"].alias("value")
        )
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    found = F.aggregate(pairs, start, placed, lambda state: state["spans"])
    return F.when(F.size(matches) > 0, found).otherwise(F.array().cast(_SPANS))


def _with_pattern_spans(docs: DataFrame, text: str) -> DataFrame:
    whole = F.coalesce(F.col(text), F.lit(""))
    for kind, pattern in PATTERNS.items():
        matches = F.regexp_extract_all(whole, F.lit(pattern), F.lit(0))
        if kind in _NEEDED:
            matches = F.when(F.contains(whole, F.lit(_NEEDED[kind])), matches).otherwise(F.array().cast("array<string>"))
        docs = docs.withColumn(f"_{kind}", matches)
    kinds = [
        _valid(kind, pattern_spans(whole, kind, F.lit(pattern), F.col(f"_{kind}")))
        for kind, pattern in PATTERNS.items()
    ]
    return docs.withColumn("spans", F.concat(*kinds)).drop(*[f"_{k}" for k in PATTERNS])


def _replaced(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """The text with every span replaced by its label, the first of overlapping ones only."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def replaced(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        new = F.when(span["start"] < state["at"], "").otherwise(label(span))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], kept, new).alias("out")
        )

    rest = F.aggregate(ordered, start, replaced, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def _words(text: Column, spans: Column) -> Column:
    """Distinct words outside the spans, in lower case."""
    words = F.split(_replaced(text, spans, lambda span: F.lit(" ")), _GAP)
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), F.lower))


def disclosing_terms(rows: DataFrame, disclosure: float, contexts: int) -> DataFrame:
    """Each ``term`` that the corpus (``text``, ``spans``) mostly shows together with one entity.

    A term discloses an entity if the documents that hold both make up at least
    ``disclosure`` of all documents that hold the term. Both count every copy. As evidence,
    at least ``contexts`` different texts must hold both.
    """
    texts = rows.where(F.size("spans") > 0).groupBy("text", "spans").agg(F.count("*").alias("copies"))
    named = F.array_distinct(F.transform("spans", lambda s: F.lower(s["value"])))
    texts = texts.select("copies", named.alias("entities"), _words(F.col("text"), F.col("spans")).alias("words"))
    texts = stored(texts.withColumn("id", F.monotonically_increasing_id()), "entity-texts")
    entities = texts.select("id", F.explode("entities").alias("entity"))
    repeated = entities.groupBy("entity").agg(F.count("*").alias("texts")).where(F.col("texts") >= contexts)
    entities = entities.join(repeated, "entity", "left_semi").groupBy("id").agg(F.collect_list("entity").alias("entities"))
    pairs = texts.drop("entities").join(entities, "id").select("copies", "words", F.explode("entities").alias("entity"))
    pairs = pairs.select("copies", "entity", F.explode("words").alias("term")).groupBy("entity", "term")
    shared = pairs.agg(F.count("*").alias("texts"), F.sum("copies").alias("shared"))
    # The entity that shares most documents with a term decides.
    shared = shared.where(F.col("texts") >= contexts).groupBy("term").agg(F.max("shared").alias("shared"))
    shared = stored(shared, "disclosures")
    if shared.isEmpty():
        return shared.select("term")
    everywhere = rows.select(F.explode(_words(F.col("text"), F.col("spans"))).alias("term"))
    everywhere = everywhere.groupBy("term").agg(F.count("*").alias("documents"))
    told = F.col("shared") >= disclosure * F.col("documents")
    return stored(shared.join(everywhere, "term").where(told).select("term"), "terms")


def find_personal_data(
    docs: DataFrame,
    carry: list[str],
    text: str = "text",
    disclosure: float = 0.5,
    contexts: int = 3,
    into: str = "spans",
) -> DataFrame:
    """The columns ``carry`` and ``into``: kind, start, end (exclusive) and value of each find.

    Offsets count code points; spans come by kind as in ``PATTERNS``, terms last, then by
    start. Null and empty texts have none; repeated rows each keep their row; an empty table
    gives no rows; a carried column named ``into`` is replaced, all others may have any name.
    """
    carried = {c: f"carried_{i}" for i, c in enumerate(carry) if c not in (text, into)}
    rows = docs.select(F.col(text).alias("text"), *[F.col(c).alias(held) for c, held in carried.items()])
    rows = _with_pattern_spans(rows, "text")
    rows = stored(rows.withColumn("_row", F.monotonically_increasing_id()), "personal-data")
    terms = disclosing_terms(rows.select("text", "spans"), disclosure, contexts)
    forms = rows.select("_row", F.explode(F.array_distinct(F.split("text", _GAP))).alias("form"))
    marked = forms.withColumn("term", F.lower("form")).join(terms, "term", "left_semi").groupBy("_row")
    marked = marked.agg(F.array_join(F.sort_array(F.collect_set("form")), "|").alias("_forms"))
    marked = rows.join(stored(marked, "marked"), "_row", "left")
    pattern = F.concat(F.lit(f"(?<!{_LETTER})(?:"), "_forms", F.lit(f")(?!{_LETTER})"))
    matches = F.regexp_extract_all("text", pattern, F.lit(0))
    own = F.filter(
        pattern_spans(F.col("text"), TERM, pattern, matches),
        lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])),
    )
    own = F.when(F.col("_forms").isNotNull(), own).otherwise(F.array().cast(_SPANS))
    carried[text] = "text"
    kept = [F.col(carried[c]).alias(c) for c in carry if c != into]
    return marked.withColumn("spans", F.concat("spans", own)).select(*kept, F.col("spans").alias(into))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; terms are removed."""
    return _replaced(
        text,
        spans,
        lambda s: F.when(s["kind"] == TERM, "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))),
    )
