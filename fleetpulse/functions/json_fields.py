"""Typed access to wire-payload fields that keeps each field's JSON kind.

A payload is parsed once with ``from_json`` into a struct whose fields are
``VARIANT``. A variant remembers what the JSON text held: an integer literal is
``BIGINT``, a literal with a fraction is ``DECIMAL(p,s)``, an exponent or a bare
``NaN``/``Infinity`` is ``DOUBLE``, a quoted value is ``STRING`` and ``null`` is
``VOID``. That is exactly what the two parsing policies need:

* the lenient (lake) policy keeps a field only when it has the declared kind, so
  ``"12"`` or ``12.0`` as an id become null;
* the strict (live) policy coerces ids and measures, even from strings.

Reading values out of variants is slow, and nearly all payloads hold each field in
its declared kind. ``plain_fields`` reads those with a typed schema; only the other
payloads need variants.

Everything stays a SQL expression, so the parse runs inside whole-stage codegen
and Catalyst prunes fields nobody reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The ten fields of the wire event, in wire order.
WIRE_FIELDS = (
    "event_id",
    "bus_id",
    "driver_id",
    "next_station",
    "timestamp",
    "lat",
    "lon",
    "speed_kmh",
    "acceleration_ms2",
    "ingestion_ts",
)

PAYLOAD_SCHEMA = T.ArrayType(
    T.StructType([T.StructField(name, T.VariantType()) for name in WIRE_FIELDS])
)

# The kind that each field is declared to have.
_DECLARED = {
    "bus_id": T.IntegerType(),
    "driver_id": T.IntegerType(),
    "next_station": T.IntegerType(),
    "lat": T.DoubleType(),
    "lon": T.DoubleType(),
    "speed_kmh": T.DoubleType(),
    "acceleration_ms2": T.DoubleType(),
}
_UNREADABLE = "_corrupt_record"

# Text whose only closing brace is its last character, and which has no plus where a number could begin
# and no "-I". More than eight of these signs elsewhere are left to the full check.
_SIMPLE_OBJECT = r"^[^}+I]*+(?:(?:(?<![:,\[\s])\+|(?<!-)I)[^}+I]*+){0,8}+\}\z"

# What a text field may hold when the JSON value was a number, a constant or an array, and not a
# string. A bare NaN or infinity comes in quotes.
_BARE_VALUE = r"^([\[\"]|([-+.0-9eE]*|true|false)$)"

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_DECIMAL_TEXT = r"(?i)^\s*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|nan|inf|infinity)\s*$"


def _end_mark(text: Column) -> Column:
    return F.concat(F.lit("end "), F.xxhash64(text))


# The parser takes numbers with a leading plus and a short "-INF", which JSON does not have.
_NO_JSON_NUMBER = r"[:,\[]\s*(\+|-INF)"
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def _has_no_json_number(text: Column) -> Column:
    outside_strings = F.regexp_replace(text, _JSON_STRING, '""')
    return text.rlike(_NO_JSON_NUMBER) & outside_strings.rlike(_NO_JSON_NUMBER)


def typed_payload(text: Column, names: Sequence[str] = WIRE_FIELDS) -> Column:
    """The named fields read as their declared types, for ``plain_fields`` to judge."""
    fields = [T.StructField(name, _DECLARED.get(name, T.StringType())) for name in names]
    schema = T.StructType([*fields, T.StructField(_UNREADABLE, T.StringType())])
    return F.from_json(text, schema, {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": _UNREADABLE})


def plain_fields(typed: Column, text: Column, names: Sequence[str] = WIRE_FIELDS) -> Column:
    """The ``typed_payload`` of a text that surely is one JSON object with each named field in its
    declared kind; null for any other text, which may still be an object.

    The only closing brace of such a text is its last character, so nothing follows the object.
    Ids are integers, measures finite numbers and the event id a string that is no number.
    """
    plain = typed[_UNREADABLE].isNull() & text.rlike(_SIMPLE_OBJECT)
    for name in names:
        plain = plain & typed[name].isNotNull()
        if _DECLARED.get(name) == T.DoubleType():
            plain = plain & (F.abs(typed[name]) < F.lit(float("inf")))
    if "event_id" in names:
        plain = plain & ~typed["event_id"].rlike(_BARE_VALUE)
    return F.when(plain, typed)


def payload_elements(text: Column) -> Column:
    """Parse payload text once, as the first element of an array that a mark of its own ends.

    A parser that reads one value stops at that value's end and ignores what follows it.
    Inside an array, trailing text breaks the array or adds elements before the mark. The
    mark holds the text's hash, so no text can contain its own.
    """
    return F.from_json(_marked(text), PAYLOAD_SCHEMA, {"allowSingleQuotes": "false"})


def _marked(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(',{"event_id":"'), _end_mark(text), F.lit('"}]'))


def payload_fields(elements: Column, text: Column) -> Column:
    """The payload's struct of variant fields; null unless the text is exactly one JSON object."""
    mark = F.get(elements, F.lit(1))["event_id"].try_cast("string")
    alone = (F.size(elements) == 2) & (mark == _end_mark(text)) & ~_has_no_json_number(text)
    return F.when(alone, F.get(elements, F.lit(0)))


def whole_value(text: Column) -> Column:
    """The text as one variant with all its fields; null unless it is exactly one JSON value."""
    elements = F.from_json(_marked(text), "array<variant>", {"allowSingleQuotes": "false"})
    mark = F.try_variant_get(F.get(elements, F.lit(1)), "$.event_id", "string")
    alone = (F.size(elements) == 2) & (mark == _end_mark(text)) & ~_has_no_json_number(text)
    return F.when(alone, F.get(elements, F.lit(0)))


def json_kind(field: Column, name: Column, text: Column) -> Column:
    """What the JSON text holds: string, integer, decimal, boolean, null, object or array.

    ``text`` is the object that has ``field`` under ``name``. It is read again only for numbers
    so long that a variant no longer tells whether they had a fraction.
    """
    k = kind(field)
    entries = F.map_entries(F.get(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>"), F.lit(0)))
    digits = F.try_element_at(F.filter(entries, lambda e: e["key"] == name), F.lit(-1))["value"]
    long_number = k.rlike(r"^DECIMAL\((19|[23]\d),0\)$") | ((k == "DOUBLE") & (F.abs(field.try_cast("double")) >= 1e37))
    return (
        F.when(k == "STRING", F.lit("string"))
        .when(_is_integer(k), F.lit("integer"))
        .when(k == "BOOLEAN", F.lit("boolean"))
        .when(k == "VOID", F.lit("null"))
        .when(k.startswith("OBJECT"), F.lit("object"))
        .when(k.startswith("ARRAY"), F.lit("array"))
        .when(long_number & digits.rlike("^-?[0-9]+$"), F.lit("integer"))
        .otherwise(F.lit("decimal"))
    )


def is_json_object(parsed: Column) -> Column:
    """True when the parsed text was one well-formed JSON object and nothing else."""
    return parsed.isNotNull()


def kind(field: Column) -> Column:
    """The JSON kind of a variant field: BIGINT, DECIMAL(p,s), DOUBLE, STRING, VOID, ...

    Computing it is the costly part of field access; callers compute each kind once
    into its own column and pass that column to the accessors below.
    """
    return F.schema_of_variant(field)


def is_present(k: Column) -> Column:
    """Field exists and is not JSON null."""
    return k.isNotNull() & (k != "VOID")


def _is_integer(k: Column) -> Column:
    return k.isin(*_INTEGER_KINDS)


def _is_number(k: Column) -> Column:
    return k.isin(*_INTEGER_KINDS, "DOUBLE", "FLOAT") | k.startswith("DECIMAL")


def is_string(k: Column) -> Column:
    return k == "STRING"


def as_string(field: Column, k: Column) -> Column:
    """The text of a JSON string field, verbatim; null for any other kind."""
    return F.when(is_string(k), field.cast("string"))


def as_exact_int(field: Column, k: Column) -> Column:
    """A JSON integer without fraction or exponent that fits in 32 bits, else null."""
    return F.when(_is_integer(k), field.try_cast("int"))


def as_double(field: Column, k: Column) -> Column:
    """A JSON number (bare NaN and Infinity included) as a double, else null."""
    return F.when(_is_number(k), field.try_cast("double"))


def coerce_id(field: Column, k: Column) -> Column:
    """Live-path id coercion.

    A JSON number is truncated toward zero; a string holding an integer (white
    space allowed) is read as that integer. Anything that does not fit in 32 bits,
    NaN, or other text gives null.
    """
    text = field.cast("string")
    return F.when(_is_number(k), field.try_cast("double").try_cast("int")).when(
        is_string(k) & text.rlike(_INT_TEXT), text.try_cast("int")
    )


def coerce_measure(field: Column, k: Column) -> Column:
    """Live-path measure coercion.

    A JSON number, or a string holding a decimal number, NaN or infinity (white
    space allowed), as a double; anything else gives null.
    """
    text = field.cast("string")
    return F.when(_is_number(k), field.try_cast("double")).when(
        is_string(k) & text.rlike(_DECIMAL_TEXT), text.try_cast("double")
    )


def fence(df: DataFrame) -> DataFrame:
    """Keep filters on these columns from being rewritten into their defining expressions.

    Catalyst pushes a filter through a projection by substituting each column's
    expression, so a later ``where(event_ts IS NOT NULL)`` would re-run the JSON
    parse inside the filter, once per reference, before any repartition. Passing
    the rows through ``inline(array(struct(...)))`` makes them generator output,
    which filters cannot be pushed beneath; the parse then runs once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
