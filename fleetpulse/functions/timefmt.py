"""Instants: ISO-8601 parsing and formatting, UTC buckets, UTF-8 text.

All helpers are independent of the session time zone: a text without an offset is
read as UTC and buckets are computed from epoch arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T' or one space, time with up to six fraction digits, optional offset.
ISO_INSTANT = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$"


def parse_iso_instant(text: Column) -> Column:
    """Read ISO-8601 date-time text as a UTC instant; null when unreadable.

    Accepts ``T`` or one space before the time, a fraction of up to six digits and
    an offset ``Z``, ``+hh:mm`` or ``-hh:mm``; no offset means UTC. Impossible
    dates or times (hour 29, February 30) give null.
    """
    # Once the pattern matched, an offset is a trailing 'Z' or a sign six characters from the end.
    has_offset = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    with_zone = F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT), with_zone.try_cast("timestamp"))


def iso_utc_text(ts: Column) -> Column:
    """An instant as ISO-8601 UTC text with six fraction digits and '+00:00'.

    Formats in the session clock, which jobs pin to UTC (``session.use_utc``).
    """
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def utc_floor(ts: Column, unit_seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``unit_seconds`` holding ``ts``."""
    micros = F.unix_micros(ts)
    width = F.lit(unit_seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utf8_text(binary: Column) -> Column:
    """Bytes decoded as UTF-8, invalid sequences replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(binary.cast("string"))
