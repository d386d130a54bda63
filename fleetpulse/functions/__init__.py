"""Column expressions shared by the operators. All run inside the JVM."""

from fleetpulse.functions.json_fields import (
    WIRE_FIELDS,
    as_double,
    as_exact_int,
    as_string,
    coerce_id,
    coerce_measure,
    is_json_object,
    is_present,
    kind,
    payload_elements,
    payload_fields,
)
from fleetpulse.functions.numbers import microdegrees, round_half_even_2
from fleetpulse.functions.timefmt import iso_utc_text, parse_iso_instant, utc_date, utc_floor, utf8_text

__all__ = [
    "WIRE_FIELDS",
    "as_double",
    "as_exact_int",
    "as_string",
    "coerce_id",
    "coerce_measure",
    "is_json_object",
    "is_present",
    "kind",
    "iso_utc_text",
    "microdegrees",
    "parse_iso_instant",
    "payload_elements",
    "payload_fields",
    "round_half_even_2",
    "utc_date",
    "utc_floor",
    "utf8_text",
]
