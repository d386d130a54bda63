"""The two payload parsing policies.

* Lenient (lake path): every bronze row yields typed columns; a field keeps its
  value only when the JSON holds the declared kind, otherwise that field alone is
  null.
* Strict (live path): a payload is accepted only when the eight fields labelling
  needs are present and coercible; ids and measures are coerced even from
  strings. Every other row gets the first reason it fails, so accepted rows and
  rejects partition the input exactly.

Both read bronze-shaped rows (``value`` as text plus broker coordinates) and share
one parse, in which the policies differ only for payloads that are not as declared.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.json_fields import (
    WIRE_FIELDS,
    as_double,
    as_exact_int,
    as_string,
    coerce_id,
    coerce_measure,
    fence,
    is_json_object,
    is_present,
    is_string,
    kind,
    payload_elements,
    payload_fields,
    plain_fields,
    typed_payload,
)
from fleetpulse.functions.timefmt import parse_iso_instant

KEY_COLUMNS = ["topic", "partition", "offset"]

LENIENT_COLUMNS = KEY_COLUMNS + [
    "event_id",
    "bus_id",
    "driver_id",
    "next_station",
    "event_ts",
    "lat",
    "lon",
    "speed_kmh",
    "acceleration_ms2",
    "ingestion_ts",
]

STRICT_COLUMNS = KEY_COLUMNS + [
    "event_id",
    "bus_id",
    "driver_id",
    "next_station",
    "event_ts",
    "lat",
    "lon",
    "speed_kmh",
    "acceleration_ms2",
]

# Fields the live path needs; event_id and ingestion_ts are optional there.
REQUIRED_LIVE_FIELDS = (
    "bus_id",
    "driver_id",
    "next_station",
    "timestamp",
    "lat",
    "lon",
    "speed_kmh",
    "acceleration_ms2",
)

INSTANT_FIELDS = ("timestamp", "ingestion_ts")

# Reject reasons, in the order they are checked.
REJECT_REASONS = ("not_object", "missing_field", "bad_id", "bad_station", "bad_number", "bad_timestamp")

def _kind_col(name: str) -> str:
    return f"_k_{name}"


def _text_col(name: str) -> str:
    return f"_t_{name}"


def _parsed(bronze: DataFrame, names: Sequence[str] = WIRE_FIELDS) -> DataFrame:
    """Key columns, broker time, payload text and the parsed payload with the named fields.

    A payload with all these fields in their declared kinds is in ``plain``. Any other is in ``p``,
    as variants, with one column per field for its JSON kind. Later expressions refer
    to the kind columns, so each kind is computed once per row (Catalyst does not
    inline a costly expression into several consumers). The texts of instants, which
    reading them takes several looks at, are columns for the same reason.
    """
    value, plain = F.col("value"), F.col("plain")
    parsed = bronze.select(
        *KEY_COLUMNS, F.col("timestamp").alias("broker_ts"), "value", typed_payload(value, names).alias("_typed")
    )
    kept = [*KEY_COLUMNS, "broker_ts", "value"]
    parsed = parsed.select(*kept, plain_fields(F.col("_typed"), value, names).alias("plain"))
    parsed = parsed.select(*kept, "plain", F.when(plain.isNull(), payload_elements(value)).alias("_elements"))
    fields = F.when(plain.isNull(), payload_fields(F.col("_elements"), value))
    parsed = parsed.select(*kept, "plain", fields.alias("p"))
    texts = [name for name in INSTANT_FIELDS if name in names]
    return parsed.select(
        "*",
        *[kind(F.col("p")[name]).alias(_kind_col(name)) for name in names],
        *[F.coalesce(plain[name], F.col("p")[name].try_cast("string")).alias(_text_col(name)) for name in texts],
    )


def _field(name: str) -> tuple[Column, Column]:
    return F.col("p")[name], F.col(_kind_col(name))


def _read(name: str, otherwise: Callable[[Column, Column], Column]) -> Column:
    """A field as declared, or what ``otherwise`` makes of its variant and kind."""
    return F.coalesce(F.col("plain")[name], otherwise(*_field(name)))


def _measure(name: str, otherwise: Callable[[Column, Column], Column]) -> Column:
    """As ``_read``; a plain minus zero becomes zero, as in a variant."""
    return F.coalesce(F.col("plain")[name] + F.lit(0.0), otherwise(*_field(name)))


def _instant(name: str) -> Column:
    is_text = F.col("plain").isNotNull() | is_string(F.col(_kind_col(name)))
    return F.when(is_text, parse_iso_instant(F.col(_text_col(name))))


def lenient_fields(prefix: str = "", only: Sequence[str] | None = None) -> list[Column]:
    """Lenient typed columns from ``_parsed`` rows (all ten, or the names in ``only``).

    A field keeps its value only when it has the declared JSON kind; a payload
    that is not an object has no fields, so all its columns are null.
    """
    columns = {
        "event_id": lambda: _read("event_id", as_string),
        "bus_id": lambda: _read("bus_id", as_exact_int),
        "driver_id": lambda: _read("driver_id", as_exact_int),
        "next_station": lambda: _read("next_station", as_exact_int),
        "event_ts": lambda: _instant("timestamp"),
        "lat": lambda: _measure("lat", as_double),
        "lon": lambda: _measure("lon", as_double),
        "speed_kmh": lambda: _measure("speed_kmh", as_double),
        "acceleration_ms2": lambda: _measure("acceleration_ms2", as_double),
        "ingestion_ts": lambda: _instant("ingestion_ts"),
    }
    return [read().alias(prefix + name) for name, read in columns.items() if only is None or name in only]


def parse_lenient(bronze: DataFrame, only: Sequence[str] | None = None) -> DataFrame:
    """Lenient parse of bronze rows: ``LENIENT_COLUMNS`` plus ``broker_ts`` and ``value``.

    ``only`` limits the parsed fields to those a job needs. The fence below keeps
    filters from re-running the parse but also stops column pruning, so naming the
    fields here is what lets Catalyst drop the others (and prune the JSON schema).
    """
    names = [
        field for field in WIRE_FIELDS if only is None or ("event_ts" if field == "timestamp" else field) in only
    ]
    return fence(_parsed(bronze, names).select(*KEY_COLUMNS, *lenient_fields(only=only), "broker_ts", "value"))


def parse_events_lenient(bronze: DataFrame) -> DataFrame:
    """One typed row per bronze row; bad or missing fields become null."""
    return parse_lenient(bronze).select(*LENIENT_COLUMNS)


def strict_outcomes(bronze: DataFrame, station_dim: DataFrame, with_lenient: bool = False) -> DataFrame:
    """Every bronze row with its coerced columns, its station and ``reason``.

    ``reason`` is null for accepted rows. The station lookup is one broadcast hash
    join against the station dimension, whose size is bounded by a single route
    document; it both validates ``next_station`` and attaches the limit and match
    keys the labelling needs, so no later join is required. ``with_lenient`` also
    returns the lenient columns, prefixed ``l_``, from the same single parse.
    """
    names = WIRE_FIELDS if with_lenient else ("event_id", *REQUIRED_LIVE_FIELDS)
    parsed, plain = _parsed(bronze, names), F.col("plain").isNotNull()
    present = F.lit(True)
    for name in REQUIRED_LIVE_FIELDS:
        present = present & is_present(F.col(_kind_col(name)))
    typed = parsed.select(
        *KEY_COLUMNS,
        "broker_ts",
        "value",
        (plain | is_json_object(F.col("p"))).alias("_object"),
        (plain | present).alias("_present"),
        _read("event_id", as_string).alias("event_id"),
        _read("bus_id", coerce_id).alias("bus_id"),
        _read("driver_id", coerce_id).alias("driver_id"),
        _read("next_station", as_exact_int).alias("next_station"),
        _instant("timestamp").alias("event_ts"),
        _measure("lat", as_double).alias("lat"),
        _measure("lon", as_double).alias("lon"),
        _measure("speed_kmh", coerce_measure).alias("speed_kmh"),
        _measure("acceleration_ms2", coerce_measure).alias("acceleration_ms2"),
        *(lenient_fields("l_") if with_lenient else []),
    )
    typed = fence(typed)
    joined = typed.join(
        F.broadcast(station_dim),
        typed["next_station"] == station_dim["station_id"],
        "left",
    )
    bad_number = (
        F.col("lat").isNull()
        | F.col("lon").isNull()
        | F.col("speed_kmh").isNull()
        | F.col("acceleration_ms2").isNull()
    )
    reason = (
        F.when(~F.col("_object"), F.lit("not_object"))
        .when(~F.col("_present"), F.lit("missing_field"))
        .when(F.col("bus_id").isNull() | F.col("driver_id").isNull(), F.lit("bad_id"))
        .when(F.col("station_id").isNull(), F.lit("bad_station"))
        .when(bad_number, F.lit("bad_number"))
        .when(F.col("event_ts").isNull(), F.lit("bad_timestamp"))
    )
    return joined.withColumn("reason", reason).drop("_object", "_present")


def accepted(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("reason").isNull())


def parse_events_strict(bronze: DataFrame, station_dim: DataFrame) -> DataFrame:
    """Rows the live path accepts, with coerced columns."""
    return accepted(strict_outcomes(bronze, station_dim)).select(*STRICT_COLUMNS)


def event_rejects(bronze: DataFrame, station_dim: DataFrame) -> DataFrame:
    """Rows the live path refuses, with the payload text and the first failing check."""
    outcomes = strict_outcomes(bronze, station_dim)
    return outcomes.where(F.col("reason").isNotNull()).select(*KEY_COLUMNS, "value", "reason")


# The same rules as SQL for DuckDB (tables registered as views under their names), used to
# check the jobs. Each payload field gets its JSON kind (k_*) and text (t_*).
def _sql_field(name: str) -> str:
    return (
        f"CASE WHEN is_object THEN json_type(value, '$.{name}') END AS k_{name},\n"
        f"        CASE WHEN is_object THEN json_extract_string(value, '$.{name}') END AS t_{name}"
    )


def _sql_instant(name: str) -> str:
    return (
        f"CASE WHEN k_{name} = 'VARCHAR' AND regexp_full_match(t_{name}, "
        r"'\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') "
        f"THEN TRY_CAST(CASE WHEN regexp_matches(t_{name}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN t_{name} "
        f"ELSE t_{name} || 'Z' END AS TIMESTAMPTZ) END"
    )


def _sql_int(name: str) -> str:
    return f"CASE WHEN k_{name} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(t_{name} AS INTEGER) END"


def _sql_number(name: str) -> str:
    return f"CASE WHEN k_{name} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(t_{name} AS DOUBLE) END"


def _sql_stripped(name: str) -> str:
    return rf"regexp_replace(t_{name}, '^\s+|\s+$', '', 'g')"


def _sql_coerced_id(name: str) -> str:
    return (
        f"CASE WHEN k_{name} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN TRY_CAST(trunc(CAST(t_{name} AS DOUBLE)) AS INTEGER) "
        f"WHEN k_{name} = 'VARCHAR' AND regexp_full_match({_sql_stripped(name)}, '[+-]?[0-9]+') "
        f"THEN TRY_CAST({_sql_stripped(name)} AS INTEGER) END"
    )


def _sql_coerced_measure(name: str) -> str:
    return (
        f"CASE WHEN k_{name} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(t_{name} AS DOUBLE) "
        f"WHEN k_{name} = 'VARCHAR' AND regexp_full_match({_sql_stripped(name)}, "
        r"'(?i)[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|nan|inf|infinity)') "
        f"THEN TRY_CAST({_sql_stripped(name)} AS DOUBLE) END"
    )


PAYLOAD_FIELDS_CTE = (
    """payloads AS (
    SELECT topic, "partition", "offset", "timestamp" AS broker_ts, decode("value") AS value
    FROM bus_messages
), objects AS (
    SELECT *, coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, FALSE) AS is_object
    FROM payloads
), fields AS (
    SELECT *,
        """
    + ",\n        ".join(_sql_field(name) for name in WIRE_FIELDS)
    + """
    FROM objects
)"""
)

LENIENT_EVENTS_CTE = (
    PAYLOAD_FIELDS_CTE
    + """, lenient AS (
    SELECT topic, "partition", "offset", broker_ts, value,
        CASE WHEN k_event_id = 'VARCHAR' THEN t_event_id END AS event_id,
        """
    + f"{_sql_int('bus_id')} AS bus_id,\n        {_sql_int('driver_id')} AS driver_id,\n"
    + f"        {_sql_int('next_station')} AS next_station,\n        {_sql_instant('timestamp')} AS event_ts,\n"
    + f"        {_sql_number('lat')} AS lat,\n        {_sql_number('lon')} AS lon,\n"
    + f"        {_sql_number('speed_kmh')} AS speed_kmh,\n        {_sql_number('acceleration_ms2')} AS acceleration_ms2,\n"
    + f"        {_sql_instant('ingestion_ts')} AS ingestion_ts\n    FROM fields\n)"
)

LENIENT_EVENTS_SQL = (
    "WITH "
    + LENIENT_EVENTS_CTE
    + """
SELECT topic, "partition", "offset", event_id, bus_id, driver_id, next_station, event_ts,
       lat, lon, speed_kmh, acceleration_ms2, ingestion_ts
FROM lenient"""
)


def strict_outcomes_cte(stations_cte: str) -> str:
    """CTEs ending in ``outcomes``: every record with coerced columns and its reject reason."""
    present = " AND ".join(f"(k_{n} IS NOT NULL AND k_{n} <> 'NULL')" for n in REQUIRED_LIVE_FIELDS)
    return (
        PAYLOAD_FIELDS_CTE
        + f""", stations AS ({stations_cte}
), coerced AS (
    SELECT topic, "partition", "offset", broker_ts, value, is_object,
        {present} AS present,
        CASE WHEN k_event_id = 'VARCHAR' THEN t_event_id END AS event_id,
        {_sql_coerced_id('bus_id')} AS bus_id,
        {_sql_coerced_id('driver_id')} AS driver_id,
        {_sql_int('next_station')} AS next_station,
        {_sql_instant('timestamp')} AS event_ts,
        {_sql_number('lat')} AS lat,
        {_sql_number('lon')} AS lon,
        {_sql_coerced_measure('speed_kmh')} AS speed_kmh,
        {_sql_coerced_measure('acceleration_ms2')} AS acceleration_ms2
    FROM fields
), outcomes AS (
    SELECT c.*, s.station_id,
        CASE WHEN NOT is_object THEN 'not_object'
             WHEN NOT present THEN 'missing_field'
             WHEN c.bus_id IS NULL OR c.driver_id IS NULL THEN 'bad_id'
             WHEN s.station_id IS NULL THEN 'bad_station'
             WHEN c.lat IS NULL OR c.lon IS NULL OR c.speed_kmh IS NULL OR c.acceleration_ms2 IS NULL THEN 'bad_number'
             WHEN c.event_ts IS NULL THEN 'bad_timestamp'
        END AS reason
    FROM coerced c LEFT JOIN stations s ON s.station_id = c.next_station
)"""
    )


def _strict_statement(select: str) -> str:
    from fleetpulse.operators.route import ROUTE_STATIONS_SQL

    return "WITH " + strict_outcomes_cte(ROUTE_STATIONS_SQL) + "\n" + select


STRICT_EVENTS_SQL = _strict_statement(
    """SELECT topic, "partition", "offset", event_id, bus_id, driver_id, next_station, event_ts,
       lat, lon, speed_kmh, acceleration_ms2
FROM outcomes WHERE reason IS NULL"""
)

EVENT_REJECTS_SQL = _strict_statement(
    """SELECT topic, "partition", "offset", value, reason FROM outcomes WHERE reason IS NOT NULL"""
)
