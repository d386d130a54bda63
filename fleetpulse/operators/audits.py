"""Feed audits: resends, late delivery, latency, silence, floods, coverage.

Every audit is a hash aggregate with a map-side partial step on its grouping
key, so a hot bus or a hot hour reaches the shuffle as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.json_fields import json_kind, whole_value
from fleetpulse.functions.timefmt import utc_floor
from fleetpulse.operators.quality import is_kept
from fleetpulse.operators.sequences import seconds_between, with_previous

QUANTILE_ACCURACY = 10_000  # rank error at most n / 10,000


def duplicate_event_audit(lenient: DataFrame) -> DataFrame:
    """Event ids delivered more than once, with copies, distinct payloads and delivery span.

    Payloads are compared by their SHA-256 digest, so the distinct count shuffles
    32-byte digests rather than every payload text (which can be kilobytes).
    """
    return (
        lenient.where(F.col("event_id").isNotNull())
        .withColumn("_digest", F.sha2(F.col("value"), 256))
        .groupBy("event_id")
        .agg(
            F.min("bus_id").alias("bus_id"),
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("_digest").alias("distinct_payloads"),
            F.min("broker_ts").alias("first_broker_ts"),
            F.max("broker_ts").alias("last_broker_ts"),
        )
        .where(F.col("copies") > 1)
    )


def late_arrival_audit(lenient: DataFrame, threshold_seconds: float = 60.0) -> DataFrame:
    """Per bus: messages reaching the broker more than a minute after their event time."""
    delay = seconds_between(F.col("broker_ts"), F.col("event_ts"))
    rows = lenient.where(F.col("bus_id").isNotNull() & F.col("event_ts").isNotNull()).select("bus_id", delay.alias("delay"))
    return (
        rows.groupBy("bus_id")
        .agg(
            F.count_if(F.col("delay") > threshold_seconds).alias("late_messages"),
            F.count(F.lit(1)).alias("messages"),
            F.max("delay").alias("max_delay_seconds"),
        )
        .where(F.col("late_messages") > 0)
    )


def ingestion_latency_quantiles(lenient: DataFrame) -> DataFrame:
    """Per UTC hour of event time: tracker-to-gateway latency, exact count/mean/max, approximate p50/p95."""
    latency = seconds_between(F.col("ingestion_ts"), F.col("event_ts"))
    rows = lenient.where(F.col("event_ts").isNotNull() & F.col("ingestion_ts").isNotNull()).select(
        utc_floor(F.col("event_ts"), 3600).alias("hour_start"), latency.alias("latency")
    )
    agg = rows.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("latency").alias("mean_latency"),
        F.max("latency").alias("max_latency"),
        F.percentile_approx("latency", [0.5, 0.95], QUANTILE_ACCURACY).alias("q"),
    )
    return agg.select(
        "hour_start",
        "messages",
        "mean_latency",
        "max_latency",
        F.col("q")[0].alias("p50_latency"),
        F.col("q")[1].alias("p95_latency"),
    )


def bus_silence_gaps(silver: DataFrame, gap_seconds: float = 120.0) -> DataFrame:
    """Periods longer than two minutes between consecutive distinct event times of a bus."""
    instants = silver.select("bus_id", "event_ts").distinct()
    paired = with_previous(instants, ["bus_id"], ["event_ts"], ["event_ts"])
    gap = seconds_between(F.col("event_ts"), F.col("prev_event_ts"))
    return paired.where(gap > gap_seconds).select(
        "bus_id",
        F.col("prev_event_ts").alias("gap_start"),
        F.col("event_ts").alias("gap_end"),
        gap.alias("gap_seconds"),
    )


def chatty_tracker_minutes(lenient: DataFrame, top: int = 20) -> DataFrame:
    """The bus-minutes with the most messages.

    ``orderBy().limit()`` plans as a per-task top-k followed by one small merge;
    the final rank numbering runs over at most ``top`` rows.
    """
    per_minute = (
        lenient.where(F.col("bus_id").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("bus_id", utc_floor(F.col("event_ts"), 60).alias("minute_start"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    order = [F.col("messages").desc(), F.col("minute_start").asc(), F.col("bus_id").asc()]
    best = per_minute.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "bus_id", "minute_start", "messages"
    )


def roster_coverage(lenient: DataFrame, roster: DataFrame) -> DataFrame:
    """Buses in the register and buses in the feed, matched as 64-bit ids."""
    feed = (
        lenient.where(F.col("bus_id").isNotNull())
        .groupBy(F.col("bus_id").cast("bigint").alias("bus_id"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )
    listed = roster.select("bus_id", "route_id", F.lit(True).alias("listed"))
    joined = feed.join(listed, on="bus_id", how="full_outer")
    return joined.select(
        "bus_id",
        F.coalesce(F.col("listed"), F.lit(False)).alias("in_roster"),
        F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("messages"),
        "first_event_ts",
        "last_event_ts",
        "route_id",
    )


def driver_mismatch_audit(silver: DataFrame, roster: DataFrame) -> DataFrame:
    """Buses whose trackers report drivers other than the one the register assigns.

    Counted per (bus, driver) first, so the final per-bus step sees at most one
    row per distinct driver and the id list is bounded by the number of drivers.
    """
    assigned = roster.where(F.col("driver_id").isNotNull()).select(
        F.col("bus_id").alias("r_bus_id"), F.col("driver_id").alias("roster_driver_id")
    )
    joined = silver.join(assigned, silver["bus_id"].cast("bigint") == assigned["r_bus_id"], "inner")
    mismatched = joined.where(
        F.col("driver_id").isNotNull() & (F.col("driver_id") != F.col("roster_driver_id"))
    )
    per_driver = mismatched.groupBy("r_bus_id", "roster_driver_id", "driver_id").agg(F.count(F.lit(1)).alias("n"))
    return per_driver.groupBy("r_bus_id", "roster_driver_id").agg(
        F.sort_array(F.collect_list("driver_id")).alias("reported_driver_ids"),
        F.sum("n").alias("mismatched_events"),
    ).select(
        F.col("r_bus_id").alias("bus_id"),
        "roster_driver_id",
        "reported_driver_ids",
        F.col("mismatched_events").cast("bigint").alias("mismatched_events"),
    )


def bronze_silver_reconciliation(outcomes_with_lenient: DataFrame) -> DataFrame:
    """Per UTC hour of broker time: raw messages, rows silver keeps, rows the live path accepts.

    Takes ``parsing.strict_outcomes(..., with_lenient=True)``, so both policies
    come from one parse of each payload and one aggregation.
    """
    agg = outcomes_with_lenient.groupBy(utc_floor(F.col("broker_ts"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(is_kept("l_")).alias("silver_rows"),
        F.count_if(F.col("reason").isNull()).alias("live_accepted"),
    )
    return agg.select(
        "hour_start",
        "bronze_rows",
        "silver_rows",
        "live_accepted",
        (F.col("bronze_rows") - F.col("live_accepted")).alias("live_rejected"),
        (F.col("bronze_rows") - F.col("silver_rows")).alias("silver_dropped"),
    )


def _lenient_sql(select: str) -> str:
    from fleetpulse.operators.parsing import LENIENT_EVENTS_CTE

    return "WITH " + LENIENT_EVENTS_CTE + "\n" + select


# JSON kinds in which the wire format has each field.
_TEXT, _WHOLE, _NUMBER = ("string",), ("integer",), ("integer", "decimal")
WIRE_KINDS = {
    "event_id": _TEXT,
    "bus_id": _WHOLE,
    "driver_id": _WHOLE,
    "next_station": _WHOLE,
    "timestamp": _TEXT,
    "lat": _NUMBER,
    "lon": _NUMBER,
    "speed_kmh": _NUMBER,
    "acceleration_ms2": _NUMBER,
    "ingestion_ts": _TEXT,
}


def payload_field_profile(bronze: DataFrame) -> DataFrame:
    """Which top-level fields payloads have, in which JSON kind, how often and since when.

    Every field counts, known or not; a name repeated in one object counts with its last
    value. Payloads that are not exactly one JSON object are left out. ``expected`` tells
    whether the wire format has the field in that kind.
    """
    payloads = bronze.select(
        F.col("value").alias("text"), F.col("timestamp").alias("broker_ts"), whole_value(F.col("value")).alias("payload")
    )
    fields = payloads.lateralJoin(bronze.sparkSession.tvf.variant_explode(F.col("payload").outer()))
    fields = fields.where(F.col("key").isNotNull())  # elements of an array have no name
    kind = json_kind(F.col("value"), F.col("key"), F.col("text")).alias("kind")
    kinds = fields.select(F.col("key").alias("field"), kind, "broker_ts")
    expected = F.lit(False)
    for name, usual in WIRE_KINDS.items():
        expected = expected | ((F.col("field") == name) & F.col("kind").isin(*usual))
    return kinds.groupBy("field", "kind").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("broker_ts").alias("first_broker_ts"),
        F.max("broker_ts").alias("last_broker_ts"),
    ).withColumn("expected", expected)


# The same results as SQL for DuckDB (tables registered as views under their names), used to
# check the jobs.
DUPLICATE_EVENT_AUDIT_SQL = _lenient_sql(
    """SELECT event_id, min(bus_id) AS bus_id, count(*) AS copies, count(DISTINCT value) AS distinct_payloads,
       min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM lenient WHERE event_id IS NOT NULL
GROUP BY event_id HAVING count(*) > 1"""
)

LATE_ARRIVAL_AUDIT_SQL = _lenient_sql(
    """SELECT bus_id,
       count(*) FILTER (WHERE (epoch_us(broker_ts) - epoch_us(event_ts)) / 1e6 > 60) AS late_messages,
       count(*) AS messages,
       max((epoch_us(broker_ts) - epoch_us(event_ts)) / 1e6) AS max_delay_seconds
FROM lenient WHERE bus_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY bus_id
HAVING count(*) FILTER (WHERE (epoch_us(broker_ts) - epoch_us(event_ts)) / 1e6 > 60) > 0"""
)

CHATTY_TRACKER_MINUTES_SQL = _lenient_sql(
    """SELECT CAST(row_number() OVER (ORDER BY messages DESC, minute_start, bus_id) AS INTEGER) AS "rank",
       bus_id, minute_start, messages
FROM (
    SELECT bus_id, to_timestamp(epoch_us(event_ts) // 60000000 * 60) AS minute_start, count(*) AS messages
    FROM lenient WHERE bus_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY ALL
)
QUALIFY "rank" <= 20"""
)

ROSTER_COVERAGE_SQL = _lenient_sql(
    """SELECT coalesce(f.bus_id, r.bus_id) AS bus_id, r.bus_id IS NOT NULL AS in_roster,
       coalesce(f.messages, 0) AS messages, f.first_event_ts, f.last_event_ts, r.route_id
FROM (
    SELECT CAST(bus_id AS BIGINT) AS bus_id, count(*) AS messages,
           min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
    FROM lenient WHERE bus_id IS NOT NULL GROUP BY 1
) f
FULL OUTER JOIN fleet_roster r ON r.bus_id = f.bus_id"""
)

def _silence_gaps_sql() -> str:
    from fleetpulse.operators.parsing import LENIENT_EVENTS_CTE

    return (
        "WITH "
        + LENIENT_EVENTS_CTE
        + """, kept AS (
    SELECT DISTINCT bus_id, event_ts FROM lenient
    WHERE event_id IS NOT NULL AND bus_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
      AND event_ts IS NOT NULL AND NOT isnan(lat) AND lat BETWEEN -90 AND 90
      AND NOT isnan(lon) AND lon BETWEEN -180 AND 180 AND speed_kmh IS NOT NULL AND NOT speed_kmh < 0
), paired AS (
    SELECT bus_id, lag(event_ts) OVER (PARTITION BY bus_id ORDER BY event_ts) AS gap_start, event_ts AS gap_end
    FROM kept
)
SELECT bus_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM paired WHERE (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 120"""
    )


BUS_SILENCE_GAPS_SQL = _silence_gaps_sql()
