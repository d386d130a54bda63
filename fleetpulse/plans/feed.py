"""One folder of feed tables and the DataFrames every job derives from it.

``Feed`` builds each derived DataFrame lazily and at most once per object, so a
job that needs, say, labelled events and silver rows plans both from the same
scan definitions. Nothing is computed until a job runs an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import classify, envelopes, parsing, quality, route, status
from fleetpulse.session import compile_long_steps, keep_last_of_repeated_names, use_utc
from fleetpulse.sources.tables import read_table, spread

MESSAGES = "bus_messages"
ROUTE_DOCS = "route_docs"
ROSTER = "fleet_roster"
STATUS_PRIOR = "status_prior"


class Feed:
    """Tables of one feed folder (``<base>/<table>.parquet``) and their derivations."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        use_utc(spark)
        keep_last_of_repeated_names(spark)
        compile_long_steps(spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    # Inputs.
    @cached_property
    def messages(self) -> DataFrame:
        return spread(self.table(MESSAGES))

    @cached_property
    def route_docs(self) -> DataFrame:
        return self.table(ROUTE_DOCS)

    @cached_property
    def roster(self) -> DataFrame:
        return self.table(ROSTER)

    @cached_property
    def status_prior(self) -> DataFrame:
        return self.table(STATUS_PRIOR).select(*status.STATUS_COLUMNS)

    # Route.
    @cached_property
    def stations(self) -> DataFrame:
        return route.load_route(self.route_docs)

    @cached_property
    def station_dim(self) -> DataFrame:
        return route.station_dimension(self.stations)

    # Lake path.
    @cached_property
    def bronze(self) -> DataFrame:
        return envelopes.decode_envelopes(self.messages)

    @cached_property
    def lenient(self) -> DataFrame:
        return parsing.parse_lenient(self.bronze)

    def lenient_only(self, *names: str) -> DataFrame:
        """Lenient rows with just the named fields parsed (plus keys, broker time, payload)."""
        return parsing.parse_lenient(self.bronze, only=names)

    def kept_only(self, *names: str) -> DataFrame:
        """Rows silver keeps, with the fields its checks read plus the named ones parsed."""
        return self.lenient_only(*quality.CHECKED_FIELDS, *names).where(quality.is_kept())

    @cached_property
    def silver(self) -> DataFrame:
        return quality.silver_rows(self.lenient)

    # Live path.
    @cached_property
    def outcomes(self) -> DataFrame:
        return parsing.strict_outcomes(self.bronze, self.station_dim)

    @cached_property
    def accepted(self) -> DataFrame:
        return parsing.accepted(self.outcomes)

    @cached_property
    def labelled(self) -> DataFrame:
        return classify.label_events(self.accepted)

    @cached_property
    def status_rows(self) -> DataFrame:
        return status.status_rows(self.labelled)

    @cached_property
    def status_resolved(self) -> DataFrame:
        return status.last_write_wins(self.status_rows)

    @cached_property
    def status_upserted(self) -> DataFrame:
        return status.merge_status(self.status_prior, self.status_resolved)
