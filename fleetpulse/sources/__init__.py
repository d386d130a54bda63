"""Readers for the feed and its dimension tables, batch and streaming."""

from fleetpulse.sources.schemas import (
    ENVELOPE_SCHEMA,
    ROSTER_SCHEMA,
    ROUTE_DOC_SCHEMA,
    STATUS_SCHEMA,
)
from fleetpulse.sources.tables import read_table, table_path
from fleetpulse.sources.streams import read_envelope_stream, read_payload_stream, read_table_stream

__all__ = [
    "ENVELOPE_SCHEMA",
    "ROSTER_SCHEMA",
    "ROUTE_DOC_SCHEMA",
    "STATUS_SCHEMA",
    "read_envelope_stream",
    "read_payload_stream",
    "read_table",
    "read_table_stream",
    "table_path",
]
