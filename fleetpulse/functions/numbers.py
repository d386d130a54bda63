"""Numeric expressions with exactly specified rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_POS_INF = float("inf")
_NEG_INF = float("-inf")


def round_half_even_2(x: Column) -> Column:
    """Round a double to 2 decimals, half to even on its exact binary value.

    Spark's ``round``/``bround`` work on the shortest decimal spelling of the
    double, which differs from exact-binary rounding at apparent ties (2.675 is
    really 2.67499...). ``format_number`` uses ``java.text.DecimalFormat``, which
    rounds the exact binary value half-even. NaN and infinities pass through.
    """
    special = F.isnan(x) | (x == F.lit(_POS_INF)) | (x == F.lit(_NEG_INF))
    return F.when(special, x).otherwise(F.call_function("format_number", x, F.lit("0.00")).try_cast("double"))


def microdegrees(x: Column) -> Column:
    """A coordinate in whole microdegrees, the route match key; null for NaN/inf."""
    return F.round(x * F.lit(1_000_000.0)).try_cast("bigint")
