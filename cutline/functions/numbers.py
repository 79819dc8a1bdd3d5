"""Column expressions for numeric parsing and NaN-safe comparisons."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_number(value: Column) -> Column:
    """Cast to double: true becomes 1, false becomes 0, and non-numeric text becomes null.

    Text may be padded with spaces or control characters and may include a sign and an exponent.
    ``NaN`` and ``Infinity`` are accepted.
    """
    return value.try_cast("double")


def parse_leading_numbers(line: Column, count: int) -> Column:
    """Parse the first ``count`` comma-separated fields of a line, as in :func:`to_number`.

    Quoting is not supported. The array is shorter than ``count`` if the line has fewer fields.
    """
    return F.slice(F.split(line, ",", count + 1), 1, count).try_cast("array<double>")


def is_finite(value: Column) -> Column:
    """Check that the value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def at_least(value: Column, bound: Column | float) -> Column:
    """Return ``value >= bound``, but false for NaN, which Spark would order above every bound."""
    return ~F.isnan(value) & (value >= bound)
