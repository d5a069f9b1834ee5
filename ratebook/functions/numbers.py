"""Parsing and rounding of published numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratebook.functions.arrays import let

# A cast alone would also accept forms such as 30d, 0x1p3 and NaN.
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_finite(number: Column) -> Column:
    """Return whether the number is neither NaN nor infinite, or null for null input."""
    return F.abs(number) < math.inf


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def normalize_separators(
    text: Column, thousands: str = ".", decimal: str = ","
) -> Column:
    """Remove thousands separators, then replace each decimal separator with a point."""
    return F.replace(F.replace(text, F.lit(thousands)), F.lit(decimal), F.lit("."))


def read_number(text: Column) -> Column:
    """Parse text in decimal-point notation as a finite double, or return null if invalid."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_locale_number(
    text: Column, thousands: str = ".", decimal: str = ","
) -> Column:
    """Parse a cell into ``struct<text, num>``: its normalized text and its numeric value, if any.

    Separator positions are not validated, so with the defaults ``9.33`` parses as 933.
    """
    return let(
        normalize_separators(text, thousands, decimal),
        lambda normalized: F.struct(
            normalized.alias("text"), read_number(normalized).alias("num")
        ),
    )


def round_rate(rate: Column) -> Column:
    """Round to two places, half to even on the scaled double: 0.125 -> 0.12, 8.345 -> 8.35."""
    return F.rint(rate * 100) / 100
