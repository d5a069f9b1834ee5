"""Column expressions for periods (months encoded as YYYYMM integers) and timestamps."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratebook.functions.arrays import let
from ratebook.functions.text import WHITE_SPACE, strip_latin_accents

# Month names used in bulletin headings, January to December.
SPANISH_MONTHS = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)

EARLIEST_YEAR = 1900
TIME_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def month_to_period(heading: Column, months: Sequence[str] = SPANISH_MONTHS) -> Column:
    """Parse a heading such as ``Junio 2025`` into 202506, ignoring case and accents.

    Return 0 if the heading is not two words, month 00 if the month name is unknown, and null if the
    year is not one to seven digits. Use :func:`is_valid_period` to filter out these cases.
    """

    def parse_words(words: Column) -> Column:
        month_name = F.get(words, 0)
        year = F.get(words, 1)
        month = F.array_position(
            F.lit(list(months)), F.lower(strip_latin_accents(month_name))
        )
        period = year.try_cast("int") * 100 + month.cast("int")
        return F.when(F.array_size(words) != 2, 0).when(
            year.rlike(r"\A[0-9]{1,7}\z"), period
        )

    return let(
        F.regexp_extract_all(heading, F.lit(f"[^{WHITE_SPACE}]+"), 0), parse_words
    )


def period_year(period: Column) -> Column:
    """Extract the year from a period."""
    return F.floor(period / 100).cast("int")


def is_valid_period(period: Column, seen_at: Column) -> Column:
    """Return whether a period is a valid month no later than the year after ``seen_at``."""
    is_valid_year = period_year(period).between(EARLIEST_YEAR, F.year(seen_at) + 1)
    return is_valid_year & (period % 100).between(1, 12)


def to_period(timestamp: Column) -> Column:
    """Convert a date or timestamp to its period."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def period_start_date(period: Column) -> Column:
    """Return the first day of a valid period."""
    return F.make_date(period_year(period), period % 100, F.lit(1))


def period_to_month_index(period: Column) -> Column:
    """Convert a valid period to an index in which consecutive months differ by one."""
    return period_year(period) * 12 + period % 100 - 1


def month_index_to_period(index: Column) -> Column:
    """Convert a month index to a period. Inverse of :func:`period_to_month_index`."""
    return (F.floor(index / 12) * 100 + index % 12 + 1).cast("int")


def parse_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` as a ``timestamp_ntz``, or return null if invalid."""
    return F.when(
        text.rlike(rf"\A(?!0000){TIME_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def ntz_to_instant(timestamp: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC in any session time zone. Watermarks need instants."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), timestamp))


def instant_to_ntz(instant: Column) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC. Inverse of :func:`ntz_to_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def format_time(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``YYYY-MM-DD HH:MM:SS``, regardless of session time zone."""
    return F.substring_index(timestamp.cast("string"), ".", 1)
