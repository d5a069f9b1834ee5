"""Rules for inferring a column's SQL storage type from its name and profile."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns whose names contain one of these keywords hold ID numbers and are stored as text.
IDENTIFIER_KEYWORDS = ("ruc", "cedula", "identificacion", "pasaporte")
# Columns whose names contain this keyword hold load timestamps.
LOAD_TIME_KEYWORD = "fecha_carga"

# Integer types from narrowest to widest, with their minimum and maximum values.
INTEGER_TYPES = {
    "TINYINT": (0, 255),
    "SMALLINT": (-(2**15), 2**15 - 1),
    "INT": (-(2**31), 2**31 - 1),
    "BIGINT": (-(2**63), 2**63 - 1),
}

# VARCHAR widths: the identifier minimum, the empty-column default, and the VARCHAR(MAX) threshold.
IDENTIFIER_WIDTH = 20
EMPTY_COLUMN_WIDTH = 50
MAX_SIZED_VARCHAR_LENGTH = 4000
VARCHAR_MAX = "VARCHAR(MAX)"
DATETIME = "DATETIME"

# DECIMAL scale bounds and minimum precision.
MIN_SCALE = 2
MAX_SCALE = 4
MIN_PRECISION = 10


def _varchar(max_len: Column, width: Column) -> Column:
    sized_type = F.format_string("VARCHAR(%d)", width)
    return F.when(max_len > MAX_SIZED_VARCHAR_LENGTH, VARCHAR_MAX).otherwise(sized_type)


def infer_identifier_type(max_len: Column) -> Column:
    """Return a VARCHAR type wide enough for ID numbers of the given length."""
    return _varchar(max_len, F.greatest(max_len, F.lit(IDENTIFIER_WIDTH)))


def infer_varchar_type(max_len: Column) -> Column:
    """Return a VARCHAR type with headroom of 20% plus ten characters over the longest value."""
    width = F.when(max_len == 0, EMPTY_COLUMN_WIDTH).otherwise(
        F.floor(max_len * 1.2) + 10
    )
    return _varchar(max_len, width)


def infer_integer_type(min_value: Column, max_value: Column) -> Column:
    """Return the narrowest integer type that holds both bounds."""
    candidates = [
        F.when((min_value >= low) & (max_value <= high), name)
        for name, (low, high) in INTEGER_TYPES.items()
    ]
    return F.coalesce(*candidates)


def format_magnitude(number: Column) -> Column:
    """Format a non-negative number in fixed-point notation with ``MAX_SCALE`` decimal places."""
    return F.replace(F.format_number(number, MAX_SCALE), F.lit(","))


def infer_decimal_type(magnitude: Column) -> Column:
    """Return a DECIMAL type sized only from the :func:`format_magnitude` of the largest value."""
    integer_digits = F.length(F.substring_index(magnitude, ".", 1))
    fraction_digits = F.length(
        F.rtrim(F.substring_index(magnitude, ".", -1), F.lit("0"))
    )
    scale = F.greatest(fraction_digits, F.lit(MIN_SCALE))
    precision = F.greatest(integer_digits + scale, F.lit(MIN_PRECISION))
    return F.format_string("DECIMAL(%d,%d)", precision, scale)


def sql_type() -> Column:
    """Infer the storage type for a column profile row. The first matching rule applies."""
    name = F.lower("column_name")
    kind = F.col("kind")
    max_len = F.zeroifnull("max_len")
    return (
        F.when(
            name.rlike("|".join(IDENTIFIER_KEYWORDS)), infer_identifier_type(max_len)
        )
        .when(name.contains(LOAD_TIME_KEYWORD) | (kind == "datetime"), DATETIME)
        .when(
            kind == "integer",
            infer_integer_type(F.zeroifnull("min_int"), F.zeroifnull("max_int")),
        )
        .when(kind == "fraction", infer_decimal_type(F.col("magnitude")))
        .when(kind == "text", infer_varchar_type(max_len))
        .otherwise(VARCHAR_MAX)
    )
