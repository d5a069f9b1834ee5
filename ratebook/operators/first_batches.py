"""Impact of inferring a source's table schemas from its first batch, without schema evolution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from ratebook.functions.sql_types import (
    INTEGER_TYPES,
    MAX_SCALE,
    MIN_SCALE,
    infer_integer_type,
    sql_type,
)
from ratebook.operators.columns import null_if_not_finite, get_type_category
from ratebook.operators.profile import column_profiles
from ratebook.operators.storage_types import create_table_statement, typed_columns
from ratebook.targets import Target

# Below this, a number times 10 ** MAX_SCALE is well within the exact integer range of a double.
MAX_EXACTLY_SCALABLE = 1e11


def infer_first_batch_types(stored: DataFrame, target: Target) -> DataFrame:
    """Infer the SQL type of each published column using only each source's earliest load."""
    profiles = column_profiles(stored.schema[name] for name in target.published)
    return (
        stored.groupBy("source_id", "fecha_carga", "page_id")
        .agg(profiles.alias("profiles"))
        .groupBy("source_id")
        .agg(F.min_by("profiles", F.struct("fecha_carga", "page_id")).alias("profiles"))
        .select("source_id", F.inline("profiles"))
        .select("source_id", "column_name", "ordinal", sql_type().alias("sql_type"))
    )


def first_batch_ddl(stored: DataFrame, target: Target) -> DataFrame:
    """Build a ``CREATE TABLE`` statement from each source's first batch, in a per-source schema."""
    schema_name = F.format_string("s%d", "source_id")
    columns = F.col("columns")
    return (
        infer_first_batch_types(stored, target)
        .groupBy("source_id")
        .agg(typed_columns().alias("columns"))
        .select(
            "source_id",
            columns["sql_type"].alias("sql_types"),
            create_table_statement(schema_name, F.lit(target.name), columns).alias(
                "ddl"
            ),
        )
    )


def _integer_rank(integer_type_name: Column) -> Column:
    return F.array_position(F.lit(list(INTEGER_TYPES)), integer_type_name)


def _integer_digits(number: Column) -> Column:
    """Count the integer digits, correcting for log10 rounding up just below a power of ten."""
    magnitude = F.greatest(F.abs(number), F.lit(1.0))
    exponent = F.floor(F.log10(magnitude))
    return exponent + (magnitude >= F.pow(F.lit(10), exponent)).cast("int")


def _fraction_digits(number: Column) -> Column:
    """Return the smallest supported scale that avoids rounding, or ``MAX_SCALE + 1`` if none."""

    def fits_scale(scale: int) -> Column:
        fast_rounded = F.rint(number * 10**scale) / 10**scale
        is_small = F.abs(number) < MAX_EXACTLY_SCALABLE
        return (
            F.when(is_small, fast_rounded).otherwise(F.round(number, scale)) == number
        )

    scales = [
        F.when(fits_scale(scale), scale) for scale in range(MIN_SCALE, MAX_SCALE + 1)
    ]
    return F.coalesce(*scales, F.lit(MAX_SCALE + 1))


def _required_size_and_scale(field: StructField) -> Column:
    """Return the ``struct<size, scale>`` required to store a value, or null if it is missing."""
    value = null_if_not_finite(field)
    category = get_type_category(field)
    scale = F.lit(0)
    if category == "text":
        size = F.length(value)
    elif category == "integer":
        size = _integer_rank(infer_integer_type(value, value))
    else:
        size = _integer_digits(value)
        scale = _fraction_digits(value)
    requirement = F.struct(size.cast("int").alias("size"), scale.alias("scale"))
    return F.when(value.isNotNull(), requirement).alias(field.name)


def type_fit(stored: DataFrame, target: Target) -> DataFrame:
    """Count each source's values that would overflow or be rounded under its first-batch types.

    Values are pre-aggregated by required size and scale before joining to the types, so the stored
    rows are never shuffled and a high-volume source adds only a few rows to the join.
    """
    join_keys = ["source_id", "column_name"]
    requirements = [
        _required_size_and_scale(stored.schema[name]) for name in target.published
    ]
    counts = (
        stored.unpivot("source_id", requirements, "column_name", "demand")
        .groupBy(*join_keys, "demand.size", "demand.scale")
        .agg(F.count("demand").alias("n"))
    )
    declared_type = F.col("sql_type")
    width = F.regexp_substr(declared_type, F.lit("[0-9]+")).cast("int")
    scale = F.zeroifnull(
        F.regexp_substr(declared_type, F.lit("(?<=,)[0-9]+")).cast("int")
    )
    size = F.when(
        declared_type.isin(*INTEGER_TYPES), _integer_rank(declared_type)
    ).otherwise(width - scale)
    overflows = F.col("size") > size
    is_rounded = F.col("scale") > scale
    n = F.col("n")
    return (
        counts.join(infer_first_batch_types(stored, target), join_keys)
        .groupBy(*join_keys, declared_type)
        .agg(
            F.sum(n).alias("n_values"),
            F.sum(F.when(overflows, n).otherwise(0)).alias("n_overflow"),
            F.sum(F.when(overflows, 0).when(is_rounded, n).otherwise(0)).alias(
                "n_rounded"
            ),
        )
    )
