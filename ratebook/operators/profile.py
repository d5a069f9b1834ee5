"""Profile a table in a single scan, regardless of how many columns it has."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField

from ratebook.functions.numbers import is_finite
from ratebook.functions.sql_types import IDENTIFIER_KEYWORDS, format_magnitude
from ratebook.operators.columns import null_if_not_finite, get_type_category

PROFILE_FIELDS = {
    "column_name": "string",
    "ordinal": "int",
    "kind": "string",
    "n_filled": "bigint",
    "min_int": "bigint",
    "max_int": "bigint",
    "max_abs": "double",
    "max_len": "int",
    "magnitude": "string",
}

# A HyperLogLog sketch with 2 ** 14 buckets has a relative standard error of 0.8 percent.
SKETCH_BITS = 14


def _profile_column(ordinal: int, field: StructField) -> Column:
    """Build one column's profile struct in ``PROFILE_FIELDS`` order.

    The caller casts the struct to set its field names and types.
    """
    value = null_if_not_finite(field)
    type_category = get_type_category(field)
    stats = {
        "column_name": F.lit(field.name),
        "ordinal": F.lit(ordinal),
        "kind": F.lit(type_category),
        "n_filled": F.count(value),
    }
    if type_category == "integer":
        min_value, max_value = F.min(value), F.max(value)
        max_len = F.greatest(
            F.length(min_value.cast("string")), F.length(max_value.cast("string"))
        )
        stats |= {"min_int": min_value, "max_int": max_value, "max_len": max_len}
    elif type_category == "text" or any(
        keyword in field.name.lower() for keyword in IDENTIFIER_KEYWORDS
    ):
        stats["max_len"] = F.max(F.length(value.cast("string")))
    if type_category == "fraction":
        max_value = F.max(F.abs(value))
        stats |= {
            "max_abs": max_value.cast("double"),
            "magnitude": format_magnitude(max_value),
        }
    null_value = F.lit(None)
    return F.struct(*(stats.get(name, null_value) for name in PROFILE_FIELDS))


def column_profiles(fields: Iterable[StructField]) -> Column:
    """Build an aggregate that returns an array with one ``PROFILE_FIELDS`` struct per column."""
    profiles = F.array(
        *(_profile_column(ordinal, field) for ordinal, field in enumerate(fields))
    )
    fields_ddl = ", ".join(
        f"{name}: {data_type}" for name, data_type in PROFILE_FIELDS.items()
    )
    return profiles.cast(f"array<struct<{fields_ddl}>>")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its count, bounds and maximum length, ignoring missing values.

    ``magnitude`` is ``max_abs`` as a string, which preserves the precision of large decimals.
    """
    return df.agg(column_profiles(df.schema).alias("profiles")).select(
        F.inline("profiles")
    )


def approx_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact value count and approximate distinct count of each non-nested column."""

    def estimate_distinct(field: StructField) -> Column:
        value = null_if_not_finite(field)
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count(value).alias("n_filled"),
            F.hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    estimates = [
        estimate_distinct(field)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    return df.agg(F.array(*estimates).alias("estimates")).select(F.inline("estimates"))


def approx_quantiles(
    df: DataFrame, key_col: str, value_col: str, percents: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Compute approximate percentiles (``p05`` etc.) of the finite values for each non-null key."""
    quantiles = F.percentile_approx(
        value_col, [percent / 100 for percent in percents], accuracy=1000
    )
    percentile_cols = [
        F.get("quantiles", i).alias(f"p{percent:02d}")
        for i, percent in enumerate(percents)
    ]
    return (
        df.filter(F.isnotnull(key_col) & is_finite(F.col(value_col)))
        .groupBy(key_col)
        .agg(F.count("*").alias("n_values"), quantiles.alias("quantiles"))
        .select(key_col, "n_values", *percentile_cols)
    )
