"""Schema-driven column operations that work on any DataFrame."""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from ratebook.functions.numbers import finite
from ratebook.functions.text import clean_text, column_name

TYPE_CATEGORIES = {
    "integer": IntegralType,
    "fraction": FractionalType,
    "text": StringType,
    "datetime": (DateType, TimestampType, TimestampNTZType),
}


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def get_type_category(field: StructField) -> str:
    """Return the ``TYPE_CATEGORIES`` key for a field's data type, or ``other``."""
    for category, types in TYPE_CATEGORIES.items():
        if isinstance(field.dataType, types):
            return category
    return "other"


def null_if_not_finite(field: StructField) -> Column:
    """Return a field's column with NaN and infinite values replaced by null."""
    value = quoted_col(field.name)
    return (
        finite(value) if isinstance(field.dataType, (FloatType, DoubleType)) else value
    )


def clean_text_columns(df: DataFrame) -> DataFrame:
    """Apply ``clean_text`` to every string column, leaving other columns unchanged."""
    text_columns = [
        field.name for field in df.schema if get_type_category(field) == "text"
    ]
    return df.withColumns({name: clean_text(quoted_col(name)) for name in text_columns})


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename the top-level columns to upper snake case.

    Digits are removed, so names can become duplicated or empty. Either raises ``ValueError``.
    """
    names_df = df.sparkSession.createDataFrame(
        [(name,) for name in df.columns], "old string"
    )
    name_mapping = dict(names_df.withColumn("new", column_name(F.col("old"))).collect())
    new_names = [name_mapping[name] for name in df.columns]
    invalid_names = [
        name for name, count in Counter(new_names).items() if count > 1 or not name
    ]
    if invalid_names:
        raise ValueError(
            f"These column names would be empty or repeated: {invalid_names}"
        )
    return df.toDF(*new_names)
