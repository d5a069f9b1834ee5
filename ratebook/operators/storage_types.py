"""Infer SQL storage types for a DataFrame and cast its columns to them."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ratebook.functions.periods import parse_time
from ratebook.functions.sql_types import DATETIME, INTEGER_TYPES, sql_type
from ratebook.operators.columns import null_if_not_finite, get_type_category
from ratebook.operators.profile import profile_columns

# Field metadata key for a column's SQL type. The metadata is preserved in Parquet files.
SQL_TYPE_KEY = "sql_type"
# Field metadata key, set if the table measures text in UTF-16 code units rather than code points.
COUNTS_UTF16_KEY = "counts_utf16"

# SQL type suffix for non-nullable columns.
NOT_NULL = " NOT NULL"

MAX_PRECISION = 38

# TINYINT goes up to 255, which would overflow Spark's signed ByteType.
SPARK_TYPES = {
    "TINYINT": ShortType(),
    "SMALLINT": ShortType(),
    "INT": IntegerType(),
    "BIGINT": LongType(),
    "FLOAT": DoubleType(),
    "VARCHAR": StringType(),
    "DATE": DateType(),
    DATETIME: TimestampNTZType(),
}


def infer_column_types(df: DataFrame) -> DataFrame:
    """Return one row per column with the ``sql_type`` inferred from its name, type and values."""
    return profile_columns(df).select(
        "column_name", "ordinal", sql_type().alias("sql_type")
    )


def typed_columns() -> Column:
    """Return an aggregate that collects :func:`infer_column_types` rows in column order."""
    return F.sort_array(F.collect_list(F.struct("ordinal", "column_name", "sql_type")))


def create_table_statement(schema: Column, table: Column, columns: Column) -> Column:
    """Build a ``CREATE TABLE`` statement from :func:`typed_columns`, with every column nullable."""

    def quote_identifier(name: Column) -> Column:
        return F.format_string("[%s]", F.replace(name, F.lit("]"), F.lit("]]")))

    def format_column_definition(column: Column) -> Column:
        name = quote_identifier(F.upper(column["column_name"]))
        return F.format_string("    %s %s NULL", name, column["sql_type"])

    return F.format_string(
        "CREATE TABLE %s.%s (\n%s\n);",
        quote_identifier(schema),
        quote_identifier(F.upper(table)),
        F.array_join(F.transform(columns, format_column_definition), ",\n"),
    )


def infer_ddl(df: DataFrame, schema: str, table: str) -> DataFrame:
    """Return a single row whose ``ddl`` is the ``CREATE TABLE`` statement inferred for ``df``."""
    statement = create_table_statement(F.lit(schema), F.lit(table), typed_columns())
    return infer_column_types(df).agg(statement.alias("ddl"))


def parse_sql_type(declared_type: str) -> tuple[str, list[int]]:
    """Split a SQL type into its name and sizes: ``DECIMAL(10,2)`` is ``("DECIMAL", [10, 2])``."""
    name, _, sizes = declared_type.upper().removesuffix(NOT_NULL).partition("(")
    return name.strip(), [int(size) for size in re.findall("[0-9]+", sizes)]


def parse_column_definitions(definition: str) -> dict[str, str]:
    """The SQL types in a column list such as ``id BIGINT NOT NULL, amount DECIMAL(10,2)``."""
    columns = (column.split() for column in re.split(r",(?![^()]*\))", definition))
    return {name: " ".join(type_tokens).upper() for name, *type_tokens in columns}


def storage_schema(sql_types: Mapping[str, str]) -> StructType:
    """Build the Spark schema for columns of the given SQL types."""

    def to_spark_type(declared_type: str) -> DataType:
        name, sizes = parse_sql_type(declared_type)
        if name == "DECIMAL" and sizes:
            return DecimalType(min(sizes[0], MAX_PRECISION), *sizes[1:])
        if name not in SPARK_TYPES:
            raise ValueError(f"Unsupported storage type: {declared_type}")
        return SPARK_TYPES[name]

    return StructType(
        [
            StructField(
                name,
                to_spark_type(declared_type),
                metadata={SQL_TYPE_KEY: declared_type},
            )
            for name, declared_type in sql_types.items()
        ]
    )


def get_sql_types(schema: StructType) -> dict[str, str]:
    """Return the SQL types stored in a schema's field metadata."""
    return {
        field.name: field.metadata[SQL_TYPE_KEY]
        for field in schema
        if SQL_TYPE_KEY in field.metadata
    }


def infer_sql_types(df: DataFrame) -> dict[str, str]:
    """Profile ``df`` and return each column's SQL type, in order. Collects one row per column."""
    inferred_types = {
        row.column_name: row.sql_type for row in infer_column_types(df).collect()
    }
    return {name: inferred_types[name] for name in df.columns}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to a storage schema, matching column names case-insensitively.

    Numbers are rounded to their scale, half away from zero. NaN, infinities, numbers over 38
    digits, invalid datetime strings and missing columns become null. Any other value that does not
    fit its type fails the job, as it would in a database, instead of being truncated.
    """

    def enforce_type(field: StructField, value: Column, is_valid: Column) -> Column:
        message = (
            f"A value of {field.name} does not fit its type, {_declared_type(field)}"
        )
        error = F.raise_error(message)
        return (
            F.when(is_valid, value)
            .otherwise(error)
            .alias(field.name, metadata=field.metadata)
        )

    return df.select(
        *(enforce_type(*conversion) for conversion in _conversions(df, schema))
    )


def first_nonconforming_column(df: DataFrame, schema: StructType) -> Column:
    """Return the name of a row's first column that would fail :func:`conform_to_schema`, or null."""
    names = (
        F.when(~is_valid, field.name.lower())
        for field, _, is_valid in _conversions(df, schema)
    )
    return F.coalesce(*names)


def _declared_type(field: StructField) -> str:
    return field.metadata.get(SQL_TYPE_KEY, field.dataType.simpleString())


def _conversions(
    df: DataFrame, schema: StructType
) -> list[tuple[StructField, Column, Column]]:
    """Return each target field with its converted value and validity check."""
    source_fields = {field.name.lower(): field for field in df.schema}
    unknown_columns = source_fields.keys() - {name.lower() for name in schema.names}
    if unknown_columns:
        raise ValueError(f"The table has no columns named {sorted(unknown_columns)}")
    conversions = []
    for field in schema:
        source = source_fields.get(field.name.lower())
        null_conversion = F.lit(None).cast(field.dataType), F.lit(True)
        value, is_valid = _convert(source, field) if source else null_conversion
        is_required = _declared_type(field).endswith(NOT_NULL)
        conversions.append(
            (field, value, is_valid & value.isNotNull() if is_required else is_valid)
        )
    return conversions


def _convert(source: StructField, target: StructField) -> tuple[Column, Column]:
    value = null_if_not_finite(source)
    if (
        get_type_category(target) == "datetime"
        and get_type_category(source) != "datetime"
    ):
        return parse_time(value.cast("string")).cast(target.dataType), F.lit(True)
    is_nested = isinstance(source.dataType, (ArrayType, MapType, StructType))
    if get_type_category(target) == "text" and is_nested:
        value = F.to_json(value)

    name, sizes = parse_sql_type(_declared_type(target))
    converted = value.try_cast(target.dataType)
    if name == "DECIMAL" and sizes[0] > MAX_PRECISION:
        return converted, F.lit(True)
    is_valid = converted.isNotNull()
    if name == "VARCHAR" and sizes and target.metadata.get(COUNTS_UTF16_KEY):
        is_valid &= F.length(F.encode(converted, "UTF-16LE")) <= 2 * sizes[0]
    elif name == "VARCHAR" and sizes:
        is_valid &= F.length(converted) <= sizes[0]
    elif name == "TINYINT" and SQL_TYPE_KEY in target.metadata:
        is_valid &= converted.between(*INTEGER_TYPES[name])
    return converted, value.isNull() | is_valid
