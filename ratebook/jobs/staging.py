"""Load a staging table into a target table with an inferred or explicit schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.operators.storage_types import (
    conform_to_schema,
    first_nonconforming_column,
    infer_sql_types,
    storage_schema,
)
from ratebook.scratch import materialize
from ratebook.sources.table import Sink

# Row counts recorded for each load.
LOAD_RECORD_SCHEMA = "processed bigint, loaded bigint"


def create_and_load(
    df: DataFrame, table: Sink, sql_types: Mapping[str, str] | None = None
) -> int:
    """Append rows to a table, creating it if necessary, and return the number of rows loaded.

    A new table uses ``sql_types``, or types inferred from the data. For an existing table, the
    schema is never altered and inference is skipped. If any value does not conform to the schema,
    nothing is loaded.
    """
    if table.exists():
        schema = table.read().schema
    else:
        schema = storage_schema(sql_types or infer_sql_types(df))
    load_record = df.agg(F.count("*").alias("processed"), F.count("*").alias("loaded"))
    return table.append(conform_to_schema(df, schema), load_record)


def load_valid_rows(
    df: DataFrame, table: Sink, sql_types: Mapping[str, str], quarantine: Sink
) -> int:
    """Append the rows that conform to a table's schema, and return the number of rows loaded.

    The table is created with ``sql_types`` if it does not exist. Only the columns in ``sql_types``
    are loaded. Invalid rows are quarantined unchanged, with ``rejected_by`` naming their first
    nonconforming column. The load record counts rows ``processed``, ``loaded`` and ``discarded``.
    """
    schema = table.limits() or storage_schema(sql_types)
    invalid_column = first_nonconforming_column(df.select(*sql_types), schema)
    validated = materialize(df.withColumn("rejected_by", invalid_column))
    is_valid = F.isnull("rejected_by")
    load_record = validated.agg(
        F.count("*").alias("processed"),
        F.count_if(is_valid).alias("loaded"),
        F.count_if(~is_valid).alias("discarded"),
    )
    quarantine.append(validated.filter(~is_valid))
    return table.append(
        conform_to_schema(validated.filter(is_valid).select(*sql_types), schema),
        load_record,
    )
