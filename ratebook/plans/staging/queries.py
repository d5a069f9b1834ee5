"""Queries that clean and profile tables, and infer and validate their storage types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.balance import repartition_small_input
from ratebook.functions import text
from ratebook.jobs import staging
from ratebook.jobs.warehouse import Warehouse
from ratebook.operators import columns, first_batches, profile, storage_types
from ratebook.sources.catalog_table import CatalogTable
from ratebook.sources.database import Database
from ratebook.sources.datasets import read_table
from ratebook.sources.jdbc_table import JdbcTable
from ratebook.sources.table import Sink
from ratebook.targets import transform_and_union, read_stored_rates

# Output schema for the loaded loans. It stays fixed even though storage types vary with the data.
LOADED_LOANS = {
    "loan_id": "bigint",
    "ruc_entidad": "string",
    "cedula_titular": "string",
    "estructura": "string",
    "fecha_concesion": "timestamp_ntz",
    "fecha_carga": "timestamp_ntz",
    "cuotas": "int",
    "monto": "double",
    "tasa_pactada": "double",
    "comision": "double",
    "glosa": "string",
}

# Column definitions required by the loan register.
LOAN_DEFINITION = (
    "loan_id BIGINT NOT NULL, source_id BIGINT NOT NULL, ruc_entidad VARCHAR(13), "
    "fecha_concesion DATE NOT NULL, dias_mora SMALLINT, monto DECIMAL(10,2), "
    "tasa_pactada DECIMAL(6,4), glosa VARCHAR(4000)"
)


def _read_staged_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_loans")


def strip_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip accents from each document's text and count the marks removed."""
    documents = repartition_small_input(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    stripped = documents.withColumn("stripped", text.strip_accents(F.col("text")))
    return stripped.select("doc_id", "stripped.*")


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every text column of the staged loans."""
    return columns.clean_text_columns(
        repartition_small_input(_read_staged_loans(spark, data_dir))
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staged column's populated count, integer range, max magnitude and length."""
    return profile.profile_columns(_read_staged_loans(spark, data_dir)).drop(
        "magnitude"
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count to help identify keys and categorical columns."""
    return profile.approx_cardinality(_read_staged_loans(spark, data_dir))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a SQL storage type for each staged loan column from its name, type and values."""
    return storage_types.infer_column_types(_read_staged_loans(spark, data_dir))


def infer_table_schema(
    spark: SparkSession, data_dir: str, schema: str = "dbo", table: str = "loans"
) -> DataFrame:
    """Generate ``CREATE TABLE`` DDL for the staged loans, for review before the first load."""
    return storage_types.infer_ddl(_read_staged_loans(spark, data_dir), schema, table)


def _open_sink(warehouse: Warehouse, name: str, jdbc_url: str | None) -> Sink:
    if jdbc_url:
        return JdbcTable(Database(warehouse.spark, jdbc_url), name)
    return warehouse.files(name)


def create_and_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    catalog_table: str | None = None,
    jdbc_url: str | None = None,
    definition: str | None = None,
) -> DataFrame:
    """Append the staged loans to a table, creating it if it is missing, and read it back.

    The target is ``loans`` in ``output_dir`` or at ``jdbc_url``, unless ``catalog_table`` is
    given. Types are inferred unless overridden in ``definition``, e.g. "monto DECIMAL(12,2)".
    """
    loans = _read_staged_loans(spark, data_dir)
    sql_types = None
    if catalog_table:
        table = CatalogTable(spark, catalog_table)
    else:
        table = _open_sink(Warehouse.at(spark, output_dir), "loans", jdbc_url)
    if definition and not table.exists():
        sql_types = storage_types.parse_column_definitions(definition)
        if set(loans.columns) - sql_types.keys():
            sql_types = storage_types.infer_sql_types(loans) | sql_types
    staging.create_and_load(loans, table, sql_types)
    output_columns = (
        F.col(name).cast(dtype).alias(name) for name, dtype in LOADED_LOANS.items()
    )
    return table.read().select(*output_columns)


def load_supplied_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    jdbc_url: str | None = None,
    definition: str = LOAN_DEFINITION,
    table: str = "registered_loans",
) -> DataFrame:
    """Load the staged loans that conform to a supplied table definition, and quarantine the rest.

    Returns the table's rows, plus the ID and first invalid column of each ``rejected_<table>`` row.
    """
    warehouse = Warehouse.at(spark, output_dir)
    sql_types = storage_types.parse_column_definitions(definition)
    target = _open_sink(warehouse, table, jdbc_url)
    quarantine = warehouse.files(f"rejected_{table}")
    staging.load_valid_rows(
        _read_staged_loans(spark, data_dir), target, sql_types, quarantine
    )
    loaded = target.read().select(*sql_types)
    upcasts = {
        name: F.col(name).cast("int")
        for name, dtype in loaded.dtypes
        if dtype == "smallint"
    }
    rejected = quarantine.read().select("loan_id", "rejected_by")
    return loaded.withColumns(upcasts).unionByName(rejected, allowMissingColumns=True)


def infer_target_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer ``CREATE TABLE`` DDL for each rate table from each source's first batch."""
    statements = transform_and_union(
        read_stored_rates(spark, data_dir), first_batches.first_batch_ddl
    )
    return statements.select("source_id", "target_name", "sql_types", "ddl")


def type_fit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored values that overflow or lose precision in each source's first-batch types."""
    report = transform_and_union(
        read_stored_rates(spark, data_dir), first_batches.type_fit
    )
    return report.select(
        "source_id",
        "target_name",
        "column_name",
        "sql_type",
        "n_values",
        "n_overflow",
        "n_rounded",
    )
