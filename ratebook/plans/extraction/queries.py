"""Queries for each step of extracting rates from a page's HTML."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.jobs.extract import write_extracted
from ratebook.jobs.warehouse import Warehouse
from ratebook.operators import bulletins, headers, records
from ratebook.plans import inputs
from ratebook.targets import OTHER_RATES, SEGMENT_RATES, to_long_form


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every table cell in document order, with its text and colspan."""
    return records.table_cells(inputs.pages(spark, data_dir))


def key_value_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each page's tables that contain records, with their numbers and names."""
    return records.key_value_tables(inputs.pages(spark, data_dir))


def parse_locale_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct cell text as a number (decimal comma, dot thousands separator)."""
    return records.cell_numbers(inputs.pages(spark, data_dir))


def assemble_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each table's cells into records of a key and its parsed values."""
    return records.assemble_records(inputs.pages(spark, data_dir))


def widen_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad variable-length records to the width of their table."""
    return records.widen_records(inputs.pages(spark, data_dir))


def record_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records as one wide table, ``concepto, valor1 ... valorN``, for export."""
    return records.as_value_columns(widen_records(spark, data_dir))


def export_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write records to ``records_<N>`` tables by width and return a manifest of the export."""
    exports = records.value_columns_by_width(widen_records(spark, data_dir))
    exports_by_name = {f"records_{width}": df for width, df in exports.items()}
    published = zip(
        exports_by_name, Warehouse.at(spark, output_dir).publish(exports_by_name)
    )
    table_keys = "page_id", "table_idx"
    manifests = (
        df.select(*table_keys, F.lit(name).alias("export")) for name, df in published
    )
    grouped = reduce(DataFrame.union, manifests).groupBy(*table_keys, "export")
    return grouped.agg(F.count("*").alias("n_records"))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct record label with the cleaned form used for joins and storage."""
    return records.record_labels(inputs.pages(spark, data_dir))


def promote_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply headers to the segment tables' data and flag the rows that pass the numeric filter."""
    return headers.promote_header(inputs.pages(spark, data_dir))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize header cells to upper snake case column names and flag invalid ones."""
    return headers.normalize_headers(inputs.pages(spark, data_dir))


def page_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's heading and parse its month as YYYYMM."""
    return bulletins.page_periods(inputs.pages(spark, data_dir))


def segment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each credit segment's maximum and reference rate per source, page and month."""
    extracted_pages = inputs.read_extracted_pages(spark, data_dir)
    return bulletins.to_target_rows(extracted_pages, SEGMENT_RATES).drop("fecha_carga")


def other_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract term deposit rates and other rates from each page's label-value pairs."""
    return bulletins.explode_rates(
        inputs.read_extracted_pages(spark, data_dir), OTHER_RATES
    ).select(
        "source_id",
        "page_id",
        "categoria",
        "pair_idx",
        "nombre_tasa",
        "tasa_porcentual",
        "periodo",
    )


def page_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine pages that fail extraction and return each with its rejection reason."""
    extracted_pages = bulletins.extract_unique_pages(
        inputs.pages(spark, data_dir), keep_rejected_html=True
    )
    rejected_pages = bulletins.rejected_pages(extracted_pages)
    [quarantine] = Warehouse.at(spark, output_dir).publish(
        {"rejected_pages": rejected_pages}
    )
    return quarantine.select("page_id", "source_id", "reason")


def extract_bulletins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both rate tables from all pages, with no period filter, and quarantine invalid pages."""
    outputs = write_extracted(
        inputs.pages(spark, data_dir), Warehouse.at(spark, output_dir)
    )
    return to_long_form(outputs.rates).drop("fecha_carga")
