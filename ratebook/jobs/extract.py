"""Extraction of every page's rates as published, without the incremental period filter."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.jobs.warehouse import Warehouse
from ratebook.layout import STANDARD_LAYOUT, Layout
from ratebook.operators.bulletins import (
    extract_unique_pages,
    extract_rows,
    rejected_pages,
    to_target_rows,
)
from ratebook.scratch import materialize
from ratebook.sources.saved_pages import read_saved_pages
from ratebook.targets import TARGETS, RateTables

BAD_FILE_NAME = "bad_file_name"


class ExtractionResult(NamedTuple):
    """The extracted ``pages`` (one row each) and both ``rates`` tables, read back from storage."""

    pages: DataFrame
    rates: RateTables


def write_extracted(
    pages_df: DataFrame, warehouse: Warehouse, layout: Layout = STANDARD_LAYOUT
) -> ExtractionResult:
    """Scan pages once and write ``extracted_<name>`` for both targets, and ``rejected_pages``."""
    return _write_extraction_tables(
        extract_unique_pages(pages_df, layout, keep_rejected_html=True), warehouse
    )


def _write_extraction_tables(
    extracted_df: DataFrame, warehouse: Warehouse
) -> ExtractionResult:
    extracted_df = materialize(extracted_df)
    rates = {
        f"extracted_{target.name}": to_target_rows(extracted_df, target)
        for target in TARGETS
    }
    published = warehouse.publish(
        rates | {"rejected_pages": rejected_pages(extracted_df)}
    )
    return ExtractionResult(extracted_df, dict(zip(TARGETS, published)))


def ingest_saved_pages(
    input_dir: str, warehouse: Warehouse, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Decode and extract the raw pages in a directory tree, returning one report row per file.

    Every ``.html`` file is processed, even if its ids are duplicates. A file whose ids cannot be
    parsed from its path is rejected as ``BAD_FILE_NAME`` and quarantined under that path.
    """
    has_ids = F.isnotnull("page_id") & F.isnotnull("source_id")
    files_df = read_saved_pages(warehouse.spark, input_dir)
    pages_df = files_df.withColumn("html", F.when(has_ids, F.col("html")))
    reason = F.when(has_ids, F.col("reason")).otherwise(BAD_FILE_NAME)
    parsed_df = extract_rows(pages_df, layout, keep_rejected_html=True).withColumn(
        "reason", reason
    )
    extracted_df = _write_extraction_tables(parsed_df, warehouse).pages
    count_cols = [target.row_count for target in TARGETS]
    return extracted_df.select(
        "page_id", "source_id", "n_bytes", "charset", "reason", "periodo", *count_cols
    )
