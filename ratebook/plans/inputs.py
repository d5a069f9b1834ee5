"""Derived inputs shared by several query modules."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators.bulletins import PAGE_COLUMNS, extract_unique_pages
from ratebook.operators.compaction import monthly_rates
from ratebook.operators.runs import run_outcomes
from ratebook.sources.datasets import read_table
from ratebook.targets import OTHER_RATES, SEGMENT_RATES


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded pages staged for loading."""
    return read_table(spark, data_dir, "bulletin_pages")


def read_extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated pages, each with its period and rates or its rejection reason."""
    return extract_unique_pages(pages(spark, data_dir).select(*PAGE_COLUMNS))


def read_segment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored segment rates, compacted to one valid row per source, segment and month."""
    return monthly_rates(
        read_table(spark, data_dir, SEGMENT_RATES.dataset), SEGMENT_RATES
    )


def read_other_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the other stored rates, compacted to one valid row per source, label and month."""
    return monthly_rates(read_table(spark, data_dir, OTHER_RATES.dataset), OTHER_RATES)


def read_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all service and shell runs with their outcomes."""
    table_names = "scrape_runs", "run_errors", "run_log_lines"
    return run_outcomes(*(read_table(spark, data_dir, name) for name in table_names))
