"""Queries for incremental loading and maintenance of the two rate tables.

Input tables are never modified. Jobs write to a warehouse in ``output_dir``, whose rate tables are
seeded with copies of the stored ones. Rerunning with the same directory resumes from its state.
"""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.functions.attempts import DEFAULT_MAX_ATTEMPTS
from ratebook.jobs import maintenance
from ratebook.jobs.archive import archive_pages
from ratebook.jobs.poll import run_cycle, run_polls
from ratebook.jobs.warehouse import RATE_TABLES, SHARED_TABLES, Warehouse
from ratebook.operators import runs
from ratebook.operators.bulletins import extract_unique_pages
from ratebook.plans import inputs
from ratebook.scratch import materialize
from ratebook.settings import Settings
from ratebook.sources.database import Database, private_database
from ratebook.sources.datasets import read_table
from ratebook.targets import (
    TARGETS,
    Target,
    transform_and_union,
    to_long_form,
    read_stored_rates,
)


def poll_live(spark: SparkSession, settings_file: str) -> DataFrame:
    """Poll every live source, load new months, write audit rows and send notifications.

    This is the entry point for scheduled runs. Directories, fetch policy, page layout and databases
    are configured in a TOML settings file.
    """
    return run_cycle(spark, Settings.read(settings_file))


def compact_stored_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact both rate tables to one valid row per source, month and label."""
    stored_rates = read_stored_rates(spark, data_dir)
    return to_long_form(
        maintenance.write_compacted(stored_rates, Warehouse.at(spark, output_dir))
    )


def upsert_corrected_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each published month into both rate tables and return them."""
    warehouse = Warehouse.at(spark, output_dir).seed(data_dir, RATE_TABLES)
    maintenance.merge_corrections(
        inputs.read_extracted_pages(spark, data_dir), warehouse
    )
    return to_long_form(warehouse.rates())


def _count_rows_by_month(df: DataFrame) -> DataFrame:
    return df.groupBy("source_id", "periodo", "page_id").agg(
        F.count("*").alias("n_rows")
    )


def backfill_missing_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing months and flag those older than the source's high-water mark as late."""
    warehouse = Warehouse.at(spark, output_dir).seed(data_dir, RATE_TABLES)
    initial_versions = warehouse.rate_versions()
    high_water_marks = {
        t: warehouse.table(t.name).greatest("periodo", by="source_id") for t in TARGETS
    }
    maintenance.backfill(inputs.read_extracted_pages(spark, data_dir), warehouse)

    def summarize_backfill(df: DataFrame, target: Target) -> DataFrame:
        return (
            _count_rows_by_month(df)
            .join(high_water_marks[target], "source_id", "left")
            .withColumn(
                "late", F.coalesce(F.col("greatest") > F.col("periodo"), F.lit(False))
            )
            .drop("greatest")
        )

    return transform_and_union(
        warehouse.rates_since(initial_versions), summarize_backfill
    )


def reconcile_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported and stored row counts to detect partial, missing and duplicate writes."""
    loads = read_table(spark, data_dir, "run_loads")
    return runs.reconcile_loads(loads, read_stored_rates(spark, data_dir))


def archive_page_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive one page per change in a source's tables and map each fetch to its archived page."""
    index, archive = archive_pages(
        inputs.pages(spark, data_dir), Warehouse.at(spark, output_dir)
    )
    page_sizes = archive.select("page_id", F.length("html")).toDF(
        "kept_page_id", "kept_chars"
    )
    return index.join(page_sizes, "kept_page_id").select(
        "page_id", "source_id", "version_no", "kept_page_id", "kept_chars"
    )
