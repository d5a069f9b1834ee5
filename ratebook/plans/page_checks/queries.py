"""Data quality queries that detect data loss between source pages and the rate tables."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators import drift, page_checks
from ratebook.operators.bulletins import to_target_rows
from ratebook.plans import inputs
from ratebook.scratch import materialize
from ratebook.sources.datasets import read_table
from ratebook.targets import SEGMENT_RATES, TARGETS, to_long_form


def unmatched_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates dropped by the segment join, each with its most likely match."""
    return page_checks.unmatched_segments(inputs.pages(spark, data_dir))


def pair_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each token as used, ignored or dropped by label-value pairing."""
    return page_checks.token_roles(inputs.pages(spark, data_dir))


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the positions of each source's headers and label-value records over time."""
    return drift.layout_intervals(inputs.pages(spark, data_dir))


def recover_drifted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract both sets of rates from pages with layout drift, detecting positions by content."""
    recovered = materialize(drift.recover_pages(inputs.pages(spark, data_dir)))
    rates = {target: to_target_rows(recovered, target) for target in TARGETS}
    return to_long_form(rates).drop("fecha_carga")


def repair_mojibake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages whose UTF-8 was decoded as Latin-1, with their text repaired."""
    return page_checks.repair_mojibake(inputs.pages(spark, data_dir))


def rate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revisions to already published months, which the incremental period filter skips."""
    return page_checks.rate_revisions(inputs.read_extracted_pages(spark, data_dir))


def reconcile_pages_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored segment rates with the latest page for the same source and month."""
    segments = inputs.read_segment_rates(spark, data_dir)
    return page_checks.reconcile_with_store(
        inputs.read_extracted_pages(spark, data_dir), segments
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each source's stored rates are current, lagging its pages, or blocked."""
    return page_checks.source_freshness(
        read_table(spark, data_dir, "rate_sources"),
        inputs.read_extracted_pages(spark, data_dir),
        read_table(spark, data_dir, SEGMENT_RATES.dataset),
    )


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-seen time and fetch count per source and month, to help tune polling."""
    extracted = inputs.read_extracted_pages(spark, data_dir)
    return page_checks.publication_lag(extracted, inputs.pages(spark, data_dir))
