"""Queries over the historical data in the two rate tables."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators import history, lookalikes
from ratebook.operators.profile import approx_quantiles
from ratebook.plans import inputs
from ratebook.sources.datasets import read_table
from ratebook.targets import SEGMENT_RATES, transform_and_union, read_stored_rates


def period_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing months in each source's stored history."""
    return transform_and_union(read_stored_rates(spark, data_dir), history.period_gaps)


def separator_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rates inflated by a decimal point that was parsed as a thousands separator."""
    return history.find_separator_errors(
        inputs.read_segment_rates(spark, data_dir),
        inputs.read_other_rates(spark, data_dir),
    )


def rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reference rate's monthly and yearly change, trailing mean and cap headroom."""
    return history.rate_changes(inputs.read_segment_rates(spark, data_dir))


def rate_cap_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity intervals of each segment's maximum rate."""
    return history.cap_history(inputs.read_segment_rates(spark, data_dir))


def segment_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sources by reference rate within each segment and month."""
    return history.segment_benchmarks(inputs.read_segment_rates(spark, data_dir))


def term_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each source's monthly curve of deposit rates by term, with its slope and hump."""
    return history.term_curves(inputs.read_other_rates(spark, data_dir))


def lending_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's reference rate spread over its source's latest long-term deposit rate."""
    return history.lending_margins(
        inputs.read_segment_rates(spark, data_dir), term_curves(spark, data_dir)
    )


def loans_over_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each loan's agreed rate with the maximum rate in effect at origination."""
    loans = read_table(spark, data_dir, "staged_loans")
    return history.loans_over_cap(loans, inputs.read_segment_rates(spark, data_dir))


def segment_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group segment names that differ by accents, footnotes or typos under a canonical name."""
    return lookalikes.segment_name_groups(
        read_table(spark, data_dir, SEGMENT_RATES.dataset)
    )


def mirror_source_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sources that mirror each other's rate tables."""
    return lookalikes.mirror_source_groups(inputs.read_segment_rates(spark, data_dir))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each segment's reference rates, to set plausible ranges."""
    stored_rates = read_table(spark, data_dir, SEGMENT_RATES.dataset)
    return approx_quantiles(stored_rates, SEGMENT_RATES.label, "tasa_referencial")
