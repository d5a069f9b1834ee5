"""Track the latest segment rates for each source, including corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.periods import is_valid_period
from ratebook.layout import STANDARD_LAYOUT, Layout
from ratebook.operators.bulletins import (
    PAGE_COLUMNS,
    extract_rows,
    max_rates_per_segment,
)
from ratebook.streaming.live_table import LiveTable
from ratebook.targets import SEGMENT_RATES


def latest_rates(pages: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Return the rates per source and segment from the latest page of its latest valid period.

    ``max`` is unaffected by ordering and duplicates, so no per-page state is needed and the state
    is one row per source and segment.
    """
    extracted_df = extract_rows(pages.select(*PAGE_COLUMNS), layout)
    has_valid_period = is_valid_period(F.col("periodo"), F.col("fetched_at"))
    versioned_rates = F.struct("periodo", "fetched_at", "page_id", *SEGMENT_RATES.rates)
    return (
        max_rates_per_segment(extracted_df, keep=has_valid_period)
        .groupBy("source_id", SEGMENT_RATES.label)
        .agg(F.max(versioned_rates).alias("latest"))
        .select("source_id", SEGMENT_RATES.label, "latest.*")
    )


LATEST_RATES = LiveTable(
    latest_rates,
    keys=("source_id", SEGMENT_RATES.label),
    schema="""
        source_id bigint, segmento_credito string, periodo int, fetched_at timestamp_ntz,
        page_id bigint, tasa_efectiva_maxima double, tasa_referencial double""",
)
