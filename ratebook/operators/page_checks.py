"""Checks for data silently dropped by extraction or the period watermark, and source freshness."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.balance import join_skewed_aggregate
from ratebook.functions.charsets import ungarble
from ratebook.functions.periods import (
    period_start_date,
    is_valid_period,
    period_to_month_index,
)
from ratebook.functions.text import skeleton
from ratebook.layout import STANDARD_LAYOUT, Layout
from ratebook.operators.bulletins import (
    max_rates_per_segment,
    group_segments,
    is_on_both_sides,
    is_pair_token,
    one_page_per_month,
    pair_record_specs,
    parse_rates,
    filter_valid_periods,
)
from ratebook.operators.ordered import as_of_join, with_preceding_aggregates
from ratebook.operators.records import find_rate_records, deduplicate_pages
from ratebook.scratch import materialize
from ratebook.targets import SEGMENT_RATES

SAME_RATE_TOLERANCE = 0.000001


def repair_mojibake(pages: DataFrame) -> DataFrame:
    """Return the pages whose UTF-8 was decoded as Latin-1, with their text repaired."""
    repaired = pages.withColumn("restored", ungarble(F.col("html"))).filter(
        F.isnotnull("restored")
    )
    return deduplicate_pages(
        repaired,
        "source_id",
        F.length("html").alias("chars_before"),
        F.length("restored").alias("chars_after"),
        F.col("restored").alias("html"),
    )


def unmatched_segments(pages: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Return the rates on accepted pages that have no match on the other side of the segment join.

    ``suggestion`` is the first unmatched segment on the other side with the same normalized name.
    """

    def get_first_segment(side: str) -> Column:
        name_window = Window.partitionBy("page_id", "skeleton")
        return F.min_by(
            "segment", F.when(F.col("side") == side, F.col("row_idx"))
        ).over(name_window)

    rate_records = find_rate_records(
        pages.select("page_id", "source_id", "html"), layout
    )
    unmatched_groups = F.filter(
        group_segments(layout), lambda rates: ~is_on_both_sides(rates)
    )
    unmatched = F.when(F.isnull("reason"), F.flatten(unmatched_groups))
    is_maximum = F.col("side") == "maximum"
    suggestion = F.when(is_maximum, get_first_segment("reference")).otherwise(
        get_first_segment("maximum")
    )
    return (
        deduplicate_pages(
            parse_rates(rate_records, layout), "source_id", unmatched.alias("lonely")
        )
        .select("page_id", "source_id", F.inline("lonely"))
        .withColumn("skeleton", skeleton(F.col("segment")))
        .withColumn("suggestion", F.when(F.col("skeleton") != "", suggestion))
        .select(
            "page_id", "side", "row_idx", "source_id", "segment", "rate", "suggestion"
        )
    )


def token_roles(pages: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Classify each token in the two records of label-value pairs, including on rejected pages.

    The ``role`` is ``label`` or ``value``, ``unpaired`` for an odd last token, or ``ignored`` for
    text without the keyword. A page is rejected as ``bad_pair`` if a value has a null ``num``.
    """
    pair_records = [
        F.struct(
            F.lit(category).alias("categoria"),
            F.lit(keyword).alias("keyword"),
            tokens.alias("tokens"),
        )
        for tokens, keyword, category in pair_record_specs(layout)
    ]
    record_window = Window.partitionBy("page_id", "categoria")
    position = F.count_if("kept").over(record_window.orderBy("token_idx"))
    role = (
        F.when(~F.col("kept"), "ignored")
        .when(position % 2 == 0, "value")
        .when(position < F.count_if("kept").over(record_window), "label")
        .otherwise("unpaired")
    )
    rate_records = find_rate_records(pages.select("page_id", "html"), layout)
    return (
        deduplicate_pages(rate_records, F.array(*pair_records).alias("both"))
        .select("page_id", F.inline("both"))
        .select("*", F.posexplode("tokens").alias("token_idx", "token"))
        .withColumn("kept", is_pair_token(F.col("token"), F.col("keyword")))
        .select("page_id", "categoria", "token_idx", "token.*", role.alias("role"))
    )


def rate_revisions(extracted: DataFrame) -> DataFrame:
    """Return the rate changes between consecutive pages for each source, month and segment."""
    order = ["fetched_at", "page_id"]
    rates = F.struct(*SEGMENT_RATES.rates)
    with_previous = with_preceding_aggregates(
        max_rates_per_segment(extracted),
        ["source_id", "periodo", "segmento_credito"],
        order,
        maxima={"previous": F.struct(*order, rates.alias("rates"))},
    )
    return with_previous.filter(F.col("previous.rates") != rates).select(
        "page_id",
        "segmento_credito",
        "source_id",
        "periodo",
        "fetched_at",
        F.col("previous.page_id").alias("previous_page_id"),
        F.col("previous.rates.tasa_efectiva_maxima").alias("old_maxima"),
        F.col("tasa_efectiva_maxima").alias("new_maxima"),
        F.col("previous.rates.tasa_referencial").alias("old_referencial"),
        F.col("tasa_referencial").alias("new_referencial"),
    )


def _filter_to_matching_periods(df: DataFrame, other: DataFrame) -> DataFrame:
    """Filter ``df`` to the periods in ``other``, using a predicate that is pushed down to the scan.

    ``other`` must contain only valid months, to bound the number collected to the driver.
    """
    periods = [period for [period] in other.select("periodo").distinct().collect()]
    return df.filter(F.col("periodo").isin(periods))


def reconcile_with_store(extracted: DataFrame, segments: DataFrame) -> DataFrame:
    """Compare compacted segment rates with the latest page, for months present on both sides.

    Periods missing entirely from one side are filtered out of the other first, so history with no
    matching page is neither compacted nor joined.
    """
    month_keys = ["source_id", "periodo"]
    comparable_pages = _filter_to_matching_periods(extracted, segments)
    latest_pages = materialize(
        one_page_per_month(comparable_pages, SEGMENT_RATES, F.max)
    )
    published = max_rates_per_segment(latest_pages).select(
        *month_keys,
        F.col("segmento_credito").alias("segment"),
        F.col("tasa_efectiva_maxima").alias("page_maxima"),
        F.col("tasa_referencial").alias("page_referencial"),
    )
    stored = _filter_to_matching_periods(segments, latest_pages).select(
        *month_keys,
        F.col("label").alias("segment"),
        F.col("tasa_efectiva_maxima").alias("stored_maxima"),
        F.col("tasa_referencial").alias("stored_referencial"),
    )
    joined = materialize(published.join(stored, [*month_keys, "segment"], "full"))
    on_page = F.isnotnull("page_maxima")
    in_store = F.isnotnull("stored_maxima")
    months = joined.groupBy(*month_keys).agg(
        (F.bool_or(on_page) & F.bool_or(in_store)).alias("shared")
    )

    def is_within_tolerance(rate: str) -> Column:
        return (
            F.abs(F.col(f"page_{rate}") - F.col(f"stored_{rate}")) < SAME_RATE_TOLERANCE
        )

    return join_skewed_aggregate(
        joined, months.filter("shared"), month_keys, "left_semi"
    ).withColumn(
        "verdict",
        F.when(~in_store, "page_only")
        .when(~on_page, "store_only")
        .when(
            is_within_tolerance("maxima") & is_within_tolerance("referencial"), "same"
        )
        .otherwise("different"),
    )


def publication_lag(extracted: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the publication lag and the first and last seen times for each source and month.

    ``previous_poll_at`` is the source's last poll before the month was first seen.
    """
    months = (
        filter_valid_periods(extracted)
        .groupBy("source_id", "periodo")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count("*").alias("n_pages"),
        )
        .withColumn(
            "lag_days", F.datediff("first_seen", period_start_date(F.col("periodo")))
        )
    )
    polls = pages.select(
        "source_id", F.col("fetched_at").alias("previous_poll_at")
    ).distinct()
    return as_of_join(
        months,
        polls,
        ["source_id"],
        "first_seen",
        "previous_poll_at",
        strictly_before=True,
    )


def source_freshness(
    sources: DataFrame, extracted: DataFrame, stored: DataFrame
) -> DataFrame:
    """Report whether each source's stored rates are up to date with its published pages.

    A source is ``blocked`` when an invalid stored period is greater than every period it publishes,
    because new pages will then never pass the period watermark.
    """
    period = F.col("periodo")
    published_stats = extracted.groupBy("source_id").agg(
        F.count("*").alias("n_pages"),
        F.count("reason").alias("n_rejected"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.when(is_valid_period(period, F.col("fetched_at")), period)).alias(
            "newest_published"
        ),
    )
    is_valid = is_valid_period(period, F.col("fecha_carga"))
    stored_stats = stored.groupBy("source_id").agg(
        F.max(F.when(is_valid, period)).alias("newest_stored"),
        F.max(F.when(~is_valid, period)).alias("greatest_invalid"),
    )
    newest_published = F.col("newest_published")
    newest_stored = F.col("newest_stored")
    return (
        sources.select("source_id")
        .join(published_stats, "source_id", "left")
        .join(stored_stats, "source_id", "left")
        .fillna(0, ["n_pages", "n_rejected"])
        .withColumn(
            "months_behind",
            period_to_month_index(newest_published)
            - period_to_month_index(newest_stored),
        )
        .withColumn(
            "state",
            F.when(newest_published.isNull(), "silent")
            .when(F.col("greatest_invalid") > newest_published, "blocked")
            .when(newest_stored.isNull(), "never_loaded")
            .when(F.col("months_behind") > 0, "behind")
            .otherwise("current"),
        )
        .drop("greatest_invalid")
    )
