"""Extraction of a page's period and its two sets of rates from its records.

Pages are independent of each other, so each step is an expression over a single page's arrays.
:func:`extract_unique_pages` combines the steps and is the entry point for the load jobs.
"""

import math
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.arrays import let, map_runs, drop_first, slice_array
from ratebook.functions.numbers import read_number, round_rate
from ratebook.functions.periods import is_valid_period, month_to_period
from ratebook.functions.text import clean_text
from ratebook.layout import STANDARD_LAYOUT, Layout
from ratebook.operators.records import find_rate_records, first_value, deduplicate_pages
from ratebook.targets import OTHER_RATES, SEGMENT_RATES, Target

PAGE_COLUMNS = ("page_id", "source_id", "fetched_at", "html")
RECORD_COLUMNS = ("readable", "maximum", "reference")

# Page-level columns propagated to every rate row.
LINEAGE_COLUMNS = ("source_id", "page_id", "periodo", "fetched_at")


def page_heading() -> Column:
    """Return the key of a page's first record, which contains its month."""
    return F.get("maximum", 0)["concepto"]


def data_records(
    table: Column, header: int | str, layout: Layout = STANDARD_LAYOUT
) -> Column:
    """Return all of a table's data records below the header at the given position."""
    position = F.col(header) if isinstance(header, str) else header
    return drop_first(table, position + layout.header_gap)


def filter_numeric_records(
    records: Column, side: str, layout: Layout = STANDARD_LAYOUT
) -> Column:
    """Return records with a numeric first value, as ``struct<segment, side, row_idx, rate>``."""

    def to_segment_rate(record: Column, rate: Column) -> Column:
        segment_rate = F.struct(
            clean_text(record["concepto"]).alias("segment"),
            F.lit(side).alias("side"),
            record["row_idx"].alias("row_idx"),
            rate.alias("rate"),
        )
        return F.when(rate.isNotNull(), segment_rate)

    values = F.transform(records, lambda record: first_value(record, layout))
    return F.array_compact(
        F.zip_with(records, F.transform(values, read_number), to_segment_rate)
    )


@cache
def group_segments(layout: Layout = STANDARD_LAYOUT) -> Column:
    """Group a page's maximum and reference rates into one array per cleaned segment name."""
    sides = [
        filter_numeric_records(data_records(F.col(side), header, layout), side, layout)
        for side, _, header in layout.rate_tables
    ]

    def group_by_segment(rates: Column) -> Column:
        return map_runs(
            rates,
            lambda rate, i: ~rate["segment"].eqNullSafe(F.get(rates, i - 1)["segment"]),
            lambda _, start, length: slice_array(rates, start, length),
        )

    return let(F.sort_array(F.concat(*sides)), group_by_segment)


def is_on_both_sides(rates: Column) -> Column:
    """Check whether a group from :func:`group_segments` has both a maximum and a reference rate."""
    return F.get(rates, 0)["side"] != F.element_at(rates, -1)["side"]


def join_segments(segments: Column) -> Column:
    """Inner join a page's maximum and reference rates on segment, keeping each side as an array.

    Duplicate segments fan out only when :func:`explode_rates` expands them into rows, so an
    extracted page is never larger than its input.
    """

    def to_joined_struct(rates: Column) -> Column:
        def get_side_rates(side: str) -> Column:
            return F.filter(rates, lambda rate: rate["side"] == side)["rate"]

        return F.struct(
            F.get(rates, 0)["segment"].alias("segmento_credito"),
            get_side_rates("maximum").alias("tasa_efectiva_maxima"),
            get_side_rates("reference").alias("tasa_referencial"),
        )

    return F.transform(F.filter(segments, is_on_both_sides), to_joined_struct)


def _joined_row_count(joined: Column) -> Column:
    """Count the rows that exploding the result of :func:`join_segments` would produce."""

    def add_row_count(total: Column, segment: Column) -> Column:
        n_maxima, n_references = (
            F.array_size(segment[rate]) for rate in SEGMENT_RATES.rates
        )
        return total + n_maxima.cast("bigint") * n_references

    return F.aggregate(joined, F.lit(0).cast("bigint"), add_row_count)


def record_tokens(record: Column, layout: Layout = STANDARD_LAYOUT) -> Column:
    """Tokenize a record as ``array<struct<text, num>>``: its key (never numeric), then values."""
    key = F.struct(
        record["concepto"].alias("text"), F.lit(None).cast("double").alias("num")
    )
    return F.concat(F.array(key), F.transform(record["texts"], layout.parse))


def is_pair_token(token: Column, keyword: Column | str) -> Column:
    """Check whether a token is eligible for pairing: a number, or text containing the keyword."""
    return token["num"].isNotNull() | token["text"].contains(keyword)


def pair_tokens(tokens: Column, keyword: str, category: str) -> Column:
    """Pair raw labels with values by position, dropping any unpaired trailing token.

    ``tasa_porcentual`` is null when the token in the value position is not numeric.
    """

    def build_pairs(eligible_tokens: Column) -> Column:
        def build_pair(value: Column, pair_idx: Column) -> Column:
            return F.struct(
                F.lit(category).alias("categoria"),
                pair_idx.alias("pair_idx"),
                F.get(eligible_tokens, pair_idx * 2)["text"].alias("nombre_tasa"),
                value["num"].alias("tasa_porcentual"),
            )

        return F.transform(
            F.filter(eligible_tokens, lambda _, i: i % 2 == 1), build_pair
        )

    return let(
        F.filter(tokens, lambda token: is_pair_token(token, keyword)), build_pairs
    )


def pair_record_specs(
    layout: Layout = STANDARD_LAYOUT,
) -> list[tuple[Column, str, str]]:
    """Return the tokens, keyword and category for each of a page's two label-value records."""
    terms = record_tokens(F.get("reference", layout.positions.term_pairs), layout)
    others = record_tokens(F.get("reference", layout.positions.other_pairs), layout)
    return [
        (terms, layout.term_keyword, layout.term_category),
        (others, layout.other_keyword, layout.other_category),
    ]


def _reject_reason(layout: Layout) -> Column:
    positions = layout.positions
    maximum = F.col("maximum")
    reference = F.col("reference")

    def is_missing(table: Column, position: int | str) -> Column:
        return F.get(table, position).isNull()

    def is_header_missing(table: Column, position: int | str) -> Column:
        return ~first_value(F.get(table, position), layout).eqNullSafe(
            layout.rate_header
        )

    reject_rules = {
        "no_html": F.isnull("readable"),
        "bad_colspan": ~F.col("readable"),
        "missing_table": is_missing(maximum, 0) | is_missing(reference, 0),
        "missing_header": is_header_missing(maximum, positions.maximum_header)
        | is_header_missing(reference, positions.reference_header),
        "too_few_records": is_missing(reference, positions.term_pairs)
        | is_missing(reference, positions.other_pairs),
        "bad_pair": F.exists("pairs", lambda pair: pair["tasa_porcentual"].isNull()),
        "bad_year": F.isnull("periodo"),
    }
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in reject_rules.items())
    )


@cache
def _rate_parsing_steps(layout: Layout) -> list[dict[str, Column]]:
    """Return the columns for each step of :func:`parse_rates`. Cached as they are slow to build."""
    parsed = {
        "periodo": month_to_period(page_heading(), layout.months),
        "pairs": F.concat(*(pair_tokens(*spec) for spec in pair_record_specs(layout))),
    }
    is_accepted = F.isnull("reason")
    results = {
        "periodo": F.when(is_accepted, F.col("periodo")),
        SEGMENT_RATES.name: F.when(is_accepted, join_segments(group_segments(layout))),
        OTHER_RATES.name: F.when(is_accepted, F.col("pairs")),
    }
    counts = {
        SEGMENT_RATES.row_count: F.zeroifnull(
            _joined_row_count(F.col(SEGMENT_RATES.name))
        ),
        OTHER_RATES.row_count: F.zeroifnull(F.array_size(OTHER_RATES.name)).cast(
            "bigint"
        ),
    }
    return [parsed, {"reason": _reject_reason(layout)}, results, counts]


def parse_rates(rate_records: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Validate each row from ``find_rate_records`` once for both targets, and parse its rates.

    These columns are added:

    * ``reason``: why the page is rejected, or null if it is accepted;
    * ``periodo``: the page's month, null if it is rejected;
    * ``segment_rates`` and ``other_rates``: the rates, as arrays for :func:`explode_rates`;
    * ``segment_rows`` and ``other_rows``: the exploded row count of each array, 0 if rejected.
    """
    for columns in _rate_parsing_steps(layout):
        rate_records = rate_records.withColumns(columns)
    return rate_records.drop("pairs")


def _rate_value_predicate(layout: Layout) -> Callable[[str], bool]:
    """Build a predicate accepting every value that :func:`parse_rates` distinguishes from empty."""
    thousands = layout.thousands
    decimal = layout.decimal
    keywords = layout.rate_header, layout.term_keyword, layout.other_keyword

    def is_relevant(text: str) -> bool:
        normalized = text.replace(thousands, "").replace(decimal, ".")
        try:
            return any(word in normalized for word in keywords) or math.isfinite(
                float(normalized)
            )
        except ValueError:
            return False

    return is_relevant


def extract_unique_pages(
    pages: DataFrame, layout: Layout = STANDARD_LAYOUT, keep_rejected_html: bool = False
) -> DataFrame:
    """Run :func:`extract_rows` and deduplicate by ``page_id``. Rows sharing an ID are identical."""
    return extract_rows(pages, layout, keep_rejected_html).dropDuplicates(["page_id"])


def extract_rows(
    pages: DataFrame, layout: Layout = STANDARD_LAYOUT, keep_rejected_html: bool = False
) -> DataFrame:
    """Parse the page in each row and add the :func:`parse_rates` columns, without deduplicating.

    The columns of ``pages`` other than ``html`` pass through. With ``keep_rejected_html``,
    rejected pages keep their ``html`` for the quarantine table.
    """
    rate_records = find_rate_records(
        pages, layout, keep_rejected_html, _rate_value_predicate(layout)
    )
    extracted = parse_rates(rate_records, layout)
    if keep_rejected_html:
        extracted = extracted.withColumn(
            "html", F.when(F.isnotnull("reason"), F.col("html"))
        )
    return extracted.drop(*RECORD_COLUMNS)


def rejected_pages(extracted: DataFrame) -> DataFrame:
    """Return the rows to quarantine, from pages extracted with ``keep_rejected_html``."""
    rejected = extracted.filter(F.isnotnull("reason"))
    return rejected.select(
        "page_id", "source_id", "url", "fetched_at", "reason", "html"
    )


def explode_rates(extracted: DataFrame, target: Target) -> DataFrame:
    """Explode a target's rates into one row each, preceded by the page's ``LINEAGE_COLUMNS``."""
    rates = extracted.select(*LINEAGE_COLUMNS, F.inline(target.name))
    if target == SEGMENT_RATES:
        for name in target.rates:
            rates = rates.withColumn(name, F.explode(name))
        return rates
    label = clean_text(F.col("nombre_tasa"))
    rate = round_rate(F.col("tasa_porcentual"))
    return rates.withColumns({"nombre_tasa": label, "tasa_porcentual": rate})


def to_target_rows(extracted: DataFrame, target: Target) -> DataFrame:
    """Return a target's rates in its table schema, using the page's fetch time as the load time."""
    rates = explode_rates(extracted, target).withColumnRenamed(
        "fetched_at", "fecha_carga"
    )
    return rates.select(*target.columns)


def max_rates_per_segment(
    extracted: DataFrame, keep: Column | None = None
) -> DataFrame:
    """Return one row per page and segment with its highest rates, collapsing duplicate segments.

    ``keep`` selects pages. A separate filter could be pushed down into extraction and recompute it.
    """
    segments = F.col(SEGMENT_RATES.name)
    selected = segments if keep is None else F.when(keep, segments)
    max_rates = {name: F.array_max(name) for name in SEGMENT_RATES.rates}
    return extracted.select(*LINEAGE_COLUMNS, F.inline(selected)).withColumns(max_rates)


def one_page_per_month(
    extracted: DataFrame, target: Target, agg_func: Callable[[Column], Column]
) -> DataFrame:
    """Return the earliest or latest fetched page with rows for a target, per source and month.

    ``agg_func`` selects the page: ``min`` for the earliest and ``max`` for the latest.
    """
    page = F.struct("fetched_at", "page_id", target.row_count, target.name)
    return (
        extracted.filter(F.col(target.row_count) > 0)
        .groupBy("source_id", "periodo")
        .agg(agg_func(page).alias("page"))
        .select("source_id", "periodo", "page.*")
    )


def filter_valid_periods(extracted: DataFrame) -> DataFrame:
    """Return the accepted pages whose period is a valid month."""
    return extracted.filter(is_valid_period(F.col("periodo"), F.col("fetched_at")))


def page_periods(pages: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Return the heading and period of every page with a heading, including rejected pages."""
    projected = pages.select("page_id", "source_id", "html")
    rate_records = find_rate_records(projected, layout, is_read=lambda _: False)
    return (
        deduplicate_pages(rate_records, "source_id", page_heading().alias("heading"))
        .filter(F.isnotnull("heading"))
        .withColumn("periodo", month_to_period(F.col("heading"), layout.months))
    )
