"""Layout drift detection and recovery.

A single extra record shifts every fixed position after it and breaks extraction.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.layout import STANDARD_LAYOUT, Layout, Positions
from ratebook.operators.bulletins import PAGE_COLUMNS, RECORD_COLUMNS, parse_rates
from ratebook.operators.ordered import with_preceding_aggregates
from ratebook.operators.records import find_rate_records, first_value, deduplicate_pages


def find_positions(layout: Layout = STANDARD_LAYOUT) -> Column:
    """Locate a page's anchor records by content and return their :class:`Positions` as a struct.

    The position of a missing anchor is null.
    """

    def is_header(record: Column) -> Column:
        return first_value(record, layout) == layout.rate_header

    def contains_keyword(keyword: str) -> Callable[[Column], Column]:
        return lambda record: F.exists(
            record["texts"], lambda text: layout.rewrite(text).contains(keyword)
        )

    def find_first_position(
        records_col: str, predicate: Callable[[Column], Column]
    ) -> Column:
        return F.get(F.filter(records_col, predicate), 0)["row_idx"]

    positions = [
        find_first_position("maximum", is_header),
        find_first_position("reference", is_header),
        find_first_position("reference", contains_keyword(layout.term_keyword)),
        find_first_position("reference", contains_keyword(layout.other_keyword)),
    ]
    return F.struct(
        *(position.alias(name) for name, position in zip(Positions._fields, positions))
    )


def _positions_array(positions: Column) -> Column:
    return F.array(*(positions[name] for name in Positions._fields))


def _all_found(positions: Column) -> Column:
    return F.forall(_positions_array(positions), F.isnotnull)


def _matches_layout(positions: Column, layout: Layout) -> Column:
    return _positions_array(positions) == F.lit(list(layout.positions))


def layout_intervals(pages: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Group each source's consecutive pages with the same anchor positions into intervals."""
    rate_records = find_rate_records(pages.select(*PAGE_COLUMNS), layout)
    positions = F.col("positions")
    page_positions = deduplicate_pages(
        rate_records,
        "source_id",
        "fetched_at",
        find_positions(layout).alias("positions"),
    ).filter(_all_found(positions))

    keys = ["source_id"]
    order_by = ["fetched_at", "page_id"]
    with_previous = with_preceding_aggregates(
        page_positions,
        keys,
        order_by,
        maxima={"previous": F.struct(*order_by, positions)},
    )
    change_flag = (~positions.eqNullSafe(F.col("previous.positions"))).cast("int")
    with_change_counts = with_preceding_aggregates(
        with_previous, keys, order_by, sums={"earlier_changes": change_flag}
    )
    return (
        with_change_counts.groupBy(
            "source_id", F.col("earlier_changes") + change_flag, positions
        )
        .agg(
            F.min(F.struct(*order_by)).alias("first"),
            F.max("fetched_at").alias("last_seen"),
            F.count("*").alias("n_pages"),
        )
        .select(
            F.col("first.page_id").alias("first_page_id"),
            "source_id",
            F.concat_ws(",", _positions_array(positions).cast("array<string>")).alias(
                "layout"
            ),
            _matches_layout(positions, layout).alias("expected"),
            F.col("first.fetched_at").alias("first_seen"),
            "last_seen",
            "n_pages",
        )
    )


def recover_pages(pages: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Extract pages with layout drift, using the anchor positions detected on each page.

    The result has the same schema as ``extract_unique_pages``, so it can be loaded the same way.
    """
    drifted_positions = F.filter(
        F.array(find_positions(layout)),
        lambda positions: _all_found(positions) & ~_matches_layout(positions, layout),
    )
    rate_records = find_rate_records(pages.select(*PAGE_COLUMNS), layout)
    # With a plain filter, predicate pushdown would repeat record assembly for each reference.
    drifted_pages = rate_records.select("*", F.inline(drifted_positions))
    position_cols = Positions(*Positions._fields)
    extracted = parse_rates(drifted_pages, replace(layout, positions=position_cols))
    return extracted.drop(*RECORD_COLUMNS, *position_cols).dropDuplicates(["page_id"])
