"""Parse table cells into records, each consisting of a key cell and the value cells after it.

Each page stays in a single row, with its tables as nested arrays, until the result is computed.
Array position preserves order, so the only shuffle is for page deduplication. That shuffle runs
after parsing, so it moves only the extracted data, not the raw HTML.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.balance import deduplicate_by_keys
from ratebook.functions.arrays import let, map_runs, slice_array
from ratebook.functions.numbers import read_number
from ratebook.functions.text import WHITE_SPACE, clean_text
from ratebook.layout import STANDARD_LAYOUT, Layout
from ratebook.operators.html_tables import CellFilter, find_cells, find_tables
from ratebook.scratch import materialize

INTEGER_PATTERN = rf"\A[{WHITE_SPACE}]*+([+-]?[0-9]++)[{WHITE_SPACE}]*+\z"

# Key-value table name, formatted with its number among key-value tables and its index in the page.
TABLE_NAME_TEMPLATE = "tabla_extraida_%d_indice_%d"


def deduplicate_pages(pages: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``page_id`` and ``columns``, then deduplicate by ``page_id``.

    Duplicate rows of a page are assumed to be identical.
    """
    return pages.select("page_id", *columns).dropDuplicates(["page_id"])


def has_bad_colspan(colspans: Column) -> Column:
    """Return whether any of a page's colspans is neither empty nor an integer."""
    spans = F.array_distinct(colspans)
    return F.exists(
        spans,
        lambda span: span.isNotNull() & (span != "") & ~span.rlike(INTEGER_PATTERN),
    )


def group_cells_into_records(table: Column, layout: Layout = STANDARD_LAYOUT) -> Column:
    """Group a table's cells into ``array<struct<row_idx, concepto, texts>>``.

    Each key cell (colspan of at least ``layout.key_colspan``) starts a record, regardless of row
    boundaries. Cells before the first key cell are dropped. ``texts`` holds the raw values.
    """

    def is_key(colspan: Column, _: Column) -> Column:
        fallback_span = F.regexp_substr(colspan, F.lit("[+-]?[0-9]+")).cast("double")
        parsed_span = F.coalesce(colspan.try_cast("int"), fallback_span)
        return colspan.isNotNull() & (parsed_span >= layout.key_colspan)

    def build_record(row_idx: Column, start: Column, n_cells: Column) -> Column:
        return F.struct(
            row_idx.alias("row_idx"),
            F.get(table["texts"], start).alias("concepto"),
            slice_array(table["texts"], start + 1, n_cells - 1).alias("texts"),
        )

    return map_runs(table["colspans"], is_key, build_record)


def first_value(record: Column, layout: Layout = STANDARD_LAYOUT) -> Column:
    """Return a record's first value after ``layout.rewrite``, or null if it has no values."""
    return layout.rewrite(F.get(record["texts"], 0))


@cache
def _parse_table_records(layout: Layout, *table_indexes: int) -> Column:
    """Parse records from the given tables (default: all). Return null if a colspan is invalid."""
    selected_tables = (
        F.array(*(F.get("tables", idx) for idx in table_indexes))
        if table_indexes
        else "tables"
    )
    records = F.transform(
        selected_tables, lambda table: group_cells_into_records(table, layout)
    )
    colspans = F.col("spans") if table_indexes else F.flatten("tables.colspans")
    return F.when(~has_bad_colspan(colspans), records)


def find_records(pages: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Add ``tables`` and the per-table ``records`` to each page row.

    ``records`` is null if the page has no HTML or has an invalid colspan.
    """
    return find_tables(pages).withColumn("records", _parse_table_records(layout))


def find_rate_records(
    pages: DataFrame,
    layout: Layout = STANDARD_LAYOUT,
    keep_html: bool = False,
    is_read: Callable[[str], bool] | None = None,
) -> DataFrame:
    """Replace each page's HTML with the records of its two rate tables.

    Adds ``maximum`` and ``reference``, each null if its table is missing. Both are null unless
    ``readable`` is true; ``readable`` is false for an invalid colspan and null for missing HTML.
    See :class:`~ratebook.operators.html_tables.CellFilter` for ``is_read``.
    """
    cell_filter = is_read and CellFilter(
        is_read, layout.key_colspan, layout.positions.last + 1
    )
    rate_records = F.col("both")
    indexes = (layout.maximum_table, layout.reference_table)
    readable = F.when(F.isnotnull("tables"), rate_records.isNotNull())
    return (
        find_tables(pages, keep_html, indexes, cell_filter)
        .withColumn("both", _parse_table_records(layout, *indexes))
        .withColumns(
            {
                "readable": readable,
                "maximum": rate_records[0],
                "reference": rate_records[1],
            }
        )
        .drop("spans", "tables", "both")
    )


def table_cells(pages: DataFrame) -> DataFrame:
    """Return one row per table cell, indexed from 0 in document order."""
    return find_cells(deduplicate_by_keys(pages.select("page_id", "html"), ["page_id"]))


def cell_numbers(pages: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Return each distinct cell text with its parsed number and cell count."""
    rewritten = layout.rewrite(F.col("cell_text"))
    return (
        table_cells(pages)
        .groupBy("cell_text")
        .agg(F.count("*").alias("n_cells"))
        .withColumns({"rewritten": rewritten, "num": read_number(rewritten)})
        .select("cell_text", "rewritten", "num", "n_cells")
    )


def key_value_tables(pages: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Return one row per table with a key cell, with its name and 1-based number in the page."""

    def build_table_stats(records: Column, table_idx: Column) -> Column:
        return F.struct(
            table_idx.alias("table_idx"),
            F.array_size(F.get("tables", table_idx)["texts"]).alias("n_cells"),
            F.array_size(records).alias("n_records"),
        )

    nonempty_tables = F.filter(
        F.transform("records", build_table_stats), lambda table: table["n_records"] > 0
    )
    table_no = F.col("pos") + 1
    return (
        deduplicate_pages(
            find_records(pages.select("page_id", "html"), layout),
            nonempty_tables.alias("kept"),
        )
        .select("page_id", F.posexplode("kept").alias("pos", "table"))
        .select(
            "page_id",
            "table.table_idx",
            table_no.alias("table_no"),
            F.format_string(TABLE_NAME_TEMPLATE, table_no, "table.table_idx").alias(
                "table_name"
            ),
            "table.n_cells",
            "table.n_records",
        )
    )


def _record_tables(pages: DataFrame, layout: Layout) -> DataFrame:
    page_records = deduplicate_pages(
        find_records(pages.select("page_id", "html"), layout), "records"
    )
    return page_records.select(
        "page_id", F.posexplode("records").alias("table_idx", "records")
    )


def assemble_records(pages: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Return one row per record with its key (``concepto``) and ordered parsed ``vals``."""
    return (
        _record_tables(pages, layout)
        .select("page_id", "table_idx", F.inline("records"))
        .withColumn("vals", F.transform("texts", layout.parse))
        .drop("texts")
    )


def record_labels(pages: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Return each distinct record key with its cleaned text and record count."""
    return (
        assemble_records(pages, layout)
        .groupBy("concepto")
        .agg(F.count("*").alias("n_records"))
        .select("concepto", clean_text(F.col("concepto")).alias("cleaned"), "n_records")
    )


def widen_records(pages: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Return one row per record, with its text values null-padded to its table's ``width``."""

    def with_width(width: Column) -> Column:
        return F.transform("records", lambda record: record.withField("width", width))

    width = F.array_max(
        F.transform("records", lambda record: F.array_size(record["texts"]))
    )
    padding = F.array_repeat(
        F.lit(None).cast("string"), F.col("width") - F.col("n_values")
    )
    return (
        _record_tables(pages, layout)
        .select("page_id", "table_idx", F.inline(let(width, with_width)))
        .withColumn("n_values", F.array_size("texts"))
        .withColumn("valores", F.concat(F.transform("texts", layout.rewrite), padding))
        .drop("texts")
    )


def as_value_columns(padded_df: DataFrame, width: int | None = None) -> DataFrame:
    """Expand padded records into the columns ``concepto, valor1 ... valorN``.

    If ``width`` is omitted, the records are materialized to compute the maximum width, so no
    values are dropped.
    """
    if width is None:
        padded_df = materialize(padded_df)
        width = padded_df.agg(F.max("width")).first()[0] or 0
    values = [
        F.get("valores", index).alias(f"valor{index + 1}") for index in range(width)
    ]
    return padded_df.select("page_id", "table_idx", "row_idx", "concepto", *values)


def value_columns_by_width(padded_df: DataFrame) -> dict[int, DataFrame]:
    """Apply :func:`as_value_columns` to tables grouped by width, rounded up to a power of two.

    This keeps one very wide table from adding columns to all the others, without dropping values.
    """
    rounded_width = F.pow(F.lit(2), F.ceil(F.log2(F.greatest("width", F.lit(1))))).cast(
        "int"
    )
    binned_df = materialize(padded_df.withColumn("n_columns", rounded_width))
    widths = {
        1,
        *(width for [width] in binned_df.select("n_columns").distinct().collect()),
    }
    return {
        n: as_value_columns(binned_df.filter(F.col("n_columns") == n), n)
        for n in sorted(widths)
    }
