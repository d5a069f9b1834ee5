"""Header promotion and column name normalization for the two segment tables.

Headers differ from page to page, so they are treated as data and not as a schema.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.numbers import read_number
from ratebook.functions.text import column_name
from ratebook.layout import STANDARD_LAYOUT, Layout
from ratebook.operators.bulletins import data_records
from ratebook.operators.records import find_rate_records, first_value, deduplicate_pages


def _segment_tables(pages: DataFrame, layout: Layout, with_data: bool) -> DataFrame:
    """Return ``table_idx``, ``header`` and optionally ``data`` for each page and segment table."""
    tables = []
    for records_col, table_idx, header_idx in layout.rate_tables:
        records = F.col(records_col)
        fields = [
            F.lit(table_idx).alias("table_idx"),
            F.get(records, header_idx).alias("header"),
        ]
        if with_data:
            fields.append(data_records(records, header_idx, layout).alias("data"))
        tables.append(F.struct(*fields))
    rate_records = find_rate_records(pages.select("page_id", "html"), layout)
    return deduplicate_pages(rate_records, F.array(*tables).alias("both")).select(
        "page_id", F.inline("both")
    )


def promote_header(pages: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Attach column headers to each data record and flag whether it passes the numeric filter."""
    return (
        _segment_tables(pages, layout, with_data=True)
        .withColumn("rate_header", first_value(F.col("header"), layout))
        .withColumn("record", F.explode("data"))
        .select(
            "page_id",
            "table_idx",
            "record.row_idx",
            F.col("header.concepto").alias("label_header"),
            "rate_header",
            F.col("record.concepto").alias("label"),
            first_value(F.col("record"), layout).alias("rate_text"),
        )
        .withColumn("rate", read_number(F.col("rate_text")))
        .withColumn("kept", F.isnotnull("rate"))
    )


def normalize_headers(pages: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Normalize header cells to column names and flag the non-empty, unique ones as usable."""
    cells = F.concat(
        F.array("header.concepto"), F.transform("header.texts", layout.rewrite)
    )
    name_count = F.count("*").over(
        Window.partitionBy("page_id", "table_idx", "column_name")
    )
    return (
        _segment_tables(pages, layout, with_data=False)
        .select(
            "page_id", "table_idx", F.posexplode(cells).alias("column_idx", "raw_name")
        )
        .withColumn("column_name", column_name(F.col("raw_name")))
        .withColumn("usable", (F.col("column_name") != "") & (name_count == 1))
    )
