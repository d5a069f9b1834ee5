"""Archiving of landed pages, keeping one page per change in a source's tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.balance import KeySet
from ratebook.jobs.warehouse import Warehouse
from ratebook.operators.ordered import with_preceding_aggregates
from ratebook.operators.records import deduplicate_pages, table_cells
from ratebook.scratch import materialize

FETCH_ORDER = ["fetched_at", "page_id"]


def assign_page_versions(pages_df: DataFrame) -> DataFrame:
    """Assign each page a per-source ``version_no`` and ``kept_page_id``, the version's first page.

    A new version starts at a source's first page and whenever the table cells differ from the
    previous page's. Cells are compared by a 128-bit fingerprint; pages with no cells compare equal.
    """
    cell_cols = "table_idx", "cell_idx", F.isnull("colspan"), "colspan", "cell_text"
    fingerprint = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), *cell_cols)) for seed in (0, 1))
    )
    fingerprints_df = (
        table_cells(pages_df).groupBy("page_id").agg(fingerprint.alias("content"))
    )
    fetches_df = deduplicate_pages(pages_df, "source_id", "url", "fetched_at")
    hashed_df = materialize(fetches_df.join(fingerprints_df, "page_id", "left"))

    page = F.struct(*FETCH_ORDER, "content")
    lagged_df = with_preceding_aggregates(
        hashed_df, ["source_id"], FETCH_ORDER, maxima={"previous": page}
    )
    is_new = F.isnull("previous") | ~F.col("content").eqNullSafe(
        F.col("previous.content")
    )
    versioned_df = with_preceding_aggregates(
        lagged_df,
        ["source_id"],
        FETCH_ORDER,
        sums={"n_earlier": is_new.cast("int")},
        maxima={"opener": F.when(is_new, F.struct(*FETCH_ORDER))},
    )
    return versioned_df.select(
        *fetches_df.columns,
        (F.col("n_earlier") + is_new.cast("int")).alias("version_no"),
        F.when(is_new, F.col("page_id"))
        .otherwise(F.col("opener.page_id"))
        .alias("kept_page_id"),
    )


def archive_pages(pages_df: DataFrame, warehouse: Warehouse) -> list[DataFrame]:
    """Write and return ``page_index`` (see :func:`assign_page_versions`) and ``archived_pages``."""
    [index_df] = warehouse.publish({"page_index": assign_page_versions(pages_df)})
    kept_ids = KeySet(
        index_df.filter(F.col("page_id") == F.col("kept_page_id")), ["page_id"]
    )
    archive_df = (
        kept_ids.keep(pages_df).dropDuplicates(["page_id"]).select(*pages_df.columns)
    )
    return [index_df, *warehouse.publish({"archived_pages": archive_df})]
