"""Run the incremental load on a stream of landed pages."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ratebook.jobs.load import load_pages
from ratebook.jobs.warehouse import Warehouse
from ratebook.layout import STANDARD_LAYOUT, Layout
from ratebook.operators.gate import DEFAULT_BASE_PERIOD
from ratebook.streaming.live_table import start


def ingest_pages(
    pages: DataFrame,
    sources: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    default_base_period: int = DEFAULT_BASE_PERIOD,
    layout: Layout = STANDARD_LAYOUT,
) -> StreamingQuery:
    """Load each newer month exactly once, regardless of micro-batch boundaries and restarts.

    The query is stateless. High-water marks are read from the target tables, so replaying a batch
    after a failure is idempotent.
    """

    def load_batch(batch_df: DataFrame, _: int) -> None:
        load_pages(batch_df, sources, warehouse, default_base_period, layout)

    return start(
        pages.writeStream.foreachBatch(load_batch),
        f"{warehouse.folder}/progress",
        interval,
    )
