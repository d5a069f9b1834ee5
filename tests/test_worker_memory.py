"""Tests for Python worker memory usage on executors during a load. All pages are synthetic."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from ratebook.jobs.warehouse import Warehouse
from ratebook.operators import html_tables
from ratebook.operators.html_tables import BYTES_PER_STEP, find_cells, find_tables
from ratebook.sources.parquet_table import ParquetTable
from ratebook.targets import OTHER_RATES
from tests.helpers import make_df, get_physical_plan, collect_sorted_rows, settings

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize(
    ("find", "text"), [(find_tables, "tables[0].texts[0]"), (find_cells, "cell_text")]
)
def test_workers_receive_all_pages_in_size_limited_batches(
    spark, monkeypatch, find, text
):
    original_scans = html_tables._scans

    def check_batch_size(batch):
        if batch.nbytes > 1.25 * BYTES_PER_STEP:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    monkeypatch.setattr(
        html_tables,
        "_scans",
        lambda batches: original_scans(map(check_batch_size, batches)),
    )
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    n_pages = 100 * spark.sparkContext.defaultParallelism
    padding = " " * (BYTES_PER_STEP // 32)
    html = F.concat(F.lit("<table><td>"), F.col("id").cast("string"), F.lit(padding))
    pages_df = spark.range(n_pages).select(
        F.col("id").alias("page_id"), html.alias("html")
    )
    result_df = find(pages_df).selectExpr("page_id", text)
    assert collect_sorted_rows(result_df) == [
        (page_id, str(page_id)) for page_id in range(n_pages)
    ]


def test_page_exceeding_batch_limit_is_not_split(spark):
    text = "x" * (2 * BYTES_PER_STEP)
    pages_df = make_df(
        spark, "page_id long, html string", [(1, f"<table><td>{text}</td><td>end")]
    )
    result_df = find_cells(pages_df).select("cell_idx", F.length("cell_text"))
    assert collect_sorted_rows(result_df) == [(0, len(text)), (1, 3)]


def test_preserves_session_configured_batch_limit(spark):
    with settings(spark, {MAX_BATCH_BYTES_KEY: "32m"}):
        find_tables(make_df(spark, "html string", [("<table>",)]))
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "32m"


def test_records_failure_without_python_workers(spark, tmp_path, monkeypatch):
    plans, original_append = [], ParquetTable.append

    def capture_plan_and_append(table, df):
        plans.append(get_physical_plan(df))
        return original_append(table, df)

    monkeypatch.setattr(ParquetTable, "append", capture_plan_and_append)
    warehouse = Warehouse(spark, str(tmp_path))
    started_at = datetime.now(UTC)
    with pytest.raises(OSError, match="no room"), warehouse.changing(OTHER_RATES):
        raise OSError("no room for año \udcff")
    [(failed_at, error_type, error_text)] = collect_sorted_rows(
        warehouse.files("failed_other_rates").read()
    )
    assert started_at <= failed_at.replace(tzinfo=UTC) <= datetime.now(UTC)
    assert (error_type, error_text[:16]) == ("OSError", "no room for año ")
    assert [plan.split()[0] for plan in plans] == ["LocalTableScan"]
