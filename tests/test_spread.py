"""Tests for when small inputs are repartitioned across cores. All pages are synthetic."""

import re

import pyarrow.parquet as pq
import pytest

from ratebook import balance
from ratebook.operators.records import assemble_records
from ratebook.sources.datasets import read_table
from tests.bulletins import fetched_at, page, table
from tests.helpers import make_arrow_table, get_physical_plan, collect_sorted_rows

CORES = 4
HTML = table([("a", "1,5", ""), ("b",)])


@pytest.fixture
def pages_in(spark, tmp_path, monkeypatch):
    """Write each list of pages to a Parquet file whose name needs escaping, then read all files."""
    monkeypatch.setattr(balance, "_cores", lambda _: CORES)

    def write_and_read(pages_per_file):
        table_dir = tmp_path / "bulletin_pages.parquet"
        table_dir.mkdir()
        for file_idx, rows in enumerate(pages_per_file):
            pq.write_table(
                make_arrow_table("bulletin_pages", rows),
                table_dir / f"día {file_idx}%.parquet",
            )
        return read_table(spark, str(tmp_path), "bulletin_pages")

    return write_and_read


def get_plan_operators(pages_df):
    return re.findall(
        "Exchange|MapInArrow|FileScan", get_physical_plan(assemble_records(pages_df))
    )


def test_html_in_evenly_sized_files_is_not_shuffled(pages_in):
    pages_df = pages_in([[page(page_id, HTML)] for page_id in range(CORES)])
    assert get_plan_operators(pages_df) == ["Exchange", "MapInArrow", "FileScan"]


@pytest.mark.parametrize("sizes", [[1], [1] * (CORES - 1), [5_000, *[1] * CORES]])
def test_repartitions_when_files_are_few_or_skewed(pages_in, sizes):
    pages_df = pages_in(
        [[page(page_id, HTML) for page_id in range(size)] for size in sizes]
    )
    assert get_plan_operators(pages_df) == [
        "Exchange",
        "MapInArrow",
        "Exchange",
        "FileScan",
    ]


def test_repartitions_filtered_pages_from_evenly_sized_files(pages_in):
    filtered_df = pages_in([[page(page_id, HTML)] for page_id in range(CORES)]).filter(
        "page_id < 1"
    )
    assert get_plan_operators(filtered_df) == [
        "Exchange",
        "MapInArrow",
        "Exchange",
        "FileScan",
    ]


def test_deduplicates_ids_across_files_and_skips_empty_or_invalid_pages(
    pages_in, many_partitions
):
    edge_cases = [None, "", table([]), f"{HTML}<table><td colspan=wide>"]
    duplicate_pages = [page(9, HTML), page(None, table([("c",)]), at=fetched_at(0))]
    pages_df = pages_in(
        [[], *([page(*args), *duplicate_pages] for args in enumerate(edge_cases))]
    )
    assert collect_sorted_rows(assemble_records(pages_df)) == [
        (None, 0, 0, "c", ()),
        (9, 0, 0, "a", (("1.5", 1.5), ("", None))),
        (9, 0, 1, "b", ()),
    ]
