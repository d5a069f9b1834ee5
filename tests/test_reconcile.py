"""Tests for reconciling pages with stored rates. The pages and rates are synthetic test data."""

import pytest

from ratebook.operators import page_checks
from ratebook.plans.catalog import QUERIES
from ratebook.scratch import materialize
from tests.bulletins import make_bulletin, page, make_segment_rate_row
from tests.helpers import get_physical_plan, collect_sorted_rows, settings, write_tables

reconcile = QUERIES["reconcile_pages_with_store"]


def test_unmatched_periods_are_filtered_before_join(spark, tmp_path, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        page_checks,
        "materialize",
        lambda df: captured_dfs.append(df) or materialize(df),
    )
    data_dir = write_tables(
        tmp_path,
        bulletin_pages=[
            page(1, make_bulletin("Mayo 2025")),
            page(2, make_bulletin("Junio 2025")),
        ],
        stored_segment_rates=[
            make_segment_rate_row(period) for period in range(202501, 202506)
        ],
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert collect_sorted_rows(reconcile(spark, data_dir), "verdict") == [
            ("different",),
            ("page_only",),
        ]
        joined_df = captured_dfs[-1]
        assert collect_sorted_rows(joined_df, "periodo", "segment") == [
            (202505, "CONSUMO"),
            (202505, "VIVIENDA"),
        ]
        assert "EqualTo(periodo,202505)" in get_physical_plan(joined_df)


def test_compares_only_source_periods_present_on_both_sides(
    spark, tmp_path, many_partitions
):
    pages = [
        page(1, make_bulletin(maximum=[("Consumo", "1,00")])),
        *[page(2, make_bulletin())] * 2,
        page(3, None),
        page(4, ""),
        page(5, make_bulletin("Boletín")),
        page(6, make_bulletin("Mayo 2025"), source_id=2),
        page(7, make_bulletin(), source_id=None),
    ]
    stored_rates = [
        *[make_segment_rate_row(202506, rates=(16.77, 15.99))] * 2,
        make_segment_rate_row(202506, label="EDUCATIVO"),
        make_segment_rate_row(202506, label=None),
        make_segment_rate_row(202506, label="VIVIENDA", rates=(None, 9.85)),
        *(make_segment_rate_row(period) for period in (202505, 0, None)),
        *(make_segment_rate_row(202506, source_id=source) for source in (2, None)),
    ]
    data_dir = write_tables(
        tmp_path, bulletin_pages=pages, stored_segment_rates=stored_rates
    )
    assert collect_sorted_rows(reconcile(spark, data_dir)) == [
        (1, 202506, "CONSUMO", 16.77, 15.99, 16.77, 15.99, "same"),
        (1, 202506, "EDUCATIVO", None, None, 16.0, 15.0, "store_only"),
        (1, 202506, "VIVIENDA", 10.4, 9.85, None, None, "page_only"),
    ]


@pytest.mark.parametrize("periods", [[], [202505]])
def test_returns_no_rows_when_periods_do_not_overlap(spark, tmp_path, periods):
    data_dir = write_tables(
        tmp_path,
        bulletin_pages=[page(1, make_bulletin())],
        stored_segment_rates=[make_segment_rate_row(period) for period in periods],
    )
    assert reconcile(spark, data_dir).collect() == []
