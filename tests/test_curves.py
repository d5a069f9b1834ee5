"""Tests for deposit term curves and lending margins. The rates are synthetic."""

from ratebook.operators import history
from ratebook.plans.catalog import QUERIES
from tests.helpers import make_df, get_physical_plan, collect_sorted_rows

SERIES_SCHEMA = "source_id long, label string, periodo int"
OTHER_RATE_ROWS = [
    *[(1, "PLAZO 30", 202501, 5.0)] * 2,
    (1, "PLAZO 030-60", 202501, 4.0),
    (1, "PLAZO 90", 202501, 9.0),
    (1, "PLAZO 361", 202501, 7.0),
    (1, "PLAZO 361 Y MAS", 202501, 8.0),
    (1, "PLAZO 361 1", 202501, None),
    (1, "PLAZO 123456", 202501, 1.0),
    (1, None, 202501, 1.0),
    (1, "", 202501, 1.0),
    # Both labels parse to the same term; a curve needs at least two distinct terms.
    (1, "PLAZO 30", 202502, 5.0),
    (1, "PLAZO 30-60", 202502, 6.0),
    (None, "PLAZO 30", 202501, 3.0),
    (None, "PLAZO 60", 202501, 2.0),
    (2, "PLAZO 30", 202501, 3.0),
    (2, "PLAZO 60", 202501, None),
]


def build_term_curves(spark, rows):
    return history.term_curves(
        make_df(spark, f"{SERIES_SCHEMA}, tasa_porcentual double", rows)
    )


def test_term_curves_use_single_shuffle(spark):
    assert (
        get_physical_plan(build_term_curves(spark, OTHER_RATE_ROWS)).count("Exchange")
        == 1
    )


def test_lending_margins_do_not_collect_curve_points(spark, small_dir):
    plan = get_physical_plan(QUERIES["lending_margins"](spark, small_dir))
    assert plan.count("partial_collect_") == 1


def test_deduplicates_terms_keeping_max_rate(spark, many_partitions):
    assert collect_sorted_rows(build_term_curves(spark, OTHER_RATE_ROWS)) == [
        (None, 202501, (30, 60), (3.0, 2.0), 3.0, 2.0, -1.0, 0.0, True),
        (1, 202501, (30, 90, 361), (5.0, 9.0, 8.0), 5.0, 8.0, 3.0, 1.0, False),
        (2, 202501, (30, 60), (3.0, None), 3.0, None, None, 0.0, None),
    ]


def test_lending_margins_preserve_rates_without_matching_curve(spark, many_partitions):
    source_periods = [
        (None, 202501),
        (1, 202412),
        (1, 202502),
        (2, 202501),
        (3, 202501),
    ]
    rates = [
        (source_id, "CONSUMO", period, 15.0) for source_id, period in source_periods
    ]
    segments_df = make_df(spark, f"{SERIES_SCHEMA}, tasa_referencial double", rates)
    margins_df = history.lending_margins(
        segments_df, build_term_curves(spark, OTHER_RATE_ROWS)
    )
    assert collect_sorted_rows(
        margins_df, "source_id", "periodo", "curve_periodo", "margin"
    ) == [
        (None, 202501, None, None),
        (1, 202412, None, None),
        (1, 202502, 202501, 7.0),
        (2, 202501, 202501, None),
        (3, 202501, None, None),
    ]
    unmatched_df = history.lending_margins(segments_df, build_term_curves(spark, []))
    assert collect_sorted_rows(unmatched_df, "margin") == [(None,)] * len(rates)
