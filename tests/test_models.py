"""Tests for models and sketches, checked against exact results and held-out data."""

import re
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratebook.models.charsets import (
    compute_character_frequencies,
    count_charsets,
    detect_charsets,
)
from ratebook.models.curve_shapes import cluster_curves
from ratebook.models.forecast import backtest_forecast
from ratebook.models.market_index import market_rate_index
from ratebook.models.record_roles import predict_record_roles
from ratebook.models.run_risk import predict_failures
from ratebook.operators.logs import frequent_messages
from ratebook.operators.profile import approx_cardinality, approx_quantiles
from ratebook.plans import inputs
from ratebook.plans.catalog import QUERIES
from ratebook.plans.statements import read_statements
from ratebook.sources.datasets import read_table
from tests.bulletins import make_bulletin, fetched_at, page
from tests.helpers import DuckDbRunner, assert_same_rows, make_df, collect_sorted_rows
from tests.odd_tables import EdgeCaseTableGenerator

SEGMENTS_SCHEMA = "source_id bigint, label string, periodo int, tasa_referencial double"
OUTCOMES_SCHEMA = """
    run_id bigint, source_id bigint, launcher string, started_at timestamp_ntz, failed boolean"""
CURVES_SCHEMA = (
    "source_id bigint, periodo int, rates array<double>, slope double, hump double"
)


@pytest.fixture(scope="module")
def sql(sample_dir):
    return DuckDbRunner(sample_dir, read_statements())


def get_valid_segment_rates(sql):
    rates = sql["compacted_segments"].to_pandas()
    return rates[(rates.tasa_referencial > 0) & (rates.tasa_referencial < 100)]


def test_market_index_is_unaffected_by_new_sources_and_null_for_disconnected_months(
    spark,
):
    rows = [
        (1, "a", 202401, 5.0),
        (1, "a", 202402, 6.0),
        (2, "a", 202402, 30.0),
        (2, "a", 202403, 32.0),
    ]
    rows += [(3, "a", 202409, 7.0), (1, "a", 202409, 933.0)]
    assert_same_rows(
        collect_sorted_rows(market_rate_index(make_df(spark, SEGMENTS_SCHEMA, rows))),
        [
            (202401, 1, 5.0, 17.0),
            (202402, 2, 18.0, 18.0),
            (202403, 1, 32.0, 20.0),
            (202409, 1, 7.0, None),
        ],
    )


def test_forecast_has_no_leakage_from_current_or_future_months(spark, small_dir):
    segments_df = inputs.read_segment_rates(spark, small_dir)
    rate_col = F.col("tasa_referencial")
    perturbed_df = segments_df.withColumn(
        "tasa_referencial",
        F.when(F.col("periodo") >= 202406, rate_col * 0.9).otherwise(rate_col),
    )
    baseline_forecast_df, perturbed_forecast_df = (
        backtest_forecast(df, 202401).where("periodo <= 202406")
        for df in (segments_df, perturbed_df)
    )
    np.testing.assert_allclose(
        collect_sorted_rows(baseline_forecast_df, "predicted"),
        collect_sorted_rows(perturbed_forecast_df, "predicted"),
        rtol=1e-9,
    )


@pytest.mark.parametrize("history", [[], [5.0, 5.0, 5.0], [4.0], [3.0, 7.0]])
def test_forecast_is_finite_with_minimal_history(spark, history):
    months = [202309, 202310, 202311, 202312, 202401][-len(history) - 2 :]
    rows = [(1, "a", month, rate) for month, rate in zip(months, [*history, 5.0, 6.0])]
    [forecast] = backtest_forecast(
        make_df(spark, SEGMENTS_SCHEMA, rows), 202401
    ).collect()
    assert 0 < forecast.predicted < 10


def test_cluster_curves_handles_fewer_shapes_than_clusters(spark):
    rows = [(n, 202401, [1.0, 2.0], 1.0, 0.0) for n in range(3)]
    rows += [(9, 202401, [1.0, 200.0], 199.0, 0.0)]
    clustered_df = cluster_curves(make_df(spark, CURVES_SCHEMA, rows))
    assert (
        collect_sorted_rows(clustered_df, "cluster_id", "centre_slope", "centre_hump")
        == [(0, 1.0, 0.0)] * 3
    )


def test_failed_runs_have_higher_risk_scores(spark, sample_dir, sql):
    predictions = QUERIES["predict_run_failure"](spark, sample_dir).toArrow()
    runs = collect_sorted_rows(sql["run_outcomes"], "run_id", "started_at", "outcome")
    holdout_labels = [
        (run_id, outcome != "ok")
        for run_id, start, outcome in runs
        if start >= datetime(2024, 8, 1)
    ]
    assert collect_sorted_rows(predictions, "run_id", "failed") == holdout_labels
    risk = predictions["risk"].to_numpy()
    failed = predictions["failed"].to_numpy()
    assert ((risk >= 0) & (risk <= 1)).all()
    assert (np.sign(risk[failed][:, None] - risk[~failed]).mean() + 1) / 2 > 0.65


def test_risk_score_has_no_leakage_from_simultaneous_or_later_runs(spark):
    start = datetime(2024, 1, 1)
    training_runs = [
        (n, 1, "shell", start + timedelta(hours=n), n % 10 < 3) for n in range(100)
    ]

    def predict_risks(failed):
        simultaneous_runs = [
            (n, 1, "shell", start + timedelta(days=9), failed) for n in (200, 201)
        ]
        outcomes_df = make_df(spark, OUTCOMES_SCHEMA, training_runs + simultaneous_runs)
        return [
            risk
            for [risk] in collect_sorted_rows(
                predict_failures(outcomes_df, start + timedelta(days=8)), "risk"
            )
        ]

    [risk, _] = predict_risks(False)
    assert predict_risks(True) == pytest.approx([risk, risk])


@pytest.mark.parametrize("past", [[], [False], [True, True], [True, False]])
def test_risk_score_is_valid_probability_with_minimal_history(spark, past):
    rows = [
        (n, n, "shell", datetime(2024, 1, 1), failed) for n, failed in enumerate(past)
    ]
    rows.append((9, 0, "service", datetime(2024, 9, 1), False))
    [run] = predict_failures(
        make_df(spark, OUTCOMES_SCHEMA, rows), datetime(2024, 8, 1)
    ).collect()
    assert 0 < run.risk < 1


def test_every_record_role_has_high_recall_on_holdout_pages(spark, sample_dir, sql):
    predictions = QUERIES["learn_record_roles"](spark, sample_dir).toArrow()
    pages = collect_sorted_rows(sql["distinct_pages"], "page_id", "fetched_at")
    holdout_ids = {
        page_id for page_id, fetch_time in pages if fetch_time >= datetime(2025, 3, 1)
    }
    rejected_ids = set(sql["page_rejects"]["page_id"].to_pylist())
    roles_by_position = {(0, 0): "heading", (0, 3): "header", (1, 4): "header"}
    roles_by_position |= {(1, 22): "term_pairs", (1, 23): "other_pairs"}

    def get_expected_role(page_id, table_idx, row_idx, values):
        is_rate = row_idx >= 5 + table_idx and values and values[0][1] is not None
        return (
            None
            if page_id in rejected_ids
            else roles_by_position.get(
                (table_idx, row_idx), "rate" if is_rate else "note"
            )
        )

    records = collect_sorted_rows(
        sql["assemble_records"], "page_id", "table_idx", "row_idx", "vals"
    )
    expected = [
        (*r[:3], get_expected_role(*r))
        for r in records
        if r[0] in holdout_ids and r[1] < 2
    ]
    assert [row[:4] for row in collect_sorted_rows(predictions)] == expected

    predictions = predictions.to_pandas()
    recall = (
        (predictions.predicted_role == predictions.known_role)
        .groupby(predictions.known_role)
        .mean()
    )
    assert len(recall) == 6
    assert recall.min() > 0.95


def test_predicts_record_roles_when_rows_are_shifted(spark):
    rows = [page(n, make_bulletin()) for n in range(5)] + [
        page(9, make_bulletin("Julio 2025", shift=2))
    ]
    predictions_df = predict_record_roles(
        make_df(spark, "bulletin_pages", rows), fetched_at(9)
    )
    assert predictions_df.where(F.isnotnull("known_role")).isEmpty()
    structural_rows_df = predictions_df.where("predicted_role NOT IN ('note', 'rate')")
    assert collect_sorted_rows(
        structural_rows_df, "table_idx", "row_idx", "predicted_role"
    ) == [
        (0, 0, "heading"),
        (0, 5, "header"),
        (1, 6, "header"),
        (1, 24, "term_pairs"),
        (1, 25, "other_pairs"),
    ]


def test_legacy_charsets_round_trip(spark):
    # Each language has a training sentence for the corpus and a test sentence to encode.
    languages = {
        ("latin-1", "cp850", "mac-roman"): (
            "Año de crédito: máxima inversión",
            "Pequeña fábrica, exportación",
        ),
        ("cp1252", "utf-16"): ("“Uno” – dos", "Tasa “máxima” – 5 €"),
        ("cp1250", "iso8859-2"): (
            "Średnia wartość pożyczek będzie stała",
            "Wysokość pożyczki, opłata",
        ),
        ("cp1251", "koi8-r", "cp866"): (
            "Средняя процентная ставка банков",
            "ставка по кредитам банка",
        ),
        ("cp1253",): ("Το μέσο επιτόκιο των δανείων", "επιτόκιο νέων δανείων"),
        ("shift-jis", "euc-jp"): (
            "今月の貸出金利は上がりました",
            "金利の上限は今月から",
        ),
        ("gb18030",): ("本月贷款利率和存款利率", "存款和贷款的利率"),
        ("euc-kr",): ("이번 달 대출 금리와 예금 금리", "예금과 대출의 금리"),
    }
    rows = [
        (train_text, train_text.encode()) for train_text, _ in languages.values()
    ] + [("", b"")]
    rows += [
        (test_text, test_text.encode(charset))
        for charsets, (_, test_text) in languages.items()
        for charset in charsets
    ]
    payloads_df = make_df(spark, "text string, payload binary", rows)
    detected_rows = detect_charsets(
        payloads_df, compute_character_frequencies(payloads_df)
    ).collect()
    assert [row.html for row in detected_rows] == [row.text for row in detected_rows]
    assert all(0.5 < row.confidence <= 1 for row in detected_rows)


def test_ambiguous_payload_uses_dominant_corpus_charset(spark):
    train_text = "Средняя процентная ставка банков"
    for charset in ("cp1251", "koi8-r"):
        payloads = [train_text.encode(), b"\xe0", *[train_text.encode(charset)] * 5000]
        payloads_df = make_df(spark, "n int, payload binary", list(enumerate(payloads)))
        frequencies = compute_character_frequencies(payloads_df)
        detected_df = detect_charsets(
            payloads_df.where("n = 1"),
            frequencies,
            count_charsets(payloads_df, frequencies),
        )
        assert detected_df.first().charset == charset


def test_sample_payloads_are_decoded_as_western_european(spark, sample_dir):
    responses_df = read_table(spark, sample_dir, "fetch_responses").where(
        F.isnull("error_text")
    )
    detected_df = QUERIES["detect_charset"](spark, sample_dir).join(
        responses_df, ["poll_id", "attempt"]
    )
    legacy_rows = detected_df.where("charset != 'utf-8'").collect()
    assert {row.charset for row in legacy_rows} == {"latin-1", "cp1252"}
    assert all(row.html == row.payload.decode("cp1252") for row in legacy_rows)
    assert detected_df.where(
        F.col("html").contains("\N{REPLACEMENT CHARACTER}")
    ).isEmpty()


def test_sample_payloads_are_western_european_or_malformed_utf8(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    responses_df = read_table(spark, data_dir, "fetch_responses")
    detected_df = QUERIES["detect_charset"](spark, data_dir).join(
        responses_df, ["poll_id", "attempt"]
    )
    legacy_rows = detected_df.where("charset != 'utf-8'").collect()
    assert {row.charset for row in legacy_rows} == {"latin-1", "cp1252"}
    assert all(row.html == row.payload.decode("cp1252") for row in legacy_rows)
    for row in detected_df.where(
        F.col("html").contains("\N{REPLACEMENT CHARACTER}")
    ).collect():
        n_replacements = row.html.count("\N{REPLACEMENT CHARACTER}")
        n_valid_non_ascii = (
            sum(not character.isascii() for character in row.html) - n_replacements
        )
        is_truncated = row.html[:-1].encode() == row.payload[:-1]
        assert is_truncated or n_valid_non_ascii > n_replacements


@pytest.fixture(params=["sample", "odd"])
def table(request, spark, sample_dir):
    if request.param == "sample":
        return lambda name: read_table(spark, sample_dir, name)
    return lambda name: make_df(
        spark, name, getattr(EdgeCaseTableGenerator(seed=4), name)()
    )


def is_present(value):
    return value is not None and (not isinstance(value, float) or np.isfinite(value))


def test_approx_quantiles_rank_error_is_within_one_percent(table):
    stored_df = table("stored_segment_rates")
    rates_by_segment = {}
    for segment, rate in collect_sorted_rows(
        stored_df, "segmento_credito", "tasa_referencial"
    ):
        if is_present(segment) and is_present(rate):
            rates_by_segment.setdefault(segment, []).append(rate)
    actual = collect_sorted_rows(
        approx_quantiles(stored_df, "segmento_credito", "tasa_referencial")
    )
    assert [row[:2] for row in actual] == [
        (segment, len(rates)) for segment, rates in rates_by_segment.items()
    ]
    for segment, n, *quantiles in actual:
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            ranks = np.flatnonzero(np.sort(rates_by_segment[segment]) == value) + 1
            assert np.abs(ranks - probability * n).min() <= 0.01 * n + 1


def test_approx_cardinality_is_within_three_percent(table):
    loans_df = table("staged_loans")
    actual = collect_sorted_rows(approx_cardinality(loans_df))
    columns = loans_df.toArrow().to_pydict()
    assert {name for name, *_ in actual} == set(columns) - {"garantias"}
    for name, n_present, estimate in actual:
        values = list(filter(is_present, columns[name]))
        assert n_present == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.03)


def test_frequent_messages_finds_heavy_hitters_among_rare_messages(spark, table):
    unique_text = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    rare_lines_df = spark.range(15_000).select(F.lit(-1), "id", unique_text)
    lines_df = table("run_log_lines").union(rare_lines_df)
    texts = [
        text for _, _, text in set(collect_sorted_rows(lines_df)) if text is not None
    ]
    exact_counts, n = Counter(re.sub("[0-9]+", "#", text) for text in texts), len(texts)
    actual = {
        template: counts
        for template, *counts in collect_sorted_rows(frequent_messages(lines_df))
    }
    heavy_hitters = {
        template for template, count in exact_counts.items() if count >= 0.005 * n
    }
    assert actual.keys() >= heavy_hitters != set()
    for template, (estimate, total) in actual.items():
        assert total == n
        assert exact_counts[template] >= 0.004 * n
        assert abs(estimate - exact_counts[template]) <= 0.001 * n
