"""Tests for column functions against known examples and Python reference implementations."""

import html
import math
import random
import sys
import unicodedata
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratebook.functions import arrays, charsets, numbers, periods, summary_lines, text
from ratebook.functions.attempts import url_host
from ratebook.operators.errors import error_signature
from ratebook.plans.staging import queries as staging
from ratebook.sources.datasets import read_table
from tests.helpers import evaluate, collect_sorted_rows

EXAMPLES = {
    text.clean_text: {
        "Microcrédito   (minorista)*": "MICROCRÉDITO MINORISTA",
        "a / b": "A  B",
        "Consumo¹": "CONSUMO¹",
        "straße_1, 5%": "STRASSE_1, 5%",
        "\u00a0cre\u0301dito\x1c\r\n2-3.": "CREDITO 2-3.",
        "***": "",
        None: None,
    },
    text.column_name: {
        "% anual": "ANUAL",
        "Tasa Máxima 2 (anual)": "TASA_MAXIMA_ANUAL",
        "a1b__c": "AB_C",
        "Tipo de\r\noperación²": "TIPO_DE_OPERACION²",
        "٣ %": "",
        None: None,
    },
    text.skeleton: {"Crédito¹ 2-B": "CREDITOB", "12": "", None: None},
    text.squeeze: {" a \t\v b\r\n": "a b", "a\u00a0": "a\u00a0"},
    periods.month_to_period: {
        "Junio 2025": 202506,
        " MÁRZO\u00a0  2024\n": 202403,
        "Ma\u0301yo 2024": 202405,
        "JUNİO 2025": 202506,
        "Setiembre 2025": 202500,
        "Junio 25": 2506,
        "Enero 9999999": 999999901,
        "Junio de 2025": 0,
        "Junio2025": 0,
        "": 0,
        "Junio abc": None,
        "Junio -2025": None,
        "Junio 99999999": None,
        "Junio ٢٠٢٥": None,
        None: None,
    },
    periods.parse_time: {
        "2024-09-08 00:30:00": datetime(2024, 9, 8, 0, 30),
        "2024-02-30 00:00:00": None,
        "2024-01-01 24:00:00": None,
        "0000-01-01 00:00:00": None,
        "2024-1-5 1:00:00": None,
        "2024-01-05 01:00:00\n": None,
    },
    url_host: {
        "https://Datos.Example:8443/a": "datos.example",
        "http://a.example?next=http://b.example": "a.example",
        "a.example/x": "",
    },
    error_signature: {
        "  fila 4 de /tmp/x:\t'abc' no Vale": "fila * de * * no Vale",
        "x" * 200_000: "x" * 200_000,
    },
    summary_lines.summary_status: {
        "x | [RESUMEN] | ERROR [RESUMEN] |  OK \r": "OK",
        "[RESUMEN]": "",
        None: "CRITICAL_ERROR",
    },
    summary_lines.parse_duration: {
        "01:02:03": 3723,
        "00:60:00": None,
        "??:??:??": None,
        "00:0": None,
        None: None,
    },
    # The mojibake examples are synthetic.
    charsets.ungarble: {
        "MÃ¡xima": "Máxima",
        "MÃ\x83Â¡xima": "MÃ¡xima",
        "Máxima": None,
        "MÃ¡xima é": None,
        "MÃ¡xima €": None,
        "plain": None,
        None: None,
    },
}

EDGE_CASE_TEXT = st.text(
    "aZ09 _.,%-*/()áÑßøŁİ¹½٣ставка利금ﬁ📈\t\n\x1d\x85\u00a0\u2003\u200b\u0301",
    max_size=12,
)


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_returns_expected_values_for_examples(spark, function):
    cases = EXAMPLES[function]
    assert dict(zip(cases, evaluate(spark, function, list(cases)))) == cases


@settings(max_examples=5, deadline=None, database=None)
@given(texts=st.lists(EDGE_CASE_TEXT, min_size=100, max_size=100))
def test_clean_text_matches_python_reference(spark, texts):
    def clean(raw):
        allowed_chars = [
            c
            for c in " ".join(raw.split())
            if unicodedata.category(c)[0] in "LN" or c in "_ .,%-"
        ]
        return "".join(allowed_chars).strip(" ").upper()

    assert evaluate(spark, text.clean_text, texts) == [clean(raw) for raw in texts]


def without_marks(raw):
    if raw is None:
        return None, None
    decomposed = unicodedata.normalize("NFD", raw)
    combining_marks = {
        ord(c): None for c in set(decomposed) if unicodedata.category(c) == "Mn"
    }
    stripped = decomposed.translate(combining_marks)
    return stripped, len(decomposed) - len(stripped)


def test_strip_accents_matches_unicodedata_for_all_characters(spark):
    assigned_chars = [
        c for c in map(chr, range(sys.maxunicode)) if unicodedata.category(c)[0] != "C"
    ]
    texts = [
        "".join(assigned_chars[start : start + 500])
        for start in range(0, len(assigned_chars), 500)
    ]
    texts += [None, "", "Año crédito", "An\u0303o", "øßŁ²"]
    assert [tuple(row) for row in evaluate(spark, text.strip_accents, texts)] == list(
        map(without_marks, texts)
    )


def test_strip_accents_on_full_documents(spark, sample_dir):
    documents = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [(doc_id, *without_marks(raw)) for doc_id, raw in documents]
    assert collect_sorted_rows(staging.strip_accents(spark, sample_dir)) == expected


def test_escape_html_matches_standard_library(spark):
    raw = "<a href=\"x\">&amp; 'y'</a>"
    assert evaluate(spark, text.escape_html, [raw]) == [html.escape(raw)]


def test_parse_locale_number(spark):
    cases = {
        "1.234,5": ("1234.5", 1234.5),
        "9.33": ("933", 933.0),
        "-0,5": ("-0.5", -0.5),
        ",75": (".75", 0.75),
        "5,": ("5.", 5.0),
        ". +1E2 .": (" +1E2 ", 100.0),
        "10,5%": ("10.5%", None),
        "n.d.": ("nd", None),
        "1,2,3": ("1.2.3", None),
        ",": (".", None),
        **{
            raw: (raw, None)
            for raw in ("", "30d", "0x1p3", "1_000", "NaN", "inf", "1e400", "٣", "1\n")
        },
    }
    parsed = evaluate(spark, numbers.parse_locale_number, list(cases))
    assert dict(zip(cases, map(tuple, parsed))) == cases


def test_round_rate_matches_numpy_on_ties(spark):
    rates = [thousandths / 1000 for thousandths in range(-995, 40_000, 10)]
    assert (
        evaluate(spark, numbers.round_rate, rates, "double")
        == np.round(rates, 2).tolist()
    )


def test_non_finite_values_become_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, numbers.finite, values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_is_valid_period(spark):
    seen_at = F.lit("2024-06-01").cast("timestamp_ntz")
    cases = {
        190001: True,
        202512: True,
        189912: False,
        202601: False,
        202400: False,
        202413: False,
    }
    cases |= {0: False, -202401: False, None: None}
    actual = evaluate(
        spark,
        lambda period: periods.is_valid_period(period, seen_at),
        list(cases),
        "int",
    )
    assert dict(zip(cases, actual)) == cases


def test_period_rolls_over_at_year_boundary(spark):
    def get_next_period(period):
        return periods.month_index_to_period(periods.period_to_month_index(period) + 1)

    assert evaluate(spark, get_next_period, [202411, 202412, 202501], "int") == [
        202412,
        202501,
        202502,
    ]


def test_format_duration_wraps_at_24_hours(spark):
    formatted = evaluate(
        spark, summary_lines.format_duration, [0, 3661, 86_405, None], "bigint"
    )
    assert formatted == ["00:00:00", "01:01:01", "00:00:05", "??:??:??"]


def test_parse_metrics_uses_first_valid_whole_word_match(spark):
    cases = {
        "procesados=9 cargados=7 descartados=2": 7,
        "cargados=? cargados=12 cargados=13": 12,
        "descargados=5 cargados=? cargados=1234567890": None,
        None: None,
    }
    actual = evaluate(
        spark, lambda field: summary_lines.parse_metrics(field)["loaded"], list(cases)
    )
    assert dict(zip(cases, actual)) == cases


def test_summary_line_round_trip(spark):
    fields = [
        "ERROR",
        "A, B",
        "procesados=1 cargados=1 descartados=0",
        "00:00:09",
        "1. a | 'b'",
    ]

    def round_trip(values):
        line = summary_lines.format_summary(*(values[i] for i in range(5)))
        return F.array(*summary_lines.parse_summary(line).values())

    assert evaluate(spark, round_trip, [fields], "array<string>") == [fields]


def test_decode_body_matches_python_on_arbitrary_bytes(spark):
    def decode(payload):
        try:
            return payload.decode("utf-8-sig")
        except UnicodeDecodeError:
            return payload.decode("latin-1")

    rng = random.Random(0)
    fragments = [
        b"a",
        b"\x00",
        b"\xef\xbb\xbf",
        b"\xc3",
        b"\xa1",
        b"\xc0\x80",
        b"\xed\xa0\x80",
    ]
    fragments += [
        b"\xf4\x90\x80\x80",
        "📈".encode(),
        "\N{REPLACEMENT CHARACTER}".encode(),
    ]
    payloads = [
        b"".join(rng.choices(fragments, k=rng.randrange(4))) for _ in range(2000)
    ]
    assert evaluate(spark, charsets.decode_body, payloads, "binary") == list(
        map(decode, payloads)
    )


def test_slice_array_matches_python_slicing_for_all_lengths(spark):
    items = ["a", None, "c", "d", "e"]
    cases = [[start, length] for start in range(6) for length in range(6 - start)]
    actual = evaluate(
        spark,
        lambda case: arrays.slice_array(F.lit(items), case[0], case[1]),
        cases,
        "array<int>",
    )
    assert actual == [items[start : start + length] for start, length in cases]


def test_map_runs_skips_items_before_first_run(spark):
    def split_at_zeros(items):
        return arrays.map_runs(
            items,
            lambda item, _: item == 0,
            lambda _, start, length: F.slice(items, start + 1, length),
        )

    runs = evaluate(
        spark, split_at_zeros, [[7, 0, 1, None, 0, 0, 3], [7], [], None], "array<int>"
    )
    assert runs == [[[0, 1, None], [0], [0, 3]], [], [], None]
