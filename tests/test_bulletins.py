"""End-to-end tests for bulletin page extraction."""

from dataclasses import replace

from pyspark.sql import functions as F

from ratebook.layout import STANDARD_LAYOUT, Positions
from ratebook.operators import drift, page_checks, records
from ratebook.operators.bulletins import (
    extract_unique_pages,
    max_rates_per_segment,
    rejected_pages,
    to_target_rows,
)
from ratebook.targets import OTHER_RATES, SEGMENT_RATES
from tests.bulletins import make_bulletin, page, table
from tests.helpers import make_df, collect_sorted_rows

EXAMPLE_PAGE = make_bulletin(
    maximum=[
        ("Productivo Corporativo*", "9,33"),
        ("Microcrédito Minorista", "28,23"),
        ("Educativo", "9,50"),
        ("Consumo", "n.d."),
    ],
    reference=[
        ("productivo corporativo", "8,125"),
        ("Microcrédito Minorista", "20,10"),
        ("Educativo 1", "8,90"),
        ("Consumo", "16,00"),
    ],
    terms=("POR PLAZO", "Plazo 30-60", "5,10", "", "Plazo 361 y más", "8,345"),
    others=(
        "OTRAS",
        "Tasa Legal",
        "8,50",
        "nota",
        "Tasa Máx. Convencional",
        "9,33",
        "Tasa suelta",
    ),
)


def create_pages_df(spark, *htmls):
    return make_df(
        spark,
        "bulletin_pages",
        [page(page_id, html) for page_id, html in enumerate(htmls)],
    )


def rates(extracted_df, target):
    return collect_sorted_rows(to_target_rows(extracted_df, target), *target.published)


def test_extracts_rates_from_example_page(spark):
    extracted_df = extract_unique_pages(create_pages_df(spark, EXAMPLE_PAGE))
    assert rates(extracted_df, SEGMENT_RATES) == [
        ("MICROCRÉDITO MINORISTA", 28.23, 20.1, 202506),
        ("PRODUCTIVO CORPORATIVO", 9.33, 8.125, 202506),
    ]
    assert rates(extracted_df, OTHER_RATES) == [
        ("PLAZO 30-60", 5.1, "TASAS POR PLAZO", 202506),
        ("PLAZO 361 Y MÁS", 8.35, "TASAS POR PLAZO", 202506),
        ("TASA LEGAL", 8.5, "OTRAS TASAS", 202506),
        ("TASA MÁX CONVENCIONAL", 9.33, "OTRAS TASAS", 202506),
    ]


def test_reports_unmatched_segments_and_dropped_tokens(spark):
    pages_df = create_pages_df(spark, EXAMPLE_PAGE)
    assert collect_sorted_rows(
        page_checks.unmatched_segments(pages_df), "side", "segment", "suggestion"
    ) == [
        ("maximum", "EDUCATIVO", "EDUCATIVO 1"),
        ("reference", "CONSUMO", None),
        ("reference", "EDUCATIVO 1", "EDUCATIVO"),
    ]
    roles = dict(collect_sorted_rows(page_checks.token_roles(pages_df), "text", "role"))
    assert [roles[text] for text in ("Tasa Legal", "8.50", "nota", "Tasa suelta")] == [
        "label",
        "value",
        "ignored",
        "unpaired",
    ]


def test_rejects_only_invalid_pages_from_both_targets(spark):
    valid_html = make_bulletin()
    invalid_cases = [
        ("no_html", None),
        ("bad_colspan", valid_html + "<table><td colspan='x'></td></table>"),
        ("bad_colspan", valid_html.replace('"3"', '" "', 1)),
        ("missing_table", "<table><td>menu</td></table>" + valid_html),
        ("missing_table", ""),
        ("missing_header", valid_html.replace("% anual", "% Anual", 1)),
        ("missing_header", make_bulletin(heading="Junio abc", header=("Segmento",))),
        ("too_few_records", valid_html.replace('<td colspan="3">Nota</td>', "", 1)),
        ("bad_pair", make_bulletin(others=("Otras Tasas", "Tasa Legal", "8,50"))),
        ("bad_year", make_bulletin(heading="Junio abc")),
    ]
    pages_df = create_pages_df(spark, valid_html, *(html for _, html in invalid_cases))
    extracted_df = extract_unique_pages(pages_df, keep_rejected_html=True)
    rejected_rows = collect_sorted_rows(
        rejected_pages(extracted_df), "page_id", "reason", "html"
    )
    assert [row[1:] for row in rejected_rows] == invalid_cases
    assert (
        collect_sorted_rows(to_target_rows(extracted_df, SEGMENT_RATES), "page_id")
        == [(0,)] * 2
    )
    assert (
        collect_sorted_rows(to_target_rows(extracted_df, OTHER_RATES), "page_id")
        == [(0,)] * 3
    )


def test_colspan_of_at_least_three_starts_new_record(spark):
    colspans = ["2", "3", "", "-4", " +07 ", "9" * 30]
    html = "<table>" + "".join(
        f'<td colspan="{colspan}">{n}</td>' for n, colspan in enumerate(colspans)
    )
    records_df = records.assemble_records(create_pages_df(spark, html))
    assert collect_sorted_rows(records_df.select("concepto", "vals.text")) == [
        ("1", ("2", "3")),
        ("4", ()),
        ("5", ()),
    ]


def test_duplicate_segments_produce_cartesian_product(spark):
    html = make_bulletin(
        maximum=[("a", "1"), ("A*", "2"), ("*", "5")],
        reference=[("a", "3")] * 2 + [("", "6")],
    )
    actual = rates(extract_unique_pages(create_pages_df(spark, html)), SEGMENT_RATES)
    assert [row[:3] for row in actual] == [
        ("", 5, 6),
        *[("A", 1, 3)] * 2,
        *[("A", 2, 3)] * 2,
    ]


def test_counts_heavily_duplicated_segment_without_row_explosion(spark):
    segment_rates = [("Consumo", f"{n},5") for n in range(50_000)]
    extracted_df = extract_unique_pages(
        create_pages_df(
            spark, make_bulletin(maximum=segment_rates, reference=segment_rates)
        )
    )
    assert extracted_df.first().segment_rows == 50_000**2
    assert collect_sorted_rows(
        max_rates_per_segment(extracted_df), *SEGMENT_RATES.rates
    ) == [(49_999.5, 49_999.5)]


def test_extracts_large_page_without_truncation(spark):
    segment_rates = [(f"Segmento {n}", f"{n},5") for n in range(40_000)]
    extracted_df = extract_unique_pages(
        create_pages_df(
            spark, make_bulletin(maximum=segment_rates, reference=segment_rates[::-1])
        )
    )
    rates_df = to_target_rows(extracted_df, SEGMENT_RATES)
    assert (
        rates_df.filter(
            F.col("tasa_efectiva_maxima") == F.col("tasa_referencial")
        ).count()
        == 40_000
    )


def test_extracts_rates_with_custom_layout(spark):
    layout = replace(
        STANDARD_LAYOUT,
        positions=Positions(4, 5, 23, 24),
        rate_header="% a year",
        term_keyword="Term",
        thousands=",",
        decimal=".",
        months=("january", "february"),
    )
    segment_rates = [("Cars", "1,009.5")]
    html = make_bulletin(
        "February 2025",
        segment_rates,
        segment_rates,
        ("", "Term 30", "5.1"),
        ("",),
        ("", "% a year"),
        shift=1,
    )
    extracted_df = extract_unique_pages(create_pages_df(spark, html), layout)
    assert rates(extracted_df, SEGMENT_RATES) == [("CARS", 1009.5, 1009.5, 202502)]
    assert rates(extracted_df, OTHER_RATES) == [
        ("TERM 30", 5.1, "TASAS POR PLAZO", 202502)
    ]


def test_recovers_rates_from_pages_with_layout_drift(spark):
    baseline_df = extract_unique_pages(create_pages_df(spark, make_bulletin()))
    recovered_df = drift.recover_pages(
        create_pages_df(
            spark, make_bulletin(), make_bulletin(shift=3), make_bulletin(shift=-1)
        )
    )
    for target in (SEGMENT_RATES, OTHER_RATES):
        assert rates(recovered_df, target) == sorted(rates(baseline_df, target) * 2)


def test_value_column_count_matches_widest_record(spark):
    pages_df = create_pages_df(
        spark, table([("a", "1,5", ""), ("b",)]), table([("c", "x", "y", "z")])
    )
    wide_df = records.as_value_columns(records.widen_records(pages_df))
    assert wide_df.columns[3:] == ["concepto", "valor1", "valor2", "valor3"]
    assert [row[3:] for row in collect_sorted_rows(wide_df)] == [
        ("a", "1.5", "", None),
        ("b", None, None, None),
        ("c", "x", "y", "z"),
    ]
