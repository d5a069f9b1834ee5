"""Tests for synthetic pathological pages whose nested or unclosed cells heavily duplicate text."""

import random
import re

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ratebook.operators.bulletins import RECORD_COLUMNS, extract_rows, parse_rates
from ratebook.operators.html_tables import BYTES_PER_STEP, list_cells
from ratebook.operators.records import find_rate_records
from ratebook.plans.catalog import QUERIES
from tests.bulletins import make_bulletin, page
from tests.helpers import make_df, collect_sorted_rows, write_tables

NESTED = "<table><td>x" * 5_000
UNCLOSED = "<table>" + "<td>x" * 50_000
INVALID_COLSPAN_PAGE = f"{make_bulletin()}{NESTED}<td colspan=wide>"
PAGES = [
    make_bulletin(),
    make_bulletin() + NESTED,
    make_bulletin() + UNCLOSED,
    NESTED,
    UNCLOSED,
    INVALID_COLSPAN_PAGE,
]


@pytest.mark.parametrize("cell", ["<td>", "<td colspan=3>", "<td colspan=3>x<td>"])
def test_extraction_tolerates_unclosed_cells_in_rate_tables(spark, tmp_path, cell):
    # Each table would expand to more than 2 GB of cell text if fully materialized.
    htmls = [
        make_bulletin(),
        make_bulletin().replace("</table>", f"{cell}{'x' * 50}" * 10_000 + "</table>"),
    ]
    data_dir = write_tables(
        tmp_path, bulletin_pages=[page(*page_args) for page_args in enumerate(htmls)]
    )
    extracted_df = QUERIES["extract_bulletins"](spark, data_dir)
    assert collect_sorted_rows(extracted_df.groupBy("page_id").count()) == [
        (0, 5),
        (1, 5),
    ]


def test_pruning_unused_values_preserves_results(spark):
    rng = random.Random(0)
    cell_endings = ["</td>"] * 120 + [
        "",
        "",
        "<td></td></td>",
        "<td>x",
        "<td>1",
        "</td><td>Ta.<td>sa",
    ]
    htmls = [
        re.sub("</td>", lambda _: rng.choice(cell_endings), make_bulletin())
        for _ in range(600)
    ]
    pages_df = make_df(spark, "page_id long, html string", list(enumerate(htmls)))
    expected = sorted(
        parse_rates(find_rate_records(pages_df)).drop(*RECORD_COLUMNS).collect()
    )
    assert sorted(extract_rows(pages_df).collect()) == expected
    assert {None, "bad_pair", "missing_header"} <= {row.reason for row in expected}


def test_pruning_unused_keys_preserves_results(spark):
    rng = random.Random(0)
    cells = [
        "<td colspan=3>a",
        "<td colspan=' 4'>b",
        "<td colspan=2>2",
        "<td>1,5",
        "<td>x",
    ]
    cells += ["<td>7</td>", "<td colspan=3>c</td>", "</td>", "</td>"]
    suffixes = ["".join(rng.choices(cells, k=120)) for _ in range(200)]
    htmls = [
        make_bulletin().replace("</table>", f"{suffix}</table>") for suffix in suffixes
    ]
    htmls += [html.replace("</td>", "", rng.randrange(60)) for html in htmls]
    pages_df = make_df(spark, "page_id long, html string", list(enumerate(htmls)))
    expected = sorted(
        parse_rates(find_rate_records(pages_df)).drop(*RECORD_COLUMNS).collect()
    )
    assert sorted(extract_rows(pages_df).collect()) == expected
    assert max(row.segment_rows for row in expected) > 5


def test_deeply_nested_page_yields_all_cells_in_bounded_batches():
    depth, n_cells, n_characters = 800, 0, 0
    for batch in list_cells(
        [pa.record_batch({"page_id": [1], "html": ["<table><td>x" * depth]})]
    ):
        assert batch.nbytes < 2 * BYTES_PER_STEP
        n_cells += len(batch)
        n_characters += pc.sum(pc.binary_length(batch["cell_text"])).as_py()
    assert n_cells == depth * (depth + 1) // 2
    assert n_characters == depth * (depth + 1) * (depth + 2) // 6
