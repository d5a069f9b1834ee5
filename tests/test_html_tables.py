"""Tests for HTML table cell extraction. The malformed HTML is synthetic test data."""

import random
import time
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

import pytest

from ratebook.operators import html_tables
from ratebook.operators.html_tables import find_tables
from tests.helpers import make_df, settings


def scan_page_tables(spark, pages):
    pages_df = make_df(spark, "page_id int, html string", list(enumerate(pages)))
    tables_by_page = dict(find_tables(pages_df).collect())
    return [
        tables_by_page[page_id]
        and [list(zip(*table)) for table in tables_by_page[page_id]]
        for page_id in range(len(pages))
    ]


class ReferenceTreeParser(HTMLParser):
    """Slow reference implementation that builds and searches a full DOM tree using HTMLParser."""

    def __init__(self, html):
        super().__init__()
        self.open = [Element("document")]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.open[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "img"):
            self.open.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]
        if depths:
            del self.open[depths[-1] :]
        self.handle_comment("")

    def handle_comment(self, data):
        SubElement(self.open[-1], "break")

    def handle_data(self, data):
        parent = self.open[-1]
        if parent.tag not in ("script", "style"):
            if len(parent) == 0 or parent[-1].tag != "piece":
                SubElement(parent, "piece").text = ""
            parent[-1].text += data

    def tables(self):
        return [
            [
                (td.get("colspan"), "".join(map(str.strip, td.itertext())))
                for td in table.iter("td")
            ]
            for table in self.open[0].iter("table")
        ]


def test_find_tables_extracts_expected_cells(spark):
    cases = {
        None: None,
        "": [],
        "<td>outside</td><table></table>": [[]],
        "<table><th>h</th><td>Junio <b>2025</b></td>": [[(None, "Junio2025")]],
        "<TABLE><TD COLSPAN=3>a</td><td colspan>b</TD><td colspan=' &#52; '/>c": [
            [("3", "a"), ("", "b"), (" 4 ", "")]
        ],
        "<table><td>a<td>b</table>c": [[(None, "ab"), (None, "b")]],
        "<table><td>a<table><td>b</td></table>c</td>": [
            [(None, "abc"), (None, "b")],
            [(None, "b")],
        ],
        "<table><tr><td>a</i> b </tr>c": [[(None, "ab")]],
        "<table><td>&nbsp;1 < 2 &amp;amp; x&eacute;<br> y<!-- <td> --> z": [
            [(None, "1 < 2 &amp; xéyz")]
        ],
        "<table title='a>b'><td data-colspan=9 title='colspan=8'>a<script><td></script>b": [
            [(None, "ab")]
        ],
        "<table><td>a<b class='cut": [[(None, "a")]],
    }
    assert dict(zip(cases, scan_page_tables(spark, list(cases)))) == cases


def test_matches_reference_parser_on_malformed_html(spark, monkeypatch):
    monkeypatch.setattr(html_tables, "BYTES_PER_STEP", 20_000)
    fragments = [
        *(
            "<table>",
            "<TABLE border=1>",
            "</table>",
            "<table/>",
            "<tr>",
            "</tr>",
            "<th>",
            "</th>",
        ),
        *(
            "<td>",
            "<td>",
            "</td>",
            "</td>",
            "</TD >",
            "<td/>",
            "<td colspan=3/>",
            "<td colspan />",
        ),
        *(
            '<td colspan="3">',
            "<Td ColSpan = '4' x=\">\">",
            '<td colspan=1 colspan="">',
            "<tdx>",
        ),
        *(
            "<b>",
            "</b>",
            "<p>",
            "</p>",
            "<br>",
            "</br>",
            "<img src=a.gif/>",
            "<!-- </td> -->",
        ),
        *(
            "<script>a</td></script>",
            "<STYLE>td > b {}</style>",
            "<script/>",
            "<b>x</b>",
        ),
        *(
            "a",
            " b ",
            "\n",
            "&nbsp;",
            "&lt;td&gt;",
            "&#xF3;",
            " < ",
            " > ",
            " & ",
            "\u2003é",
        ),
        *(
            "<td>1</td>",
            "<td> <b> 2 </b> 3 </td>",
            "<tr><td>4</td></tr>",
            "<td><i>5</b></td>",
        ),
    ]
    rng = random.Random(0)
    pages = [
        "".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(30_000)
    ]
    assert scan_page_tables(spark, pages) == [
        ReferenceTreeParser(html).tables() for html in pages
    ]


@pytest.mark.parametrize(
    "ending", ["<", "<b", "<b x='", "<!--", "<script>", "<table><td>"]
)
def test_truncated_page_does_not_affect_next_page(spark, ending):
    truncated_page = f"<table><td>a</td></table>{ending}"
    next_page = "td>'--></script><table><td>b"
    actual = scan_page_tables(spark, [truncated_page, next_page] * 100)
    assert all(
        tables[0] == [(None, "a")] and tables == actual[0] for tables in actual[::2]
    )
    assert actual[1::2] == [[[(None, "b")]]] * 100


def test_matches_reference_parser_on_sample_pages(spark, sample_dir):
    pages = [
        row.html
        for row in spark.read.parquet(f"{sample_dir}/bulletin_pages.parquet").collect()
    ]
    assert scan_page_tables(spark, pages) == [
        None if html is None else ReferenceTreeParser(html).tables() for html in pages
    ]


@pytest.mark.parametrize(
    "filler", ["<p>", "</x><p>", "<a b='", '<a b="x" ', "<!--", "<script>", "<"]
)
def test_pathological_html_does_not_take_quadratic_time(spark, filler):
    start_time = time.monotonic()
    [[[first_cell, *_]]] = scan_page_tables(
        spark, ["<table><td>a</td>" + filler * 200_000]
    )
    assert first_cell == (None, "a")
    assert time.monotonic() - start_time < 30


def test_preserves_other_columns_with_large_arrow_types(spark):
    pages_df = make_df(spark, "url string, html string", [("u", "<table><td>a")])
    with settings(spark, {"spark.sql.execution.arrow.useLargeVarTypes": "true"}):
        [row] = find_tables(pages_df, keep_html=True).collect()
    assert (row.url, row.html, row.tables[0].texts) == ("u", "<table><td>a", ["a"])
