"""Tests for main text extraction. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratebook.llm.main_text import (
    find_max_subarray,
    extract_main_text,
    fit_content_weights,
    build_seed_pages,
)
from ratebook.llm.queries import page_main_texts
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)

BLOCKS = [generate_text(seed, length) for seed, length in enumerate([5, 40, 3, 60, 25])]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
LINKS_HTML = "<ul>" + "<li><a href='/x'>Some other page</a></li>" * 6 + "</ul>"
BOILERPLATE_TEXT = generate_text(9, 25, "bb")
REPLIES_HTML = (
    f"<div><div><a href='/u'>name</a> <span>today</span></div><p>{BOILERPLATE_TEXT}</p></div>"
    * 4
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{BOILERPLATE_TEXT}</p></aside><section>{REPLIES_HTML}</section><footer>{BOILERPLATE_TEXT}</footer>",
    "named boxes": f"<div class='cookie-bar'>{BOILERPLATE_TEXT}</div><div class='has-sidebar'>{ARTICLE_HTML}</div>"
    f"<div id=comments>{REPLIES_HTML * 5}</div><form><label>{BOILERPLATE_TEXT}</label></form>",
    "unnamed boxes": f"<div><p>{BOILERPLATE_TEXT}</p></div><div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div>"
    f"<div><h3>Replies</h3>{REPLIES_HTML}</div></div><div>{LINKS_HTML}<p>{BOILERPLATE_TEXT}</p></div>",
    "table": f"<TABLE><TR><TD>{LINKS_HTML}<TD>{ARTICLE_HTML}<TD>{LINKS_HTML}{BOILERPLATE_TEXT}</TABLE>",
    "wrapped in a form": f"<form><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "replies as articles": f"<main><article>{ARTICLE_HTML}</article>"
    f"<article>{BOILERPLATE_TEXT * 9}</article></main>",
    "advert inside": ARTICLE_HTML.replace(
        "</h1>", f"</h1><div class='ad'>{LINKS_HTML}{BOILERPLATE_TEXT}</div>"
    ),
}


@pytest.fixture(scope="module")
def weights(spark):
    return fit_content_weights(build_seed_pages(spark))


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    ]
    assert sum(scores[slice(*find_max_subarray(scores))]) == max(sums)


def test_words_score_positive_and_tags_negative(weights):
    assert all(
        (weight > 0) == (kind == "word")
        for (kind, *_), weight in weights.weights.items()
    )
    assert (
        weights.weights["tag", "unmarked", "div"]
        < weights.weights["tag", "unmarked", "p"]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(weights, layout):
    assert weights.main_text(f"<title>T</title><body>{LAYOUTS[layout]}") == " ".join(
        BLOCKS
    )


@pytest.mark.parametrize(
    "markup, text",
    [
        ("a&amp;b &lt;p&gt; &#233;&nbsp;&eacute; &amp;lt;", "a&b <p> é é &lt;"),
        (
            "un<b>bro</b>ken <i>two</i> <i>words</i><br>\n\t next</p>line",
            "unbroken two words next line",
        ),
        (
            "a <script>if (1 < 2) '</p>'</script><style>p {}</style><!-- <p>x -->b",
            "a b",
        ),
        ("1 < 2 <span title='a > b'>and</span> <a href=x>more</a>", "1 < 2 and more"),
        (f"a &#{'9' * 5000}; &#{'0' * 5000}98;", "a \ufffd b"),
        ("cut <a href='x", "cut"),
    ],
    ids=[
        "references",
        "inline tags",
        "hidden parts",
        "brackets",
        "long references",
        "cut off",
    ],
)
def test_converts_markup_to_plain_text(weights, markup, text):
    assert weights.main_text(f"<article><p>{markup}") == text


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ p div nav a h1 form li ' = <!-- --> & x <p> </p>".split()
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(weights, fragments):
    text = weights.main_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>x", "</i>", "<a b='", "<!--", "<", "<script>", "&#"]
)
def test_pathological_markup_parses_in_linear_time(weights, unit):
    assert weights.main_text(
        f"<article>{ARTICLE_HTML}</article>{unit * 30_000}"
    ).startswith(BLOCKS[0])


def test_handles_edge_case_rows(spark, weights):
    long_text = generate_text(0, 200_000)
    expected = {
        None: "",
        "": "",
        f"<nav>{LINKS_HTML}</nav>": "",
        "bare 🙂": "bare 🙂",
        f"<p>{long_text}": long_text,
    }
    pages = make_df(
        spark, "html string, text int", [(page, 0) for page in [*expected, *expected]]
    )
    rows = extract_main_text(with_clashing_columns(pages), weights).collect()
    assert len(rows) == 2 * len(expected)
    assert all(
        (row.text, row.n_chars) == (expected[row.html], len(row.text)) for row in rows
    )
    assert_extra_columns_preserved(rows)


def test_handles_empty_input(spark):
    empty_df = make_df(spark, "html string", [])
    default_weights = fit_content_weights(empty_df)
    assert extract_main_text(empty_df, default_weights).collect() == []
    assert default_weights.main_text(f"{LINKS_HTML}<p>{BLOCKS[1]}</p>") == BLOCKS[1]


def test_query_extracts_articles_from_pages_outside_training_sample(spark, sample_dir):
    expected = []
    for page in read_sample_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        words = html.unescape(re.sub("<[^>]*>", " ", article)).split()
        expected.append((page["page_id"], " ".join(words)))
    result = page_main_texts(spark, sample_dir, sample_pages=20)
    assert collect_sorted_rows(result, "page_id", "text") == sorted(expected)
