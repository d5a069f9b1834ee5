"""Tests for URL filtering. All URLs are synthetic."""

import pytest

from ratebook.llm.queries import URL_RULES, url_verdicts
from ratebook.llm.url_filter import fit_url_model, classify_urls, build_seed_labels
from tests.helpers import make_df, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    read_sample_rows,
    with_clashing_columns,
)

URL_RULE_CASES = {
    "https://A.Example.COM/en/X?q=1": (
        "a.example.com",
        "/en/X",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/#a": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "x://net/es/a://b.com/": ("net", "/es/a://b.com/", "net/es/", "block"),
    "http://Ä.net/fr/\nx": ("Ä.net", "/fr/\nx", "net/fr/", "block"),
    "http://a.net/fr": ("a.net", "/fr", None, "allow"),
    "http://a.com?next=/en/": ("a.com", "", None, "allow"),
    "http://a.com:80/": ("a.com:80", "/", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def create_urls_df(spark, urls):
    return with_clashing_columns(make_df(spark, "url string", [(url,) for url in urls]))


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(build_seed_labels(spark))


def test_longest_matching_rule_takes_precedence(spark):
    invalid_labels_df = make_df(
        spark, "url string, verdict string", [("a", None), (None, "block")]
    )
    untrained_model = fit_url_model(invalid_labels_df)
    rows = classify_urls(
        create_urls_df(spark, URL_RULE_CASES), URL_RULES, untrained_model
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == URL_RULE_CASES


def test_model_classifies_unseen_hosts(spark, model):
    expected_verdicts = {
        "https://casino-bonus.example.org/de/1": "block",
        "http://www.pills-cheap.example.net/en/2.html": "block",
        "https://shop.example.org/free-bets/roulette": "block",
        "https://adult-cams.test/": "block",
        "https://casino-bonus.example.com/de/1": "allow",
        "https://school-library.example.org/en/3": "allow",
        "http://www.rivers.example.net/de/4.html": "allow",
        "https://museum.test/collections": "allow",
    }
    classified_df = classify_urls(
        create_urls_df(spark, expected_verdicts), URL_RULES, model
    )
    assert (
        dict(collect_sorted_rows(classified_df, "url", "verdict")) == expected_verdicts
    )


@pytest.mark.parametrize(
    "urls", [[], [*URL_RULE_CASES, *URL_RULE_CASES, "http://a.org/" + "é🙂x" * 50_000]]
)
def test_handles_edge_case_urls_and_empty_input(spark, model, urls):
    rows = classify_urls(create_urls_df(spark, urls), [], model).collect()
    assert len(rows) == len(urls)
    assert all(
        row.verdict == ("block" if row.block_probability > 0.5 else "allow")
        for row in rows
    )
    if rows:
        assert_extra_columns_preserved(rows)


def test_query_classifies_every_page_without_shuffle(spark, small_dir):
    classified_df = url_verdicts(spark, small_dir)
    pages = read_sample_rows(small_dir, "pages")
    assert collect_sorted_rows(classified_df, "page_id") == sorted(
        (page["page_id"],) for page in pages
    )
    assert not any(
        keyword in get_physical_plan(classified_df)
        for keyword in ("Exchange", "Python", "html")
    )
