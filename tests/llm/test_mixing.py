import random

import numpy as np
import pytest

from ratebook.llm import mixing
from ratebook.llm.mixing import (
    TemperedTarget,
    sample_mixture,
    rake,
    with_tokens_and_topic,
)
from ratebook.llm.queries import MIX_TARGETS, corpus_mix
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.brute_force import words_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_documents_df,
    with_clashing_columns,
)

METADATA_SCHEMA = "doc_id long, n_tokens long, source string, lang string, topic int"


@pytest.fixture(params=["in one task", "by joins"])
def either_way(request, monkeypatch):
    if request.param == "by joins":
        force_join_based_raking(monkeypatch)


def force_join_based_raking(monkeypatch):
    monkeypatch.setattr(mixing, "ONE_TASK_CELLS", 0)
    monkeypatch.setattr(mixing, "BROADCAST_CELLS", 0)


def get_sampling_probabilities(documents, targets, sample_fraction):
    return [
        prob
        for _, prob in collect_sorted_rows(
            sample_mixture(documents, targets, sample_fraction), "doc_id", "probability"
        )
    ]


def compute_token_shares(mixture, group_col, weight_col):
    tokens = (
        (mixture.n_tokens * mixture[weight_col])
        .groupby(mixture[group_col].fillna("null"))
        .sum()
    )
    return (tokens / tokens.sum()).to_dict()


def test_sample_matches_all_target_marginals(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "code", None], [70, 15, 10, 5])[0]
        lang = rng.choices(["en", "fr"], [9 if source == "web" else 1, 1])[0]
        rows.append((doc_id, rng.randint(1, 200), source, lang, rng.choice([0, 0, 1])))
    targets = {
        "source": {"web": 0.4, "books": 0.3},
        "lang": {"en": 0.6},
        "topic": TemperedTarget(0),
    }
    mixture = sample_mixture(
        with_clashing_columns(make_df(spark, METADATA_SCHEMA, rows)), targets, 0.3
    ).toPandas()
    for weight_col, tolerance in (("probability", 1e-5), ("sampled", 0.02)):
        shares = [
            compute_token_shares(mixture, column, weight_col) for column in targets
        ]
        assert [
            shares[0]["web"],
            shares[0]["books"],
            shares[1]["en"],
            shares[2][1],
        ] == pytest.approx([0.4, 0.3, 0.6, 0.5], abs=tolerance)
        sampled_fraction = np.average(mixture[weight_col], weights=mixture.n_tokens)
        assert sampled_fraction == pytest.approx(0.3, abs=tolerance)
    assert_extra_columns_preserved(mixture.head().to_dict("records"))


def test_raking_preserves_corpus_odds_ratio():
    levels = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    uniform = np.array([0.5, 0.5])
    a, b, c, d = rake(np.array([800.0, 100, 200, 300]), levels, [uniform, uniform], 0.1)
    assert a * d == pytest.approx(b * c)


def test_underrepresented_category_is_fully_sampled():
    probabilities = rake(
        np.array([10.0, 490, 500]), [np.arange(3)], [np.array([0.5, 0.25, 0.25])], 0.5
    )
    assert probabilities == pytest.approx([1, 0.5, 0.49])


def test_edge_case_rows_get_valid_probabilities(spark):
    rows = [
        (i % 4 or None, text, None, "s") for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    enriched = with_tokens_and_topic(create_documents_df(spark, rows))
    mixture = sample_mixture(enriched, MIX_TARGETS, 0.5).collect()
    assert len(mixture) == len(rows)
    assert all(row.n_tokens == len(words_of(row.text)) for row in mixture)
    assert all(0 <= row.probability <= 1 and row.sampled is not None for row in mixture)


def test_tempering_upweights_small_sources(spark):
    rows = [(i, 100 if i == 0 else 1, f"s{i}") for i in range(101)]
    mixture = sample_mixture(
        make_df(spark, METADATA_SCHEMA, rows), {"source": TemperedTarget(0.5)}, 0.11
    )
    probabilities = [
        prob for _, prob in collect_sorted_rows(mixture, "doc_id", "probability")
    ]
    assert probabilities == pytest.approx([0.02] + [0.2] * 100)


def test_high_cardinality_sources_get_individual_targets(spark, either_way):
    sizes = np.array([1_000_000] * 100 + [900_000, 100])
    rows = [(i, size, f"s{i}", "en", 0) for i, size in enumerate(sizes.tolist())]
    sqrt_sizes = np.sqrt(sizes[:-1])
    expected_tokens = (0.6 * sizes.sum() - 100) * sqrt_sizes / sqrt_sizes.sum()
    probabilities = get_sampling_probabilities(
        make_df(spark, METADATA_SCHEMA, rows), MIX_TARGETS, 0.6
    )
    assert probabilities == pytest.approx([*(expected_tokens / sizes[:-1]), 1])


def test_null_source_gets_separate_target_from_small_sources(spark, either_way):
    sizes = {f"s{i}": 400 for i in range(100)} | {None: 100, "": 25, "null": 4}
    rows = [(i, size, source) for i, (source, size) in enumerate(sizes.items())]
    sqrt_sizes = np.sqrt(list(sizes.values()))
    probabilities = get_sampling_probabilities(
        make_df(spark, METADATA_SCHEMA, rows), {"source": TemperedTarget(0.5)}, 0.05
    )
    assert probabilities == pytest.approx(
        0.05 * sum(sizes.values()) / sqrt_sizes.sum() / sqrt_sizes
    )


def test_tiny_target_share_is_respected(spark, either_way):
    documents = make_df(spark, METADATA_SCHEMA, [(0, 10**12, "large"), (1, 10, "tiny")])
    assert get_sampling_probabilities(
        documents, {"source": TemperedTarget(1)}, 0.5
    ) == pytest.approx([0.5, 0.5])


def test_raking_converges_for_rare_categories():
    tokens = np.array([1e12, 800, 100, 200, 300])
    levels = [np.array([0, 1, 1, 2, 2]), np.array([0, 1, 2, 1, 2])]
    marginal = np.array([1e12, 700, 700]) / tokens.sum()
    sampled_tokens = tokens * rake(tokens, levels, [marginal, marginal], 0.1)
    for level in levels:
        assert np.bincount(level, sampled_tokens) == pytest.approx([1e11, 70, 70])


def test_join_based_raking_matches_single_task(spark, monkeypatch, many_partitions):
    rng = random.Random(0)
    rows = [(0, 5, "scarce", "en", 0), (1, None, "blank", "fr", 1)]
    for doc_id in range(2, 3_000):
        source = rng.choice([None, f"s{rng.randrange(120)}"])
        lang = rng.choice(["en", "en", "fr", "de", None])
        topic = rng.choice([0, 0, 1, None])
        rows.append((doc_id, rng.randint(1, 200), source, lang, topic))
    documents = with_clashing_columns(make_df(spark, METADATA_SCHEMA, rows))
    targets = MIX_TARGETS | {"lang": {"en": 0.5, "de": 0, "absent": 0.1}}
    single_task_probabilities = get_sampling_probabilities(documents, targets, 0.1)
    force_join_based_raking(monkeypatch)
    mixture = sample_mixture(documents, targets, 0.1).toPandas().sort_values("doc_id")
    assert list(mixture.probability) == pytest.approx(
        single_task_probabilities, rel=1e-9
    )
    assert (mixture.probability.min(), mixture.probability.max()) == (0, 1)
    assert_extra_columns_preserved(mixture.head().to_dict("records"))


def test_handles_empty_input(no_documents):
    assert (
        sample_mixture(with_tokens_and_topic(no_documents), MIX_TARGETS, 0.5).collect()
        == []
    )


def test_query_tempers_every_marginal(spark, sample_dir):
    mixture = corpus_mix(spark, sample_dir).toPandas().assign(whole=1)
    assert 0 < mixture.sampled.mean() < 1
    for column, target in MIX_TARGETS.items():
        weights = {
            key: share**target.exponent
            for key, share in compute_token_shares(mixture, column, "whole").items()
        }
        expected = {
            key: weight / sum(weights.values()) for key, weight in weights.items()
        }
        assert compute_token_shares(mixture, column, "probability") == pytest.approx(
            expected, abs=0.002
        )
