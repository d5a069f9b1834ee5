import math
import random

import numpy as np
import pytest

from ratebook.llm.quality import find_best_threshold, fit_quality_model, score_quality
from ratebook.llm.queries import document_quality, read_corpus_table
from tests.helpers import make_df
from tests.llm.brute_force import compute_text_metrics
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
    read_sample_rows,
)

LABELS_SCHEMA = "doc_id long, trusted boolean"


def get_metrics(row):
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    )


def test_metrics_match_brute_force_and_only_rules_apply_without_labels(
    spark, small_steps
):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab é#|\n\n\r🙂  ", k=rng.randrange(400)))
        for _ in range(200)
    ]
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30, 'bb')} {generate_text(1, 15)}"
    )
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *random_texts,
        generate_text(0, 49),
        generate_text(0, 50),
        half_repeated,
        generate_text(3, 50_000),
    ]
    documents = create_documents_df(spark, [(None, text) for text in texts])
    model = fit_quality_model(
        documents, make_df(spark, LABELS_SCHEMA, [(None, True), (1, None)])
    )
    rows = score_quality(documents, model).collect()
    assert len(rows) == len(texts)
    assert_extra_columns_preserved(rows)
    for row in rows:
        assert get_metrics(row) == compute_text_metrics(row.text)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert (row.kept, row.score) == (not row.base_failed, 0)


def test_held_out_accuracy(spark, sample_dir):
    ground_truth = {
        row["doc_id"]: row["quality"] == 1
        for row in read_sample_rows(sample_dir, "labels")
    }
    train_labels = make_df(
        spark, LABELS_SCHEMA, [label for label in ground_truth.items() if label[0] % 2]
    )
    documents = read_corpus_table(spark, sample_dir, "documents")
    rows = score_quality(
        documents, fit_quality_model(documents, train_labels, max_labels=150)
    ).collect()
    held_out = [
        row for row in rows if row.doc_id in ground_truth and row.doc_id % 2 == 0
    ]
    for is_good in (True, False):
        predictions = [
            row.kept
            for row in held_out
            if ground_truth[row.doc_id] == is_good and not row.base_failed
        ]
        assert np.mean(predictions) == pytest.approx(float(is_good), abs=0.02)


@pytest.mark.parametrize(
    "junk, trusted, threshold",
    [
        ([-3, -2], [0, 1], -1),
        ([-5, -4, 0.5], [0, 1, 2], -2),
        ([], [-1, 1], -3),
        ([1], [], -math.inf),
    ],
)
def test_finds_best_threshold(junk, trusted, threshold):
    is_trusted = np.arange(len(junk + trusted)) >= len(junk)
    assert find_best_threshold(np.array(junk + trusted, float), is_trusted) == threshold


def test_handles_empty_input(spark, no_documents):
    model = fit_quality_model(no_documents, make_df(spark, LABELS_SCHEMA, []))
    assert score_quality(no_documents, model).collect() == []


def test_query_computes_metrics_for_every_document(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(small_dir, "documents")
    }
    rows = document_quality(spark, small_dir).collect()
    expected = {doc_id: compute_text_metrics(text) for doc_id, text in texts.items()}
    assert {row.doc_id: get_metrics(row) for row in rows} == expected
    assert any(not row.kept and not row.base_failed for row in rows)
