import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ratebook.llm import language_id
from ratebook.llm.kneser_ney import (
    N_CODE_POINTS,
    fit_character_model,
    ngram_probabilities,
)
from ratebook.llm.language_id import fit_language_identifier, identify_languages
from ratebook.llm.queries import document_languages
from tests.helpers import collect_sorted_rows
from tests.llm.brute_force import word_ngrams
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
    read_sample_rows,
)


def kneser_ney(counts, ngram):
    """Compute the textbook Kneser-Ney probability from counts of the same order as ``ngram``."""
    if not ngram:
        return 1 / N_CODE_POINTS
    lower_order_prob = kneser_ney(Counter(seen[1:] for seen in counts), ngram[1:])
    context_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(n) for n in (1, 2))
    discount = min(max(n1 / max(n1 + 2 * n2, 1), 0.1), 0.9)
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (seed, generate_text(seed, 60, lang), lang)
        for seed in range(60)
        for lang in ("aa", "bb")
    ]
    rows += [
        (None, None, "aa"),
        (1, "123", "digits"),
        (2, generate_text(0, 60, "cc"), None),
        rows[0],
    ]
    return fit_language_identifier(create_documents_df(spark, rows), max_chars=15_000)


def test_probabilities_match_reference_kneser_ney():
    counts = Counter(word_ngrams(list(b"abracadabra alakazam abra"), 3))
    model = fit_character_model(np.array(list(counts)), np.array(list(counts.values())))
    query_ngrams = word_ngrams(list(b"abra cadabra zebra"), 3)
    assert ngram_probabilities([model], np.array(query_ngrams))[0] == pytest.approx(
        [kneser_ney(counts, ngram) for ngram in query_ngrams]
    )
    ab_trigrams = np.column_stack(
        [np.tile(list(b"ab"), (N_CODE_POINTS, 1)), np.arange(N_CODE_POINTS)]
    )
    assert ngram_probabilities([model], ab_trigrams).sum() == pytest.approx(1)


def test_accepts_known_languages_and_rejects_unknown(identifier):
    assert identifier.languages == ["aa", "bb"]
    texts = [
        generate_text(99, 30),
        generate_text(99, 3, "bb").upper() + "!!",
        generate_text(99, 30, "cc"),
        "это по-русски",
    ]
    known, short, unknown, cyrillic = identifier.predict(pa.array(texts)).to_pylist()
    assert (known["lang_pred"], short["lang_pred"]) == ("aa", "bb")
    assert all(pred["score"] > 0.9 and not pred["rejected"] for pred in (known, short))
    assert all(pred["score"] < 0.1 and pred["rejected"] for pred in (unknown, cyrillic))


def test_prediction_uses_full_text_and_is_independent_of_batching(
    identifier, monkeypatch
):
    text = f"{generate_text(0, 2_000)} {generate_text(0, 9_000, 'bb')}"
    [single_pred] = identifier.predict(pa.array([text])).to_pylist()
    monkeypatch.setattr(language_id, "GRAMS_PER_STEP", 7_001)
    batched_pred = identifier.predict(pa.array(["kalo", None, text, "mi"])).to_pylist()[
        2
    ]
    assert single_pred["lang_pred"] == "bb"
    assert batched_pred == pytest.approx(single_pred)


def test_handles_edge_case_rows(spark, identifier, small_steps):
    documents = create_documents_df(
        spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]
    )
    rows = identify_languages(documents, identifier).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    assert_extra_columns_preserved(rows)
    for row in rows:
        assert 0 <= row.score <= 1
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in identifier.languages
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_identifier(
        create_documents_df(spark, [(1, "same", "zz"), (2, "same", "yy")])
    )
    [pred] = tied_model.predict(pa.array(["same"])).to_pylist()
    assert (pred["lang_pred"], round(pred["score"], 2), pred["rejected"]) == (
        "yy",
        0.5,
        False,
    )


def test_model_fitted_on_empty_input_predicts_undetermined(spark, no_documents):
    empty_model = fit_language_identifier(no_documents)
    assert identify_languages(no_documents, empty_model).collect() == []
    predictions = identify_languages(
        create_documents_df(spark, [(1, "word")]), empty_model
    )
    assert collect_sorted_rows(predictions, "lang_pred", "rejected") == [("und", False)]


def test_held_out_accuracy(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    rows = document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.99
    )
    assert np.mean([row.rejected for row in rows]) < 0.01
