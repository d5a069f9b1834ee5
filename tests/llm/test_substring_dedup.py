import random
from importlib.resources import files

import pytest

from ratebook.llm.queries import repeated_passages
from ratebook.llm.substring_dedup import iter_candidate_levels, remove_repeated_passages
from tests.helpers import collect_sorted_rows
from tests.llm.brute_force import remove_duplicate_spans, words_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
    run_sql,
)


@pytest.mark.parametrize("window", [11, 50])
def test_matches_brute_force(spark, small_steps, window):
    rng = random.Random(window)
    shared_words = generate_text(0, 200).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1, 60_000),
        generate_text(1, 60_000) + " end",
    ]
    for seed in range(2, 60):
        start = rng.randrange(100)
        length = window + rng.choice([-1, 0, 1, 30])
        texts.append(
            f"{generate_text(seed, 9)}\n{' '.join(shared_words[start:][:length])}\t{generate_text(-seed, 9)}"
        )
        texts.append(" ".join(rng.choices("ab", k=120)))
    texts_by_id = dict(
        zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts)
    )

    rows = remove_repeated_passages(
        create_documents_df(spark, texts_by_id.items()), window
    ).collect()
    assert {row.doc_id: words_of(row.text) for row in rows} == remove_duplicate_spans(
        texts_by_id, window
    )
    assert_extra_columns_preserved(rows)
    for row in rows:
        words = words_of(texts_by_id[row.doc_id])
        assert (row.n_words, row.n_words - row.n_removed) == (
            len(words),
            len(words_of(row.text)),
        )
        assert row.n_removed or row.text == texts_by_id[row.doc_id]
        for span_start, length in reversed(row.removed_spans):
            del words[span_start : span_start + length]
        assert words == words_of(row.text)


def test_handles_duplicate_ids_null_ids_and_whitespace(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c x y z"),
        (2, "x y z\n\na b\tc  one\ntwo"),
    ]
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, rows), window=3
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        rows[2],
        *rows[:2],
        (2, "x y z\n\none\ntwo"),
    ]


def test_window_length_doubles_until_no_candidates_remain(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 300)} {generate_text(0, 40)} {generate_text(-n, 300, 'bb')}",
        )
        for n in (1, 2)
    ]
    levels = list(
        iter_candidate_levels(
            create_documents_df(spark, [*rows, (3, generate_text(3, 500))]), 16
        )
    )
    assert [length for length, _ in levels][:2] == [32, 64]
    candidates = dict(levels[0][1].collect())
    assert candidates.keys() == {1, 2}
    assert all(
        generate_text(0, 40).encode() in passage and len(passage) < 800
        for [passage] in candidates.values()
    )
    assert levels[-1][1].isEmpty()


def test_empty_input_returns_no_rows(no_documents):
    assert remove_repeated_passages(no_documents).collect() == []


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_sql(small_dir, files("ratebook.llm") / "repeated_passages.sql")
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert collect_sorted_rows(repeated_passages(spark, small_dir)) == sorted(expected)
