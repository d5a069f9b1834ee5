import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_documents_df,
    replace_random_words,
    generate_text,
)

DUPLICATE_PASSAGE = generate_text(-1, 60, "aa").upper()
CLEAN_DOCUMENTS = {
    seed: generate_text(seed, 120, "aa" if seed % 3 else "bb")
    for seed in range(100, 220)
}
DIRTY_DOCUMENTS = {
    1: generate_text(0, 120, "cc"),
    300: CLEAN_DOCUMENTS[100],
    301: replace_random_words(CLEAN_DOCUMENTS[101], 0, 1),
    400: f"{generate_text(400, 80)}\n{DUPLICATE_PASSAGE}",
    401: f"{generate_text(401, 80)}\n{DUPLICATE_PASSAGE}\n{generate_text(402, 5)}",
    402: DUPLICATE_PASSAGE,
}


def run_pipeline_stages(spark, documents, work_dir):
    """Run the pipeline and return each stage's output table, keyed by stage name."""
    documents.write.parquet(f"{work_dir}/documents.parquet")
    run(spark, str(work_dir), f"{work_dir}/stages")
    return {name: pq.read_table(f"{work_dir}/stages/{name}") for name, _ in STAGES}


@pytest.fixture(scope="module")
def documents(spark):
    rows = [
        (
            doc_id,
            text,
            "aa" if doc_id % 3 else "bb",
            "large" if doc_id % 5 else "small",
            len(text),
        )
        for doc_id, text in CLEAN_DOCUMENTS.items()
    ]
    edge_case_rows = [(500 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    return create_documents_df(
        spark,
        [
            *rows,
            rows[5],
            *DIRTY_DOCUMENTS.items(),
            *edge_case_rows,
            (None, generate_text(9, 30_000)),
        ],
    )


@pytest.fixture(scope="module")
def stages(spark, documents, tmp_path_factory):
    return run_pipeline_stages(spark, documents, tmp_path_factory.mktemp("pipeline"))


def get_texts_by_id(table):
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def test_intermediate_stages_preserve_schema(documents, stages):
    for name, _ in STAGES[:-1]:
        assert stages[name].schema.types == documents.limit(0).toArrow().schema.types
        assert stages[name].column_names == documents.columns
        assert_extra_columns_preserved(stages[name].to_pylist())


def test_language_id_drops_unknown_languages_and_texts_without_letters(stages):
    retained = get_texts_by_id(stages["language_id"])
    assert retained.keys() >= {None, *CLEAN_DOCUMENTS, *DIRTY_DOCUMENTS} - {1}
    assert retained.keys().isdisjoint({1, 500, 501, 502, 505})


def test_jaccard_join_keeps_one_document_per_duplicate_group(stages):
    retained = get_texts_by_id(stages["jaccard_join"])
    assert retained.keys() == get_texts_by_id(stages["language_id"]).keys() - {300, 301}
    assert len(retained) == stages["jaccard_join"].num_rows


def test_substring_dedup_keeps_only_first_occurrence(stages):
    deduplicated_text = f"{generate_text(401, 80)}\n{generate_text(402, 5)}"
    expected = get_texts_by_id(stages["jaccard_join"]) | {401: deduplicated_text}
    del expected[402]
    assert get_texts_by_id(stages["substring_dedup"]) == expected
    lengths = {
        row["doc_id"]: row["n_chars"] for row in stages["substring_dedup"].to_pylist()
    }
    assert (lengths[400], lengths[401]) == (None, len(deduplicated_text))


def test_small_source_is_upweighted_and_all_sampled_documents_are_packed(stages):
    sources = stages["source_mixing"]["source"].to_pylist()
    assert sources.count("small") / 24 > sources.count("large") / 96 > 0
    packed_ids = stages["best_fit_packing"]["doc_id"].to_pylist()
    assert set(packed_ids) == get_texts_by_id(stages["source_mixing"]).keys()


def test_handles_empty_input(spark, no_documents, tmp_path):
    assert all(
        table.num_rows == 0
        for table in run_pipeline_stages(spark, no_documents, tmp_path).values()
    )
