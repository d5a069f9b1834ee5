import random
from collections import Counter
from importlib.resources import files

import pytest
from pyspark.sql import functions as F

from ratebook.llm import jaccard_join
from ratebook.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from ratebook.llm.queries import similar_documents
from tests.helpers import collect_sorted_rows
from tests.llm.brute_force import (
    min_reachable_nodes,
    make_shingles,
    jaccard_similarities,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_documents_df,
    replace_random_words,
    generate_text,
    run_sql,
)


@pytest.fixture(scope="module")
def texts():
    """Build edge cases, a large near-duplicate cluster, edit chains and borderline pairs (0.85)."""
    corpus = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "TWO  words", "É a", "é a"]
    corpus += [
        generate_text(1, 30_000),
        replace_random_words(generate_text(1, 30_000), 0, 100),
    ]
    corpus += [
        replace_random_words(generate_text(2, 100), seed, seed % 4)
        for seed in range(400)
    ]
    for seed in range(3, 15):
        corpus.append(generate_text(seed, 15 * seed))
        for step in range(5):
            corpus.append(replace_random_words(corpus[-1], step, 2))
    corpus += [
        generate_text(20, 23),
        generate_text(20, 20),
        generate_text(21, 23),
        generate_text(21, 19),
    ]
    return dict(
        zip(random.Random(0).sample(range(-(2**62), 2**62, 2**40), len(corpus)), corpus)
    )


@pytest.fixture
def small_blocks(monkeypatch, small_steps):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 600)
    monkeypatch.setattr(jaccard_join, "CROWDED_BLOCKS", 2)
    monkeypatch.setattr(jaccard_join, "REPLICA_TILES", 8)


def test_groups_match_brute_force(spark, texts, small_blocks, monkeypatch):
    regrouped, regroup = [], jaccard_join._regroup
    monkeypatch.setattr(
        jaccard_join,
        "_regroup",
        lambda *args: regrouped.append(regroup(*args)) or regrouped[0],
    )
    sets = {doc_id: make_shingles(text, 4) for doc_id, text in texts.items()}
    components = min_reachable_nodes(sets, jaccard_similarities(sets, 85))
    groups = find_near_duplicate_groups(
        create_documents_df(spark, texts.items()), 0.85, 4
    )
    assert collect_sorted_rows(groups) == sorted(
        (doc_id, len(sets[doc_id]), components[doc_id]) for doc_id in sets
    )
    assert not regrouped[0].filter("family.is_linked").isEmpty()


@pytest.mark.parametrize("percent, length", [(85, 4), (50, 2)])
def test_each_similar_pair_is_found_once(spark, texts, small_blocks, percent, length):
    sets = {doc_id: make_shingles(text, length) for doc_id, text in texts.items()}
    min_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(sets.items(), reverse=True)
        if shingles
    }
    expected = jaccard_similarities(
        {doc_id: shingles for shingles, doc_id in min_ids.items()}, percent
    )
    pairs, duplicates = find_similar_pairs(
        create_documents_df(spark, texts.items()), percent / 100, length
    )
    assert collect_sorted_rows(pairs) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )
    assert collect_sorted_rows(duplicates) == sorted(
        (doc_id, min_ids[shingles])
        for doc_id, shingles in sets.items()
        if shingles and min_ids[shingles] != doc_id
    )


@pytest.mark.parametrize("sides", [("left", "right"), ("right", "left")])
def test_hot_block_tiles_spread_across_partitions(
    spark, small_blocks, many_partitions, sides
):
    placeholders = dict.fromkeys(
        ["family", "n_shingles", "shingles", "n_prefix", "anchor"], F.lit(0)
    )
    id_columns = dict.fromkeys(["doc_id", "part", "chain_part"], F.col("id"))
    blocks = spark.range(400).withColumns(placeholders | id_columns)
    hot_key, block_key = (
        F.struct("family", part.alias("part")) for part in (blocks.id * 0, blocks.id)
    )
    tiles = jaccard_join._with_tile_sets(
        blocks.select(hot_key, block_key).toDF(*sides), blocks
    )
    rows = tiles.select(F.sort_array("sets.doc_id"), F.spark_partition_id()).collect()
    assert sorted(doc_ids for doc_ids, _ in rows) == [
        [0],
        *([0, n] for n in range(1, 400)),
    ]
    assert (
        max(Counter(partition_id for _, partition_id in rows).values()) < len(rows) / 3
    )


def test_template_only_overlap_generates_no_tiles(spark, small_blocks, monkeypatch):
    captured, plan_tiles = [], jaccard_join._tiles
    monkeypatch.setattr(
        jaccard_join,
        "_tiles",
        lambda *args: captured.append(plan_tiles(*args)) or captured[-1],
    )

    def make_templated_row(doc_id, n_words):
        return doc_id, " ".join(
            [generate_text(0, 105), *(f"w{doc_id}x{n}" for n in range(n_words))]
        )

    # The template has 102 shingles, so two texts match if they add at most 18 words in total.
    rows = [make_templated_row(doc_id, 10 + doc_id % 7) for doc_id in range(140)]
    assert find_similar_pairs(create_documents_df(spark, rows), 0.85, 4)[0].isEmpty()
    assert captured[0].isEmpty()
    pairs, _ = find_similar_pairs(
        create_documents_df(spark, [*rows, make_templated_row(140, 8)]), 0.85, 4
    )
    assert collect_sorted_rows(pairs) == [
        (doc_id, 140, 0.85) for doc_id in range(0, 140, 7)
    ]


def test_rows_with_null_ids_are_returned_ungrouped(spark):
    text = generate_text(0, 100)
    rows = [
        (None, text),
        (None, text),
        (None, None),
        (None, "one"),
        (2, text),
        (1, text),
    ]
    groups = find_near_duplicate_groups(create_documents_df(spark, rows))
    assert Counter(map(tuple, groups.collect())) == Counter(
        [(1, 96, 1), (2, 96, 1), *((None, size, None) for size in (96, 96, 0, 1))]
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(0, 100)
    other_text = generate_text(1, 100)
    rows = [
        (None, text),
        (None, text),
        (1, text),
        (3, other_text),
        (4, None),
        (5, None),
    ]
    documents = create_documents_df(
        spark,
        [*rows, (1, text), (2, replace_random_words(text, 0, 1)), (3, other_text)],
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    table = deduplicated.toArrow()
    assert collect_sorted_rows(table, "doc_id", "text") == rows
    assert_extra_columns_preserved(table.to_pylist())


def test_handles_empty_input(no_documents):
    assert find_near_duplicate_groups(no_documents).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, files("ratebook.llm") / "similar_documents.sql")
    assert any(doc_id != component for doc_id, _, component in expected)
    assert collect_sorted_rows(similar_documents(spark, sample_dir)) == sorted(expected)
