import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratebook.llm import embedding_dedup
from ratebook.llm.crowds import NO_CLUSTER, find_dense_clusters
from ratebook.llm.embedding_dedup import find_near_duplicate_vectors
from ratebook.llm.multi_index import fit_index, iter_nearest_cells
from ratebook.llm.queries import embedding_duplicates
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.brute_force import min_reachable_nodes, find_similar_pairs
from tests.llm.corpora import read_sample_rows, with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def rotate_vector(rng, vector, cosine):
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= vector * (orthogonal @ vector) / (vector @ vector)
    scale = np.linalg.norm(vector) / np.linalg.norm(orthogonal)
    return (cosine * vector + math.sqrt(1 - cosine**2) * scale * orthogonal).tolist()


def brute_force_dedup(rows):
    edges = find_similar_pairs(rows, 0.93)
    degrees = Counter(node for edge in edges for node in edge)
    roots = min_reachable_nodes([row[0] for row in rows], edges)
    return sorted(
        (node, degrees[node], roots[node], node == roots[node]) for node in roots
    )


@pytest.fixture
def seated(monkeypatch):
    """Capture the tile assignment DataFrame produced by each search."""
    captured = []
    assign_tiles = embedding_dedup._seats
    monkeypatch.setattr(
        embedding_dedup,
        "_seats",
        lambda df: captured.append(assign_tiles(df)) or captured[-1],
    )
    return captured


def test_traversal_visits_cells_in_order_of_distance():
    rng = np.random.default_rng(0)
    codebooks = list(rng.standard_normal((2, 5, 3)))
    matrix = rng.standard_normal((20, 6))
    centroids = np.array(
        [[*first, *second] for first in codebooks[0] for second in codebooks[1]]
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = np.linalg.norm(unit_vectors[:, None] - centroids, axis=2).argsort(axis=1)
    assert (
        np.column_stack(list(iter_nearest_cells(codebooks, matrix))) == expected
    ).all()


def test_probe_count_grows_with_target_recall_but_stays_small():
    sample = pa.array(np.random.default_rng(0).standard_normal((2_000, 64)).tolist())
    low_recall, high_recall = (
        fit_index(sample, 16, 0.93, target) for target in (0.9, 0.99)
    )
    assert low_recall.n_probes < high_recall.n_probes < 16 * 16 / 8
    assert high_recall.recall >= 0.99


def test_recall_of_pairs_near_threshold(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_VECTORS", 16)
    rng, rows = np.random.default_rng(1), []
    for i, vector in enumerate(rng.standard_normal((900, 64))):
        neighbour = rotate_vector(rng, vector, 0.929 if i % 3 == 0 else 0.931)
        rows += [(2 * i, vector.tolist(), 0), (2 * i + 1, neighbour, 0)]
    actual = collect_sorted_rows(
        find_near_duplicate_vectors(make_df(spark, VECTORS_SCHEMA, rows))
    )
    expected = brute_force_dedup(rows)
    assert all(
        row == ref or row[1:] == (0, row[0], True) for row, ref in zip(actual, expected)
    )
    assert sum(row[1] for row in actual) >= 0.97 * sum(row[1] for row in expected) > 0


def test_handles_skewed_cells_and_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 40)
    rng = np.random.default_rng(2)
    centre = rng.standard_normal(16)
    vectors = [(rotate_vector(rng, centre, 0.999), 1) for _ in range(200)]
    vectors += [(vector, 1) for vector in rng.standard_normal((200, 16)).tolist()]
    vectors += [(centre.tolist(), label) for label in (1, 1, 1, 2, None, None)]
    for edge_case in (
        None,
        [],
        [0.0] * 16,
        [1.0, None],
        [1.0, math.nan],
        [math.inf],
        [1.0, 2.0],
        [3e38],
    ):
        vectors += [(edge_case, 1), (edge_case, 1)]
    rows = [(-i, *vector) for i, vector in enumerate(vectors)]
    df = with_clashing_columns(
        make_df(spark, VECTORS_SCHEMA, [*rows, (None, centre.tolist(), 1)])
    )
    result = find_near_duplicate_vectors(df.repartition(3))
    assert collect_sorted_rows(
        result.filter(F.isnotnull("vec_id"))
    ) == brute_force_dedup(rows)
    assert collect_sorted_rows(result.filter(F.isnull("vec_id"))) == [
        (None, 0, None, True)
    ]


def test_dense_cluster_members_are_pairwise_near_duplicates():
    rng = np.random.default_rng(3)
    centre = rng.standard_normal(4)
    vectors = [
        rotate_vector(rng, centre, cosine) for cosine in np.linspace(0.9, 0.9999, 600)
    ]
    clusters = find_dense_clusters(pa.array(vectors), 0.93)
    members = np.array(vectors)[
        clusters.numbers(pa.array(vectors)) == 0
    ] / np.linalg.norm(centre)
    assert len(members) > 50
    assert 0.93 <= (members @ members.T).min() < 0.94
    assert clusters.numbers(pa.array([[*centre, 0.0]])).tolist() == [NO_CLUSTER]


def test_dense_cluster_matches_neighbours_without_internal_comparisons(
    spark, monkeypatch, seated
):
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 40)
    rng = np.random.default_rng(4)
    centre = rng.standard_normal(16)
    cosines = [0.995] * 1_000 + np.linspace(0.9, 0.98, 10).tolist()
    vectors = [rotate_vector(rng, centre, cosine) for cosine in cosines]
    rows = [
        (i, vector, int(i < 50)) for i, vector in enumerate(vectors + vectors[-20:])
    ]
    result = find_near_duplicate_vectors(
        make_df(spark, VECTORS_SCHEMA, rows), target_recall=1.0
    )
    assert collect_sorted_rows(result) == brute_force_dedup(rows)

    n_pairs = F.count_if("is_resident") * F.count_if("is_visitor")
    tiles = (
        seated[0].groupBy("district", "for_crowd", "tile").agg(n_pairs.alias("n_pairs"))
    )
    assert sum(tile.n_pairs for tile in tiles.collect()) < len(rows) ** 2 / 40


def test_grouping_cells_reduces_replication_without_changing_results(
    spark, monkeypatch, seated
):
    monkeypatch.setattr(embedding_dedup, "CELL_VECTORS", 4)
    rng = np.random.default_rng(5)
    centres = np.repeat(rng.standard_normal((150, 32)), 6, axis=0)
    rows = [
        (i, rotate_vector(rng, centre, 0.964), 0) for i, centre in enumerate(centres)
    ]
    df = make_df(spark, VECTORS_SCHEMA, rows)
    baseline = collect_sorted_rows(find_near_duplicate_vectors(df))
    assert sum(row[1] for row in baseline) >= 0.97 * sum(
        row[1] for row in brute_force_dedup(rows)
    )

    overrides = {"DISTRICT_CELLS": 1, "COSINES_PER_STEP": 50, "BROADCAST_KEYS": 0}
    for name, value in overrides.items():
        monkeypatch.setattr(embedding_dedup, name, value)
    assert collect_sorted_rows(find_near_duplicate_vectors(df)) == baseline
    n_distinct_assignments = seated[0].select("vec_id", "district").distinct().count()
    assert n_distinct_assignments == seated[0].count() < seated[1].count()


@pytest.mark.parametrize("n_rows", [0, 2])
def test_handles_empty_input_and_duplicate_rows(spark, n_rows):
    result = find_near_duplicate_vectors(
        make_df(spark, VECTORS_SCHEMA, [(7, [1.0], 0)] * n_rows)
    )
    assert collect_sorted_rows(result) == [(7, 1, 7, True)] * n_rows


def test_query_matches_brute_force(spark, small_dir):
    rows = [tuple(row.values()) for row in read_sample_rows(small_dir, "embeddings")]
    assert collect_sorted_rows(
        embedding_duplicates(spark, small_dir)
    ) == brute_force_dedup(rows)
