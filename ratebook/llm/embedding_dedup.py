"""Near-duplicate detection for embeddings, using an inverted multi-index and exact verification.

Each distinct vector is indexed in its nearest cell, its primary cell (``is_resident``), and probes
its few nearest cells as a query (``is_visitor``). Cells that share a centroid tend to be probed
together, so they form a cell group (``district``), and a vector is shuffled once per group however
many of its cells it probes. A task compares each cell's queries with its indexed vectors, and
returns counts and a spanning forest rather than pairs. A large cell group is split into tiles of
bounded size, which are distributed across executors.
Members of a dense cluster (``crowd``) are verified against its centroid instead of pairwise.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.balance import BROADCAST_KEYS, join_skewed_aggregate
from ratebook.llm.arrays import as_lists, as_struct, changes
from ratebook.llm.crowds import NO_CLUSTER, DenseClusters, find_dense_clusters
from ratebook.llm.frames import (
    bounded_sample,
    checkpoint_and_clean_shuffles,
    with_struct_fields,
)
from ratebook.llm.multi_index import MultiIndex, as_matrix, fit_index
from ratebook.operators.components import (
    connected_components,
    local_connected_components,
)

# Target number of vectors per cell for the largest label, used to size the codebooks.
CELL_VECTORS = 128
MIN_CENTROIDS = 4
SAMPLES_PER_CENTROID = 8

# Number of consecutive index cells in a cell group.
DISTRICT_CELLS = 64

# Approximate vector and element limits per tile, applied to indexed vectors and queries separately.
TILE_VECTORS = 16_384
MAX_TILE_ELEMENTS = 4_000_000
COSINES_PER_STEP = 1_000_000

CELL_GROUP_KEYS = ["label", "width", "district"]
CLUSTER_KEYS = ["label", "width", "crowd"]
LINKS_SCHEMA = "vec_id long, n_links long, linked_to long"


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    target_recall: float = 0.99,
    sample_rows: int = 10_000,
) -> DataFrame:
    """Link vectors with the same ``label`` whose cosine similarity is at least ``threshold``.

    Returns for each row its ``vec_id``, ``n_links`` (the number of directly linked vectors),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether that id is
    its own). Similarities are computed in double precision. There are no false positives, and
    recall is about ``target_recall`` at the threshold, higher for closer pairs, and 100% for exact
    duplicates. The index covers all vectors but is fitted on at most ``sample_rows`` of them, which
    also limits its codebooks to an eighth as many centroids.

    A vector has no links if its label is null, or if its ``embedding`` is null, empty or zero or
    has a null or non-finite element. Vectors of different dimensions are never linked. A row with
    a null id has no links, has a null component and is kept. Rows that share an id share a
    component. Other columns are ignored.
    """
    df = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    fingerprint = F.array(
        *(F.xxhash64(F.lit(seed), "label", "embedding") for seed in (0, 1))
    )
    valid_df = df.filter(_is_valid_vector()).withColumn("copy", fingerprint)
    distinct = checkpoint_and_clean_shuffles(
        valid_df.groupBy("copy", "label", F.size("embedding").alias("width")).agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("n_copies"),
            F.first("embedding").alias("embedding"),
        )
    )
    links = _find_links(distinct, threshold, target_recall, sample_rows)
    link_counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links.select("vec_id", "linked_to"))
    by_fingerprint = (
        distinct.join(link_counts, "vec_id", "left")
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "copy",
            (F.zeroifnull("n_links") + F.col("n_copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    linked_df = join_skewed_aggregate(
        valid_df.select("copy", "vec_id"), by_fingerprint, ["copy"]
    ).drop("copy")
    invalid_df = df.filter(~_is_valid_vector()).select("vec_id", F.lit(0), "vec_id")
    return linked_df.union(invalid_df).withColumn(
        "kept", F.equal_null("vec_id", "component_id")
    )


def _is_valid_vector() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    has_id_and_label = F.isnotnull("vec_id") & F.isnotnull("label")
    return F.coalesce(has_id_and_label & is_finite & is_nonzero, F.lit(False))


def _find_links(
    distinct: DataFrame, threshold: float, target_recall: float, sample_rows: int
) -> DataFrame:
    """Return ``LINKS_SCHEMA`` rows: a vector's link count per tile or cluster, and a connected id.

    The number of index cells scales with the size of the largest label.
    """
    max_label_size = (
        distinct.groupBy("label", "width").count().agg(F.max("count")).first()[0]
    )
    if not max_label_size:
        return distinct.sparkSession.createDataFrame([], LINKS_SCHEMA)
    sample = bounded_sample(distinct, sample_rows, "copy").select("embedding").toArrow()
    n_centroids = min(
        math.ceil(math.sqrt(max_label_size / CELL_VECTORS)),
        len(sample) // SAMPLES_PER_CENTROID,
    )
    embeddings = sample["embedding"].combine_chunks()
    index = fit_index(
        embeddings, max(n_centroids, MIN_CENTROIDS), threshold, target_recall
    )
    indexed = checkpoint_and_clean_shuffles(
        _assign_cells_and_cluster(
            distinct, index, find_dense_clusters(embeddings, threshold)
        )
    )

    tiles = _seats(indexed.drop("copy")).groupBy(*CELL_GROUP_KEYS, "for_crowd", "tile")
    tile_links = tiles.applyInArrow(
        lambda tile: _find_tile_links(tile, threshold), LINKS_SCHEMA
    )
    return checkpoint_and_clean_shuffles(
        tile_links.union(_link_cluster_members(indexed))
    )


def _assign_cells_and_cluster(
    distinct: DataFrame, index: MultiIndex, clusters: DenseClusters
) -> DataFrame:
    """Add the ``cells`` each vector probes, primary cell first, and its cluster id (``crowd``)."""

    @F.arrow_udf("cells array<long>, crowd long")
    def assign(embeddings: pa.Array) -> pa.Array:
        cells = as_lists(
            np.full(len(embeddings), index.n_probes), index.probes(embeddings).ravel()
        )
        return as_struct(cells=cells, crowd=clusters.numbers(embeddings))

    return with_struct_fields(distinct, assign("embedding"))


def _link_cluster_members(indexed: DataFrame) -> DataFrame:
    """Return ``LINKS_SCHEMA`` rows linking all members of a dense cluster that share a label."""
    members = indexed.filter(F.col("crowd") != NO_CLUSTER).select(
        *CLUSTER_KEYS, "vec_id", "n_copies"
    )
    clusters = members.groupBy(*CLUSTER_KEYS).agg(
        F.sum("n_copies").alias("size"), F.min("vec_id").alias("linked_to")
    )
    n_links = (F.col("size") - F.col("n_copies")).alias("n_links")
    return join_skewed_aggregate(members, clusters, CLUSTER_KEYS).select(
        "vec_id", n_links, "linked_to"
    )


def _cell_group_id(cell: Column) -> Column:
    return F.floor(cell / DISTRICT_CELLS)


def _build_tile_grids(probes: DataFrame) -> DataFrame:
    """Size each cell group's tile grids: ``n_rows`` of indexed vectors by ``n_columns`` of queries.

    Queries from the group's largest cluster (``main_crowd``) get a separate grid, flagged
    ``for_crowd``, which excludes that cluster's indexed vectors. The grid for all other queries
    includes every indexed vector.
    """
    counts = probes.groupBy(*CELL_GROUP_KEYS, "crowd").agg(
        F.count_if("is_home").alias("residents"), F.count("*").alias("visitors")
    )
    cluster_counts = F.when(
        F.col("crowd") != NO_CLUSTER, F.struct("residents", "visitors", "crowd")
    )
    cell_groups = counts.groupBy(*CELL_GROUP_KEYS).agg(
        F.sum("residents").alias("residents"),
        F.sum("visitors").alias("visitors"),
        F.max(cluster_counts).alias("main"),
    )
    tile_size = F.least(F.lit(TILE_VECTORS), F.ceil(MAX_TILE_ELEMENTS / F.col("width")))

    def build_grid(for_cluster: bool, n_indexed: Column, n_queries: Column) -> Column:
        return F.struct(
            F.lit(for_cluster).alias("for_crowd"),
            F.ceil(n_indexed / tile_size).alias("n_rows"),
            F.ceil(n_queries / tile_size).alias("n_columns"),
        )

    n_indexed = F.col("residents")
    n_cluster_queries = F.zeroifnull("main.visitors")
    grid_specs = F.array(
        build_grid(False, n_indexed, F.col("visitors") - n_cluster_queries),
        build_grid(True, n_indexed - F.zeroifnull("main.residents"), n_cluster_queries),
    )
    grids = cell_groups.select(
        *CELL_GROUP_KEYS, F.col("main.crowd").alias("main_crowd"), F.inline(grid_specs)
    )
    return grids.filter((F.col("n_rows") > 0) & (F.col("n_columns") > 0))


def _assign_probes_to_grids(indexed: DataFrame) -> DataFrame:
    """Join each vector to the grids of the cell groups it probes.

    ``is_home`` flags the group that contains its primary cell.
    """
    cell_groups = F.array_distinct(F.transform("cells", _cell_group_id))
    probes = indexed.withColumn("district", F.explode(cell_groups))
    probes = probes.withColumn(
        "is_home", F.col("district") == _cell_group_id(F.col("cells")[0])
    )
    grids = checkpoint_and_clean_shuffles(_build_tile_grids(probes))
    if grids.count() <= BROADCAST_KEYS:
        return probes.join(F.broadcast(grids), CELL_GROUP_KEYS)
    return join_skewed_aggregate(probes, grids, CELL_GROUP_KEYS)


def _seats(indexed: DataFrame) -> DataFrame:
    """Replicate each vector to every ``tile`` in which it is an indexed vector, a query or both.

    An indexed vector (``is_resident``) is replicated across one grid row and a query
    (``is_visitor``) across one grid column, so each such pair shares exactly one tile.
    """
    n_rows = F.col("n_rows")
    n_columns = F.col("n_columns")
    tile = F.col("tile")
    salt = F.xxhash64("vec_id", "cells")
    row = F.pmod(salt, n_rows)
    column = F.pmod(salt, n_columns)
    in_main_cluster = F.col("crowd").eqNullSafe(F.col("main_crowd"))
    for_cluster = F.col("for_crowd")
    is_indexed = F.col("is_home") & ~(in_main_cluster & for_cluster)
    is_query = in_main_cluster == for_cluster
    row_tiles = F.when(
        is_indexed, F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    )
    column_tiles = F.when(
        is_query, F.sequence(column, n_rows * n_columns - 1, n_columns)
    )
    tiles = F.array_union(
        row_tiles.otherwise(F.array()), column_tiles.otherwise(F.array())
    )

    def is_cell_needed(cell: Column, probe_rank: Column) -> Column:
        """Keep the full probe list only in the primary cell's group, to detect mutual probes."""
        return (
            F.col("is_home")
            | (probe_rank == 0)
            | (_cell_group_id(cell) == F.col("district"))
        )

    return (
        _assign_probes_to_grids(indexed)
        .withColumn("cells", F.filter("cells", is_cell_needed))
        .withColumn("tile", F.explode(tiles))
        .withColumn("is_resident", is_indexed & (F.floor(tile / n_columns) == row))
        .withColumn("is_visitor", is_query & (tile % n_columns == column))
        .select(
            *indexed.columns,
            "district",
            "for_crowd",
            "tile",
            "is_resident",
            "is_visitor",
        )
    )


def _iter_candidate_blocks(tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded blocks of query and candidate indices per cell, skipping same-cluster pairs."""
    cells = tile["cells"].combine_chunks()
    cluster_ids = tile["crowd"].to_numpy()
    primary_cells = pc.list_element(cells, 0).to_numpy()
    probe_rows = cells.value_parent_indices().to_numpy()
    probe_cells = cells.flatten().to_numpy()
    query_probes = np.flatnonzero(tile["is_visitor"].to_numpy()[probe_rows])
    query_probes = query_probes[np.argsort(probe_cells[query_probes])]
    probe_rows = probe_rows[query_probes]
    probe_cells = probe_cells[query_probes]

    indexed = np.flatnonzero(tile["is_resident"].to_numpy())
    indexed = indexed[np.lexsort((cluster_ids[indexed], primary_cells[indexed]))]
    for candidates in np.split(
        indexed, np.flatnonzero(changes(primary_cells[indexed], cluster_ids[indexed]))
    )[1:]:
        cell = primary_cells[candidates[0]]
        cluster_id = cluster_ids[candidates[0]]
        queries = probe_rows[slice(*np.searchsorted(probe_cells, [cell, cell + 1]))]
        if cluster_id != NO_CLUSTER:
            queries = queries[cluster_ids[queries] != cluster_id]
        chunk_size = max(1, COSINES_PER_STEP // len(candidates))
        for start in range(0, len(queries), chunk_size):
            yield queries[start : start + chunk_size], candidates


def _find_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Return ``LINKS_SCHEMA`` rows for the vectors that have a link in this tile."""
    ids = tile["vec_id"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    matrix = as_matrix(tile["embedding"].combine_chunks(), tile["width"][0].as_py())
    norms = np.linalg.norm(matrix, axis=1)
    cells = tile["cells"].combine_chunks()
    primary_cells = pc.list_element(cells, 0).to_numpy()
    probe_keys = (
        cells.flatten().to_numpy() * len(ids) + cells.value_parent_indices().to_numpy()
    )
    probe_keys.sort()

    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for queries, candidates in _iter_candidate_blocks(tile):
        norm_products = np.outer(norms[queries], norms[candidates])
        matches = np.nonzero(
            matrix[queries] @ matrix[candidates].T / norm_products >= threshold
        )
        query = queries[matches[0]]
        neighbor = candidates[matches[1]]
        # Vectors that probe each other's cells match twice. Count only the query with the lower id.
        reverse_keys = primary_cells[query] * len(ids) + neighbor
        is_mutual = (
            probe_keys.take(np.searchsorted(probe_keys, reverse_keys), mode="clip")
            == reverse_keys
        )
        should_count = np.where(
            is_mutual, ids[query] < ids[neighbor], ids[query] != ids[neighbor]
        )
        if should_count.any():
            pairs = np.stack([query[should_count], neighbor[should_count]])
            np.add.at(n_links, pairs.ravel(), n_copies[pairs[::-1]].ravel())
            roots = local_connected_components(roots[pairs], len(ids))[roots]
    links = pa.table({"vec_id": ids, "n_links": n_links, "linked_to": ids[roots]})
    return links.filter(n_links > 0)
