"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The edge count never grows, and the number of iterations is logarithmic in the path length. Between
iterations, each task also contracts its own partition's edges, which avoids most iterations.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.balance import join_skewed_aggregate
from ratebook.scratch import materialize

# Larger partitions allow more local contraction, so tasks are sized by edge count.
EDGES_PER_TASK = 500_000
BATCHES_PER_CONTRACTION = 100


def build_shared_key_edges(
    df: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Connect nodes that share a key with an edge from each to the group's minimum node."""
    node_bounds = df.groupBy(*keys).agg(
        F.min(node_col).alias("low"), F.max(node_col).alias("greatest")
    )
    shared_keys = node_bounds.filter(F.col("low") < F.col("greatest"))
    return join_skewed_aggregate(df, shared_keys, keys).select(
        F.col(node_col).alias("high"), "low"
    )


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the minimum reachable node.

    ``raw_edges`` must have two columns of the same orderable type. Each component's minimum node
    is omitted from the ``node`` column.
    """
    endpoint_cols = raw_edges.columns
    edges = raw_edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = materialize(edges.filter(F.col("low") < F.col("high")).distinct())
    n_tasks = 1 + edges.count() // EDGES_PER_TASK
    edges = materialize(_contract_edges(edges, n_tasks))
    while not _is_star_forest(edges):
        edges = materialize(_contract_edges(_small_star(_large_star(edges)), n_tasks))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_skewed_aggregate(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    joined = join_skewed_aggregate(edges, _min_neighbours(edges), ["high"])
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined.select(high.alias("high"), F.col("least").alias("low")).distinct()


def local_connected_components(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each of ``n_nodes`` nodes with the minimum node index in its component.

    ``edges`` has shape ``(2, n_edges)``. Each pass links the larger endpoint of each edge to the
    smaller one and applies path compression, until both endpoints of every edge share a root.
    """
    parents = np.arange(n_nodes)
    while (edges[0] != edges[1]).any():
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        edges = parents[edges]
    return parents


def _contract_edges(edges: DataFrame, n_tasks: int) -> DataFrame:
    """Contract each partition's edges into stars in bounded chunks, preserving connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CONTRACTION)):
            endpoints = pa.chunked_array(
                batch[name] for name in ("high", "low") for batch in chunk
            )
            nodes = endpoints.unique().sort()
            roots = local_connected_components(
                pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1), len(nodes)
            )
            leaves = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"high": nodes.take(leaves), "low": nodes.take(roots[leaves])}
            )

    return edges.repartition(n_tasks).mapInArrow(contract_partition, edges.schema)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_leaf"), F.count("*").alias("degree")
    )
    return nodes.filter((F.col("is_leaf") == 1) & (F.col("degree") > 1)).isEmpty()
