"""Partition rows into size-balanced shards with a k-d tree, clustering similar metadata.

All nodes at a level are split in one pass. Each node is split along its widest dimension at the
exact byte-weighted median. The median is computed with cumulative sums over range partitions, so
no task has to hold an entire node. Only metadata is shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ratebook.balance import BROADCAST_KEYS, join_skewed_aggregate
from ratebook.llm.frames import hash_to_uniform, unique_column_name, unwrap_struct
from ratebook.operators.ordered import with_preceding_aggregates
from ratebook.scratch import materialize

# A group is split only if it exceeds both this fraction of a shard and the largest row's size.
WHOLE_GROUP_SHARE = 0.02


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    *,
    target_bytes: int | None = None,
    n_shards: int | None = None,
    group: str = "doc_id",
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row number within the shard by ``doc_id``.

    Args:
        df: metadata with ``doc_id`` and ``size`` in bytes. Input columns are preserved unless an
            output column has the same name. Exclude the text; see :func:`write_shards`.
        dimensions: the columns to split on. Numeric columns are min-max scaled; other types are
            treated as categorical and hashed. Null, NaN and infinities are treated as the minimum.
        target_bytes: the approximate size of each shard. Mutually exclusive with ``n_shards``.
        n_shards: the number of leaves. A node with an odd leaf count is split proportionally.
        group: rows with the same value in this column are co-located, based on the group's minimum
            metadata. Oversized groups are split into adjacent pieces to keep shards balanced.

    All rows are retained, including duplicates and null ids. A null size counts as 0. Ties at a
    median are broken by a hash of the group. With fewer groups than shards, some shards are empty.
    """
    if (target_bytes is None) == (n_shards is None):
        raise ValueError("Give either target_bytes or n_shards.")
    coordinates_df = materialize(
        df.select(
            F.struct("*").alias("row"),
            "doc_id",
            F.xxhash64(group).alias("group"),
            F.zeroifnull("size").cast("long").alias("weight"),
            F.array(*(_coordinate(df, name) for name in dimensions)).alias("point"),
        )
    )
    axes = range(len(dimensions))
    total_bytes, max_row_bytes, mins, maxs = coordinates_df.agg(
        F.zeroifnull(F.sum("weight")),
        F.zeroifnull(F.max("weight")),
        *(
            F.array(*(agg_fn(F.col("point")[axis]) for axis in axes))
            for agg_fn in (F.min, F.max)
        ),
    ).first()
    n_shards = n_shards or max(1, math.ceil(total_bytes / target_bytes))

    pieces_df = _split_groups(
        coordinates_df,
        max(1, max_row_bytes, WHOLE_GROUP_SHARE * total_bytes / n_shards),
    )
    scaled_cols = (
        _scaled(F.col("point")[axis], mins[axis], maxs[axis]) for axis in axes
    )
    points_df = materialize(
        pieces_df.groupBy("group", "piece", F.array(*scaled_cols).alias("point"))
        .agg(F.sum("weight").alias("weight"))
        .withColumns({"shard": F.lit(0), "n_leaves": F.lit(n_shards)})
    )
    for depth in range((n_shards - 1).bit_length()):
        points_df = materialize(_split_nodes(points_df, axes, 2**depth))

    assigned_df = pieces_df.join(
        points_df.select("group", "piece", "shard"), ["group", "piece"]
    )
    assigned_df = assigned_df.select("row", "shard", "doc_id", "number")
    ranked_df = with_preceding_aggregates(
        assigned_df, ["shard"], ["doc_id", "number"], sums={"slot": F.lit(1)}
    )
    return unwrap_struct(ranked_df, "row", "shard", "slot")


def write_shards(documents: DataFrame, assignments: DataFrame, output_dir: str) -> None:
    """Write documents to a new directory as Parquet, partitioned by ``shard``.

    ``assignments`` is the output of :func:`assign_shards`. Each task writes a range of slots, so
    large shards are written in parallel and file name order matches slot order. Rows with the same
    id, including null, are written together at their lowest (shard, slot) position.
    """
    id_col = unique_column_name(documents, "place_of")
    position_col = unique_column_name(documents, "place")
    positions_df = (
        assignments.groupBy("doc_id")
        .agg(F.min(F.struct("shard", "slot")))
        .toDF(id_col, position_col)
    )
    assigned_df = documents.join(
        positions_df, F.col("doc_id").eqNullSafe(F.col(id_col))
    )
    assigned_df = assigned_df.withColumns(
        {name: F.col(position_col)[name] for name in ("shard", "slot")}
    )
    partitioned_df = assigned_df.drop(id_col, position_col).repartitionByRange(
        "shard", "slot"
    )
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _coordinate(df: DataFrame, col_name: str) -> Column:
    if isinstance(df.schema[col_name].dataType, NumericType):
        value = F.col(col_name).cast("double")
        return F.when(F.abs(value) < math.inf, value)
    return F.when(F.isnotnull(col_name), hash_to_uniform(col_name))


def _scaled(value: Column, low: float | None, high: float | None) -> Column:
    """Min-max scale a coordinate to [0, 1]."""
    return F.lit(0.0) if low == high else F.zeroifnull((value - low) / (high - low))


def _split_groups(coordinates_df: DataFrame, piece_bytes: float) -> DataFrame:
    """Assign each row its group's ``point`` and salt groups into pieces of about ``piece_bytes``."""
    groups_df = coordinates_df.groupBy("group").agg(
        F.min("point").alias("point"),
        F.greatest(F.lit(1), F.ceil(F.sum("weight") / piece_bytes)).alias("n_pieces"),
    )
    indexed_df = coordinates_df.drop("point").withColumn(
        "number", F.monotonically_increasing_id()
    )
    salt = F.pmod(F.xxhash64(F.coalesce("doc_id", "number")), F.col("n_pieces"))
    return materialize(
        join_skewed_aggregate(indexed_df, groups_df, ["group"]).withColumn(
            "piece", salt
        )
    )


def _split_nodes(points_df: DataFrame, axes: range, max_nodes: int) -> DataFrame:
    """Split every node in two. A node covers ``n_leaves`` shards, starting at ``shard``."""
    point = F.col("point")
    n_leaves = F.col("n_leaves")
    weight = F.col("weight")
    widths = F.array(*(F.max(point[axis]) - F.min(point[axis]) for axis in axes))
    split_axis = F.array_position(widths, F.array_max(widths)).cast("int")
    nodes_df = points_df.groupBy("shard").agg(split_axis.alias("axis"))
    if max_nodes <= BROADCAST_KEYS:
        points_df = points_df.join(F.broadcast(nodes_df), "shard")
    else:
        points_df = join_skewed_aggregate(points_df, nodes_df, ["shard"])
    cumulative_df = with_preceding_aggregates(
        points_df.withColumn("value", F.element_at(point, F.col("axis"))),
        ["shard"],
        ["value", "group", "piece"],
        sums={"before": weight},
        totals={"total": weight},
    )
    n_left = F.shiftright(n_leaves, 1)
    is_right = F.col("before") + weight / 2 >= F.col("total") * (n_left / n_leaves)
    return cumulative_df.select(
        "group",
        "piece",
        "point",
        "weight",
        (F.col("shard") + F.when(is_right, n_left).otherwise(0)).alias("shard"),
        F.when(is_right, n_leaves - n_left).otherwise(n_left).alias("n_leaves"),
    )
