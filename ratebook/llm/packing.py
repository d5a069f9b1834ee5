"""Pack document pieces into sequences using hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with
best-fit-decreasing. Nearly full bins are final. Underfull bins are promoted to the next round as
single items and packed with those from several other groups, until only one group remains.
"""

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.frames import checkpoint_and_clean_shuffles, unwrap_struct

# The number of groups merged into one per round, and the fill ratio at which a bin is final.
FAN_IN = 8
NEARLY_FULL_RATIO = 0.995

PLACEMENT_SCHEMA = "item long, bin long, offset long, promoted_length long"

# A bin id is the group id followed by this many bits for the bin's index within the group.
BIN_BITS = 32


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, items_per_group: int = 50_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packed contiguously from 0.

    ``pieces`` has ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length
    is an error. Input columns are preserved unless an output column has the same name. Every row
    is placed separately, including duplicates and rows with a null id. Ties are broken by a hash
    of the id, so the sequences do not depend on how the input is partitioned.
    """
    # Checkpointing fixes the row order, so the generated ids are stable across reads.
    rows = checkpoint_and_clean_shuffles(pieces.select(F.struct("*").alias("row")))
    rows = rows.withColumn("item", F.monotonically_increasing_id())
    piece_hash = F.xxhash64(F.coalesce("row.doc_id", "item"), "row.piece")
    length = F.col("row.length").cast("long")
    items = checkpoint_and_clean_shuffles(
        rows.select("item", length.alias("length"), piece_hash.alias("draw"))
    )

    n_groups = 1 + items.count() // items_per_group
    first_group_id = 0
    rounds = []
    items = items.withColumn("group", F.pmod("draw", F.lit(n_groups)))
    while n_groups > 1:
        rounds.append(
            _pack_groups(
                items, capacity, first_group_id, max(1, items_per_group // FAN_IN)
            )
        )
        parent_group = F.floor(
            (F.shiftright("bin", BIN_BITS) - first_group_id) / FAN_IN
        )
        promoted = rounds[-1].filter(F.isnotnull("promoted_length"))
        items = promoted.select("bin", "promoted_length", "bin", parent_group).toDF(
            *items.columns
        )
        n_groups, first_group_id = -(-n_groups // FAN_IN), first_group_id + n_groups

    placements = _pack_groups(items, capacity, first_group_id, 0).select(
        "item", "bin", "offset"
    )
    for prev_round in reversed(rounds):
        placements = prev_round.join(
            placements.toDF("bin", "outer_bin", "outer_offset"), "bin", "left"
        ).select(
            "item",
            F.coalesce("outer_bin", "bin").alias("bin"),
            (F.zeroifnull("outer_offset") + F.col("offset")).alias("offset"),
        )
    packed = rows.join(placements.withColumnRenamed("bin", "sequence_id"), "item")
    return unwrap_struct(packed, "row", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build each sequence's ``length``, ordered ``ids`` and document boundaries (``pieces``)."""
    ordered = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), ordered.alias("pieces")
    )
    return sequences.withColumns(
        {
            "ids": F.aggregate(
                "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
            ),
            "pieces": F.transform("pieces", lambda piece: piece.dropFields("ids")),
        }
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item to the fullest bin that fits it, and return each item's bin and offset."""
    bins, offsets, n_bins = [], [], 0
    bins_by_free_space: dict[int, list[int]] = {}
    sorted_free_space: list[int] = []
    for length in lengths:
        if length is None or not 0 < length <= capacity:
            raise ValueError(
                f"A piece of length {length} fits no sequence of {capacity}."
            )
        index = bisect_left(sorted_free_space, length)
        if index == len(sorted_free_space):
            bin_id = n_bins
            free_space = capacity
            n_bins = n_bins + 1
        else:
            free_space = sorted_free_space[index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del sorted_free_space[index]
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bucket = bins_by_free_space.setdefault(free_space - length, [])
        if not bucket:
            insort(sorted_free_space, free_space - length)
        bucket.append(bin_id)
    return bins, offsets


def _pack_groups(
    items: DataFrame, capacity: int, first_group_id: int, max_promoted: int
) -> DataFrame:
    """Pack each group independently and return rows matching ``PLACEMENT_SCHEMA``.

    The first item of a promoted bin stores the bin's total length in ``promoted_length``. Only the
    emptiest bins are promoted, so group sizes do not grow between rounds. This costs little packing
    efficiency: best-fit leaves at most one bin half empty, so few bins can be merged.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        tie_breakers = [("draw", "ascending"), ("item", "ascending")]
        group = group.sort_by([("length", "descending"), *tie_breakers])
        bins, offsets = map(
            np.array, pack_best_fit(group["length"].to_pylist(), capacity)
        )
        bin_lengths = np.bincount(bins, group["length"].to_numpy()).astype(np.int64)
        is_promoted = bin_lengths < NEARLY_FULL_RATIO * capacity
        is_promoted[np.argsort(bin_lengths, kind="stable")[max_promoted:]] = False
        group_id = first_group_id + group["group"][0].as_py()
        return pa.table(
            {
                "item": group["item"],
                "bin": (group_id << BIN_BITS) + bins,
                "offset": offsets,
                "promoted_length": pa.array(
                    bin_lengths[bins], mask=~is_promoted[bins] | (offsets > 0)
                ),
            }
        )

    return checkpoint_and_clean_shuffles(
        items.groupBy("group").applyInArrow(pack_group, PLACEMENT_SCHEMA)
    )
