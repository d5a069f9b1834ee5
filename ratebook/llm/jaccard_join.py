"""An exact self-join of documents on the Jaccard similarity of their word n-grams.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(WWW 2008). With shingles sorted by ascending frequency, two similar sets must share a prefix
shingle. Candidate pairs go through length, positional and suffix filters before verification.

Document pairs are never shuffled. Identical sets are deduplicated first. Sets with the same anchor
(a prefix shingle) form a candidate group, or *family*, which is split into *blocks* of bounded
size. Spark joins blocks on their prefix shingles, and a task joins the sets within each resulting
block pair, or *tile*. Each set belongs to one block, so a pair is verified once, in a single tile.

A set holds a text's distinct n-grams of ``shingle_words`` words, with A-Z lowercased. A shorter
text is one shingle. A null text or one without words has an empty set, which never matches.
Shingles are compared by 56-bit hashes. Only ``doc_id`` and ``text`` are read.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.balance import BROADCAST_KEYS, join_skewed_aggregate
from ratebook.llm.arrays import (
    list_lengths,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    iter_chunk_slices,
)
from ratebook.llm.frames import checkpoint_and_clean_shuffles, unique_column_name
from ratebook.llm.shingles import (
    min_overlap,
    count_distinct_shingles,
    build_shingle_sets,
)
from ratebook.operators.components import (
    connected_components,
    local_connected_components,
    build_shared_key_edges,
)

# Target number of shingles per block, and the minimum weight of a set when sizing blocks.
BLOCK_SHINGLES = 32_768
MIN_WEIGHT = 128

# Families with more blocks than this join adjacent ones first; see ``find_near_duplicate_groups``.
CROWDED_BLOCKS = 4

# Target number of tiles per block replica. Blocks in more tiles are replicated to reduce skew.
REPLICA_TILES = 256

SUFFIX_PIECES = 8
SHINGLES_PER_VERIFICATION = 1_000_000


def find_similar_pairs(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return all pairs of distinct sets with similarity >= ``threshold``, and the exact duplicates.

    The pairs have columns ``low``, ``high`` and ``similarity``, and identify a set by its minimum
    ``doc_id``. The duplicates map every other ``doc_id`` with that set to this ``representative``.
    """
    exact_threshold = _as_fraction(threshold)
    sets = checkpoint_and_clean_shuffles(
        build_shingle_sets(documents, shingle_words, exact_threshold)
    )
    blocked_sets = _assign_blocks(_select_representatives(sets))
    pairs = _with_tile_sets(
        _tiles(blocked_sets, exact_threshold), blocked_sets
    ).mapInArrow(
        partial(_emit_similar_pairs, threshold=exact_threshold),
        "low long, high long, similarity double",
    )
    return pairs, _link_exact_duplicates(sets).toDF("doc_id", "representative")


def find_near_duplicate_groups(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's minimum id).

    Groups are the connected components of documents with a similarity of at least ``threshold``.
    Every input row is returned. Rows with a null id never match and have a null component, and rows
    that share an id share a component.

    A large family would need a quadratic number of tiles, so each of its blocks is first joined
    only with itself and the next block. The large components this finds need no further internal
    comparisons, which keeps the result exact and the cost close to linear.
    """
    exact_threshold = _as_fraction(threshold)
    sets = checkpoint_and_clean_shuffles(
        build_shingle_sets(documents, shingle_words, exact_threshold)
    )
    blocked_sets = _assign_blocks(_select_representatives(sets))
    edges = _link_exact_duplicates(sets)
    is_oversized = F.col("parts") > CROWDED_BLOCKS
    oversized_families = blocked_sets.filter(is_oversized)
    if oversized_families.count():
        initial_components = connected_components(
            _find_spanning_links(
                _build_adjacent_tiles(oversized_families),
                oversized_families,
                exact_threshold,
            )
        )
        blocked_sets = blocked_sets.filter(~is_oversized).unionByName(
            _assign_blocks(_regroup(oversized_families, initial_components))
        )
        edges = edges.union(initial_components)
    components = connected_components(
        edges.union(
            _find_spanning_links(
                _tiles(blocked_sets, exact_threshold), blocked_sets, exact_threshold
            )
        )
    )
    rows_with_id = sets.join(
        components, F.col("doc_id") == F.col("node"), "left"
    ).select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
    n_shingles = count_distinct_shingles("text", shingle_words).alias("n_shingles")
    rows_without_id = documents.filter(F.isnull("doc_id")).select(n_shingles)
    return rows_with_id.unionByName(rows_without_id, allowMissingColumns=True)


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, preserving all columns.

    Ties on id are broken by descending text. All rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(documents, threshold, shingle_words)
    duplicate_id_col = unique_column_name(documents, "later_id")
    row_number_col = unique_column_name(documents, "place")
    duplicate_ids = (
        groups.filter(F.col("doc_id") != F.col("component_id"))
        .select("doc_id")
        .toDF(duplicate_id_col)
    )
    id_window = Window.partitionBy("doc_id").orderBy(F.desc("text"))
    ranked = documents.filter(F.isnotnull("doc_id")).withColumn(
        row_number_col, F.row_number().over(id_window)
    )
    first_per_id = ranked.filter(F.col(row_number_col) == 1).drop(row_number_col)
    deduplicated = first_per_id.join(
        duplicate_ids, F.col("doc_id") == F.col(duplicate_id_col), "left_anti"
    )
    return deduplicated.union(documents.filter(F.isnull("doc_id")))


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def _candidate_group_key(key: str, is_connected: bool) -> Column:
    return F.struct(F.col(key).alias("key"), F.lit(is_connected).alias("is_linked"))


def _block(family: str = "family", part: str = "part") -> Column:
    return F.struct(F.col(family).alias("family"), F.col(part).alias("part"))


def _link_exact_duplicates(sets: DataFrame) -> DataFrame:
    edges = build_shared_key_edges(sets.filter(F.isnotnull("copy")), "doc_id", ["copy"])
    return edges.filter(F.col("low") < F.col("high"))


def _select_representatives(sets: DataFrame) -> DataFrame:
    """Deduplicate the candidate sets, keeping the minimum id of each, and assign their families."""
    set_columns = "n_shingles", "shingles", "n_prefix", "anchor", "weight"
    return (
        sets.filter(F.isnotnull("copy"))
        .withColumn("weight", F.greatest(F.size("shingles"), F.lit(MIN_WEIGHT)))
        .groupBy("copy")
        .agg(
            F.min("doc_id").alias("doc_id"),
            *(F.first(name).alias(name) for name in set_columns),
        )
        .withColumns(
            {
                "family": _candidate_group_key("anchor", False),
                "chain_part": F.lit(None).cast("double"),
            }
        )
    )


def _assign_blocks(sets: DataFrame) -> DataFrame:
    """Hash-partition each family into ``parts`` blocks and add each set's block index, ``part``."""
    n_blocks = F.least(F.count("*"), F.ceil(F.sum("weight") / BLOCK_SHINGLES))
    with_block_counts = join_skewed_aggregate(
        sets, sets.groupBy("family").agg(n_blocks.alias("parts")), ["family"]
    )
    return checkpoint_and_clean_shuffles(
        with_block_counts.withColumn(
            "part", F.pmod(F.xxhash64("doc_id"), F.col("parts"))
        )
    )


def _regroup(crowded: DataFrame, chained: DataFrame) -> DataFrame:
    """Move each component larger than a block into its own family, marked as already connected.

    ``crowded`` holds the sets of oversized families, and ``chained`` the components found by
    joining their adjacent blocks.
    """
    grouped = crowded.join(chained.toDF("doc_id", "group"), "doc_id", "left")
    grouped = checkpoint_and_clean_shuffles(
        grouped.withColumn("group", F.coalesce("group", "doc_id"))
    )
    size_flags = grouped.groupBy("group").agg(
        (F.sum("weight") > BLOCK_SHINGLES).alias("is_large")
    )
    family = F.when(F.col("is_large"), _candidate_group_key("group", True)).otherwise(
        F.col("family")
    )
    return checkpoint_and_clean_shuffles(
        join_skewed_aggregate(grouped, size_flags, ["group"])
        .withColumns({"family": family, "chain_part": F.col("part").cast("double")})
        .drop("group", "is_large", "part", "parts")
    )


def _build_adjacent_tiles(dealt: DataFrame) -> DataFrame:
    """Pair each block with itself and with the next block in its family."""
    blocks = dealt.select("family", "part").distinct()
    block_pairs = blocks.withColumn(
        "other", F.explode(F.array("part", F.col("part") + 1))
    )
    return block_pairs.select(
        _block().alias("left"), _block(part="other").alias("right")
    )


def _build_prefix_postings(dealt: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index from each prefix shingle (``key``) to the families that contain it.

    ``first`` and ``last`` bound the blocks containing the shingle, and ``size`` is the size of the
    smallest set containing it. The overlap of two sets cannot exceed either suffix starting at their
    first shared shingle, which gives ``reach``, an upper bound on the size of a matching set.
    """
    prefix = F.posexplode(F.slice("shingles", 1, "n_prefix")).alias("place", "key")
    with_counts = dealt.withColumn("n_shared", F.size("shingles").cast("long"))
    postings = with_counts.select("family", "part", "n_shingles", "n_shared", prefix)
    ratio = (1 + threshold) / threshold
    max_combined_size = F.floor(
        (F.col("n_shared") - F.col("place")) * ratio.numerator / ratio.denominator
    )
    return postings.groupBy("key", "family").agg(
        F.min("part").alias("first"),
        F.max("part").alias("last"),
        F.min("n_shingles").alias("size"),
        F.max(max_combined_size - F.col("n_shingles")).alias("reach"),
    )


def _tiles(dealt: DataFrame, threshold: Fraction) -> DataFrame:
    """Return block pairs that may share a prefix shingle, except within a connected family.

    The length and positional filters are applied here at the family level, so texts that share a
    template but differ too much to match produce no tiles, however many there are.
    """
    postings = _build_prefix_postings(dealt, threshold)
    other_postings = postings.toDF(
        "key", "other", "other_first", "other_last", "other_size", "other_reach"
    )
    family = F.col("family")
    other_family = F.col("other")
    return (
        postings.join(other_postings, "key")
        .filter(
            (family < other_family) | ((family == other_family) & ~family["is_linked"])
        )
        .filter(
            (F.col("size") <= F.col("other_reach"))
            & (F.col("other_size") <= F.col("reach"))
        )
        .select("family", "first", "last", "other", "other_first", "other_last")
        .distinct()
        .withColumn("part", F.explode(F.sequence("first", "last")))
        .withColumn("other_part", F.explode(F.sequence("other_first", "other_last")))
        .select(_block().alias("left"), _block("other", "other_part").alias("right"))
        .filter(F.col("left") <= F.col("right"))
        .distinct()
    )


def _find_skewed_blocks(tiles: DataFrame) -> DataFrame:
    """Return each ``block`` that appears in too many tiles for one task, with its replica count."""
    blocks = tiles.select(
        F.explode(F.array_distinct(F.array("left", "right"))).alias("block")
    )
    replica_counts = blocks.groupBy("block").agg(
        F.ceil(F.count("*") / REPLICA_TILES).alias("n_replicas")
    )
    skewed_blocks = checkpoint_and_clean_shuffles(
        replica_counts.filter(F.col("n_replicas") > 1)
    )
    return (
        F.broadcast(skewed_blocks)
        if skewed_blocks.count() <= BROADCAST_KEYS
        else skewed_blocks
    )


def _with_tile_sets(tiles: DataFrame, dealt: DataFrame) -> DataFrame:
    """Return each tile's ``sets``, where the first ``n_left`` are to be compared with the rest.

    An ``n_left`` of 0 marks a self-join, in which all pairs are compared.
    """
    tiles = checkpoint_and_clean_shuffles(tiles)
    skewed_blocks = _find_skewed_blocks(tiles)
    n_replicas = F.coalesce("n_replicas", F.lit(1))

    def salt_block_key(df: DataFrame, block_col: str, salt: Column) -> DataFrame:
        """Replace the block column with a salted (block, replica) join key."""
        with_replica_counts = df.join(
            skewed_blocks.toDF(block_col, "n_replicas"), block_col, "left"
        )
        salted_key = F.struct(F.col(block_col).alias("block"), "replica")
        return (
            with_replica_counts.withColumn("replica", salt)
            .withColumn(block_col, salted_key)
            .select(df.columns)
        )

    tiles = tiles.withColumn("is_pair", F.col("left") != F.col("right"))
    for side in ("left", "right"):
        tiles = salt_block_key(
            tiles, side, F.pmod(F.xxhash64("left", "right"), n_replicas)
        )
    member = F.struct(
        "doc_id", "n_shingles", "shingles", "n_prefix", "anchor", "chain_part"
    )
    members = dealt.select(_block().alias("block"), member.alias("member"))
    members = salt_block_key(
        members, "block", F.explode(F.sequence(F.lit(0), n_replicas - 1))
    )
    blocks = members.groupBy("block").agg(F.collect_list("member"))
    left_sets = F.when(F.col("is_pair"), F.col("left_sets")).otherwise(F.array())
    # Both joins reuse the partitioning of the block aggregation, so only the tiles are shuffled.
    return (
        tiles.join(blocks.toDF("left", "left_sets"), "left")
        .select("right", left_sets.alias("left_sets"))
        .join(blocks.toDF("right", "sets"), "right")
        .select(
            F.concat("left_sets", "sets").alias("sets"),
            F.size("left_sets").alias("n_left"),
        )
    )


def _find_spanning_links(
    tiles: DataFrame, dealt: DataFrame, threshold: Fraction
) -> DataFrame:
    """Reduce each tile's similar pairs to the fewest edges that preserve its components."""

    def emit_spanning_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [np.empty((2, 0), np.int64)]
            for doc_ids, pairs, _ in _join_tiles(batch, threshold):
                root_ids = doc_ids[local_connected_components(pairs, len(doc_ids))]
                edges.append(np.stack([doc_ids, root_ids])[:, doc_ids != root_ids])
            yield pa.record_batch(list(np.hstack(edges)), names=["one", "other"])

    return _with_tile_sets(tiles, dealt).mapInArrow(
        emit_spanning_edges, "one long, other long"
    )


def _emit_similar_pairs(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_ids, pairs, similarity in _join_tiles(batch, threshold):
            low, high = np.sort(doc_ids[pairs], axis=0)
            yield pa.record_batch({"low": low, "high": high, "similarity": similarity})


def _join_tiles(
    tiles: pa.RecordBatch, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tile's document ids, similar pairs (as two rows of indices) and similarities."""
    for members, n_left in zip(tiles["sets"], tiles["n_left"].to_pylist()):
        if len(members) > 1:
            tile = Tile(members.values, threshold)
            yield tile.doc_ids, *tile.verify(tile.filter(tile.candidates(n_left)))


class Tile:
    """The shingle sets of a tile, flattened into one array.

    A *match* is a pair of indices into that array, pointing to the first shingle two sets share.
    The join stages pass matches as an array of shape (2, n).
    """

    def __init__(self, sets: pa.StructArray, threshold: Fraction) -> None:
        self.threshold = threshold
        self.doc_ids, self.sizes, self.n_prefix, self.anchor, self.chain_part = (
            sets.field(name).to_numpy(zero_copy_only=False)
            for name in ("doc_id", "n_shingles", "n_prefix", "anchor", "chain_part")
        )
        counts = list_lengths(sets.field("shingles"))
        self.offsets = counts_to_offsets(counts)
        self.owner = counts_to_parent_indices(counts)
        shingles = sets.field("shingles").flatten().to_numpy()
        unique_shingles, self.rank = np.unique(shingles, return_inverse=True)
        self.n_ranks = len(unique_shingles)
        self.cell = self.owner * self.n_ranks + self.rank

    def candidates(self, n_left: int) -> np.ndarray:
        """Join on prefix shingles and return the first match of each pair still to be compared."""
        prefix = concat_ranges(self.offsets[:-1], self.n_prefix)
        prefix = prefix[np.argsort(self.rank[prefix], kind="stable")]
        run_start = np.searchsorted(self.rank[prefix], self.rank[prefix])
        n_preceding = np.arange(len(prefix)) - run_start
        left = prefix[concat_ranges(run_start, n_preceding)]
        right = np.repeat(prefix, n_preceding)

        n_sets = len(self.sizes)
        first_match = np.full(n_sets * n_sets, len(left))
        np.minimum.at(
            first_match,
            self.owner[left] * n_sets + self.owner[right],
            np.arange(len(left)),
        )
        first_match = first_match[first_match < len(left)]
        matches = np.stack([left[first_match], right[first_match]])

        x, y = self.owner[matches]
        is_eligible = (x < n_left) & (y >= n_left) if n_left else True
        were_adjacent = np.abs(self.chain_part[x] - self.chain_part[y]) <= 1
        return matches[
            :, is_eligible & ~(were_adjacent & (self.anchor[x] == self.anchor[y]))
        ]

    def filter(self, matches: np.ndarray) -> np.ndarray:
        """Return the matches that pass the length, positional and suffix filters."""
        sizes = self.sizes[self.owner[matches]]
        matches = matches[
            :, sizes.min(axis=0) >= min_overlap(sizes.max(axis=0), self.threshold)
        ]
        matches = matches[
            :, self._remaining(matches).min(axis=0) >= self._needed(matches)
        ]
        return matches[:, self._suffix_bound(matches) >= self._needed(matches)]

    def verify(self, matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute exact overlaps and return the similar pairs with their Jaccard similarities."""
        membership = np.zeros(len(self.sizes) * self.n_ranks, bool)
        membership[self.cell] = True
        pairs = self.owner[matches]
        remaining = self._remaining(matches)[1]
        overlap = np.zeros(len(remaining), np.int64)
        for chunk in iter_chunk_slices(remaining, SHINGLES_PER_VERIFICATION):
            cells = np.repeat(pairs[0, chunk] * self.n_ranks, remaining[chunk])
            cells += self.rank[concat_ranges(matches[1, chunk], remaining[chunk])]
            overlap[chunk] = np.add.reduceat(
                membership[cells], counts_to_offsets(remaining[chunk])[:-1]
            )
        similarity = overlap / (self.sizes[pairs].sum(axis=0) - overlap)
        is_similar = overlap >= self._needed(matches)
        return pairs[:, is_similar], similarity[is_similar]

    def _needed(self, matches: np.ndarray) -> np.ndarray:
        """Return the minimum overlap each pair needs to meet the similarity threshold."""
        combined_size = self.sizes[self.owner[matches]].sum(axis=0)
        return min_overlap(combined_size, self.threshold / (1 + self.threshold))

    def _remaining(self, matches: np.ndarray) -> np.ndarray:
        """Return each set's suffix length, including the matched shingle."""
        return self.offsets[self.owner[matches] + 1] - matches

    def _suffix_bound(self, matches: np.ndarray) -> np.ndarray:
        """Return an upper bound on each pair's overlap.

        Both suffixes are split at the same shingles, and each segment contributes the smaller of
        its two lengths.
        """
        left, right = matches
        segment_indices = np.arange(SUFFIX_PIECES)[:, None]
        right_splits = right + self._remaining(right) * segment_indices // SUFFIX_PIECES
        left_splits = np.searchsorted(
            self.cell, self.owner[left] * self.n_ranks + self.rank[right_splits]
        )
        ends = self.offsets[self.owner[matches] + 1]
        segment_lengths = np.diff(
            np.stack([left_splits, right_splits]), axis=1, append=ends[:, None]
        )
        return segment_lengths.min(axis=0).sum(axis=0)
