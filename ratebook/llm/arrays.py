"""Small NumPy idioms that the operators share inside their tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """For each element of some consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``range(start, start + count)`` for each start and count, end to end."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any column. The first row does."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def distinct_pair_indices(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """The position of one row of each distinct pair of values, in the order of the pairs."""
    order = np.lexsort((minor, major))
    return order[changes(major[order], minor[order])]


def iter_chunk_slices(sizes: np.ndarray, step: int) -> Iterator[slice]:
    """Cut rows into consecutive slices that are no larger than ``step`` plus their last row."""
    firsts = np.flatnonzero(changes(counts_to_offsets(sizes)[:-1] // step)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*firsts, len(sizes)]))


def reduce_windows(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    length: int,
) -> np.ndarray:
    """One value per window of ``length`` values, built by combining shorter windows in pairs."""
    reached = 1
    while reached < length:
        shift = min(reached, length - reached)
        values = combine(values[:-shift], values[shift:])
        reached += shift
    return values


def hash_pair(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of ordered pairs of 64-bit integers. The constants are those of SplitMix64."""
    mixed = left.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed += np.asarray(right, np.int64).view(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every window of ``length`` consecutive values."""
    return reduce_windows(hash_pair, hashes, length)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """The length of each list, 0 for null."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def as_lists(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Cut values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def as_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Columns of equal length as one struct column."""
    return pa.record_batch(fields).to_struct_array()
