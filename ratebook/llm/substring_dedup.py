"""Deduplicate passages that occur in an earlier document, using level-wise window doubling.

A window of words can occur in two documents only if all of its subwindows do, so the search starts
with short windows. Each level doubles the length of the duplicated windows and prunes the rest of
the text, until no candidates remain or the target length is reached.

To reduce shuffle volume, each doubled window is represented by its minimizer: the half-length
subwindow with the smallest fingerprint. Equal windows have equal minimizers, so no duplicate is
missed, and adjacent windows usually share a minimizer, so few records are shuffled.

Windows are compared by 64-bit fingerprints within buckets of about a million, partitioned by an
independent fingerprint. A false positive is expected about once in 10**13 windows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.arrays import (
    as_lists,
    as_struct,
    changes,
    distinct_pair_indices,
    hash_pair,
    list_lengths,
    ngram_hashes,
    counts_to_offsets,
    reduce_windows,
    counts_to_parent_indices,
    iter_chunk_slices,
)
from ratebook.llm.buckets import (
    BYTES_PER_WORD,
    PACKED_SCHEMA,
    choose_bucket_count,
    map_buckets,
    pack_records,
    forward_records,
    unpack_records,
)
from ratebook.llm.frames import (
    map_texts,
    checkpoint_and_clean_shuffles,
    unique_column_name,
    with_struct_fields,
)
from ratebook.llm.words import STEP_BYTES, WHITE_SPACE, Words, split_words, text_sizes

CANDIDATES_SCHEMA = "doc_id long, passages array<binary>"
CLEANED_SCHEMA = """
    text string, n_words long, n_removed long,
    removed_spans array<struct<first_word: long, n_words: long>>"""


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove words covered by a window that also occurs in a document with a smaller ``doc_id``.

    A window is ``window`` consecutive words, matched exactly against the original input. ``text``
    is replaced by the remaining text with its original whitespace. Adds or overwrites ``n_words``
    (before removal), ``n_removed`` and ``removed_spans``; other columns are preserved.

    All rows are retained. Text with nothing to remove is unchanged, whether null, empty or of any
    length. Repeats within a document are kept, and rows with the same id count as one document.
    Rows with a null id are excluded from matching.
    """
    candidates_df = _initial_candidates(documents)
    for _, pruned_df in iter_candidate_levels(documents, -(-window // 4), window):
        candidates_df = pruned_df
    repeats_df = _find_repeats(candidates_df, window, window)
    id_col = unique_column_name(documents, "repeats_of")
    keys_col = unique_column_name(documents, "repeats")
    joined_df = documents.join(
        repeats_df.toDF(id_col, keys_col), F.col("doc_id") == F.col(id_col), "left"
    )
    cleaned = map_texts(
        partial(_remove_repeated_windows, window=window),
        CLEANED_SCHEMA,
        "text",
        keys_col,
    )
    return with_struct_fields(joined_df, cleaned).drop(id_col, keys_col)


def iter_candidate_levels(
    documents: DataFrame, initial_length: int, max_length: int | None = None
) -> Iterator[tuple[int, DataFrame]]:
    """Double the window length until no candidates remain or ``max_length`` is reached.

    Yields each length with a ``CANDIDATES_SCHEMA`` DataFrame whose passages contain every window
    of that length that occurs in at least two documents.
    """
    length = initial_length
    candidates_df = _initial_candidates(documents)
    while (max_length is None or length < max_length) and not candidates_df.isEmpty():
        doubled = min(2 * length, max_length or 2 * length)
        matched_df = candidates_df.join(
            _find_repeats(candidates_df, length, doubled), "doc_id"
        )
        extend_fn = partial(_extend_candidates, length=length, doubled=doubled)
        length = doubled
        candidates_df = checkpoint_and_clean_shuffles(
            matched_df.mapInArrow(extend_fn, CANDIDATES_SCHEMA)
        )
        yield length, candidates_df


def _initial_candidates(documents: DataFrame) -> DataFrame:
    texts_df = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary")
    ).dropna()
    return texts_df.select("doc_id", F.array("text").alias("passages"))


def _find_repeats(candidates_df: DataFrame, length: int, doubled: int) -> DataFrame:
    """Return, for each ``doc_id``, the window ``keys`` that also occur in another document.

    At the last level, where ``doubled`` equals ``length``, only earlier documents count as matches.
    """
    is_last_level = length == doubled
    passage_bytes = F.aggregate(
        "passages", F.lit(0), lambda acc, passage: acc + F.length(passage)
    )
    n_words = (candidates_df.agg(F.sum(passage_bytes)).first()[0] or 0) / BYTES_PER_WORD
    n_buckets = choose_bucket_count(candidates_df, n_words * 2 / (doubled - length + 2))

    def pack_repeats(keys: np.ndarray, doc_ids: np.ndarray) -> pa.RecordBatch:
        """Find repeated keys in sorted, distinct (key, doc id) pairs and bucket them by doc id."""
        is_duplicate = ~changes(keys)
        repeat_mask = (
            is_duplicate if is_last_level else is_duplicate | np.roll(is_duplicate, -1)
        )
        return pack_records(
            "repeat",
            hash_pair(doc_ids[repeat_mask], 0) % n_buckets,
            keys[repeat_mask],
            doc_ids[repeat_mask],
        )

    def compare_within_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Find repeats in each chunk, emitting a request only for a key's earliest document.

        This prevents hot keys from skewing the buckets.
        """
        for chunk, words, row_indices in _iter_passage_chunks(batches):
            hashes = words.hashes()
            windows = words.windows(doubled)
            keys = _keys(hashes, length, doubled)[windows]
            doc_ids = chunk["doc_id"].to_numpy()[row_indices[windows]]
            indices = np.flatnonzero(changes(keys, doc_ids))
            indices = indices[distinct_pair_indices(keys[indices], doc_ids[indices])]
            yield pack_repeats(keys[indices], doc_ids[indices])
            request_indices = indices[changes(keys[indices])]
            if is_last_level:
                partition_hashes = ngram_hashes(hash_pair(hashes, 0), length)[
                    windows[request_indices]
                ]
            else:
                partition_hashes = hash_pair(keys[request_indices], 0)
            yield pack_records(
                "question",
                partition_hashes % n_buckets,
                keys[request_indices],
                doc_ids[request_indices],
            )

    def compare_across_chunks(bucket: pa.Table) -> list[pa.RecordBatch]:
        keys, doc_ids = unpack_records(bucket, "question", 2)
        indices = distinct_pair_indices(keys, doc_ids)
        return [
            pack_repeats(keys[indices], doc_ids[indices]),
            *forward_records(bucket, "repeat"),
        ]

    def group_keys_by_document(bucket: pa.Table) -> list[pa.RecordBatch]:
        keys, doc_ids = unpack_records(bucket, "repeat", 2)
        indices = distinct_pair_indices(doc_ids, keys)
        unique_doc_ids, counts = np.unique(doc_ids[indices], return_counts=True)
        return [
            pa.record_batch(
                {"doc_id": unique_doc_ids, "keys": as_lists(counts, keys[indices])}
            )
        ]

    # Sort for determinism: a retried task must build the same chunks and emit the same records.
    requests_df = candidates_df.sortWithinPartitions("doc_id").mapInArrow(
        compare_within_chunks, PACKED_SCHEMA
    )
    repeats_df = map_buckets(requests_df, n_buckets, compare_across_chunks)
    return map_buckets(
        repeats_df, n_buckets, group_keys_by_document, "doc_id long, keys array<long>"
    )


def _keys(hashes: np.ndarray, length: int, doubled: int) -> np.ndarray:
    """Return each ``doubled``-word window's minimizer: its smallest ``length``-word fingerprint."""
    return reduce_windows(
        np.minimum, ngram_hashes(hashes, length), doubled - length + 1
    )


def _iter_passage_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray]]:
    """Yield size-bounded chunks of candidate rows, with their words and each word's row index."""
    for batch in batches:
        passages = batch["passages"]
        row_indices = counts_to_parent_indices(list_lengths(passages))
        sizes = np.bincount(row_indices, text_sizes(passages.flatten()), len(batch))
        for chunk in iter_chunk_slices(sizes, STEP_BYTES):
            words = split_words(passages[chunk].flatten())
            yield batch[chunk], words, counts_to_parent_indices(
                list_lengths(passages[chunk])
            )[words.text]


def _is_in_row_list(
    keys: np.ndarray, row_indices: np.ndarray, key_lists: pa.Array
) -> np.ndarray:
    """Return a mask of the keys that appear in their row's key list."""
    counts = list_lengths(key_lists)
    lookup_hashes = hash_pair(
        key_lists.flatten().to_numpy(), counts_to_parent_indices(counts)
    )
    mask = counts[row_indices] > 0
    probe_hashes = hash_pair(keys[mask], row_indices[mask])
    mask[np.flatnonzero(mask)] = pc.is_in(probe_hashes, pa.array(lookup_hashes))
    return mask


def _extend_candidates(
    batches: Iterator[pa.RecordBatch], length: int, doubled: int
) -> Iterator[pa.RecordBatch]:
    """Keep only the text covered by ``doubled``-word windows with a repeated key."""
    for chunk, words, row_indices in _iter_passage_chunks(batches):
        windows = words.windows(doubled)
        keys = _keys(words.hashes(), length, doubled)[windows]
        first, last = words.covered(
            windows[_is_in_row_list(keys, row_indices[windows], chunk["keys"])], doubled
        )
        spans = [
            words.data[start:stop]
            for start, stop in zip(words.start[first], words.stop[last])
        ]
        counts = np.bincount(row_indices[first], minlength=len(chunk))
        passages = as_lists(counts, pa.array(spans, pa.binary()))
        yield pa.record_batch({"doc_id": chunk["doc_id"], "passages": passages})


def _remove_repeated_windows(
    texts: pa.Array, repeats: pa.Array, window: int
) -> pa.StructArray:
    """Remove windows whose fingerprints are in ``repeats``; return ``CLEANED_SCHEMA`` structs."""
    words = split_words(texts)
    windows = words.windows(window)
    keys = ngram_hashes(words.hashes(), window)[windows]
    first, last = words.covered(
        windows[_is_in_row_list(keys, words.text[windows], repeats)], window
    )
    text_indices = words.text[first]

    cleaned = texts.cast(pa.binary()).to_pylist()
    base_offsets = words.text_offsets[text_indices]
    cursors, retained_parts = {}, {}
    for i, start, stop in zip(
        text_indices, words.start[first] - base_offsets, words.stop[last] - base_offsets
    ):
        retained_parts.setdefault(i, []).append(cleaned[i][cursors.get(i, 0) : start])
        cursors[i] = stop
    for i, parts in retained_parts.items():
        parts.append(cleaned[i][cursors[i] :])
        cleaned[i] = b"".join(part.lstrip(WHITE_SPACE) for part in parts).rstrip(
            WHITE_SPACE
        )

    span_lengths = last - first + 1
    removed_spans = as_struct(
        first_word=first - counts_to_offsets(words.counts)[text_indices],
        n_words=span_lengths,
    )
    return as_struct(
        text=pa.array(cleaned, pa.binary()).view(pa.string()),
        n_words=words.counts,
        n_removed=words.sum_by_text(first, span_lengths),
        removed_spans=as_lists(
            np.bincount(text_indices, minlength=len(texts)), removed_spans
        ),
    )
