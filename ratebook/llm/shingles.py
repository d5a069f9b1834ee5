"""Build each document's set of shingles (word n-grams), ordered by ascending document frequency.

Text is processed map-side and never shuffled. Shingles are hash-partitioned into buckets and
counted, and only those that occur in multiple documents are returned. Counts are pre-aggregated
per chunk of documents, so even a shingle that occurs in every document does not skew a bucket.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.llm.arrays import (
    as_lists,
    changes,
    distinct_pair_indices,
    hash_pair,
    ngram_hashes,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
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
from ratebook.llm.frames import map_texts
from ratebook.llm.words import split_words, iter_text_chunks

SHINGLE_SETS_SCHEMA = "doc_id long, n_shingles long, shingles array<long>, n_prefix int, anchor long, copy binary"

# A shingle stores its hash in this many low bits and its document frequency bin in the high byte.
HASH_BITS = 56


def min_overlap(sizes: np.ndarray, ratio: Fraction) -> np.ndarray:
    """Return ``ceil(sizes * ratio)`` using exact integer arithmetic."""
    return -(-sizes * ratio.numerator // ratio.denominator)


def build_shingle_sets(
    documents: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return one ``SHINGLE_SETS_SCHEMA`` row for each document with a non-null id.

    - ``n_shingles``: the number of distinct shingles in the document.
    - ``shingles``: the shingles shared with another document, sorted ascending by log2 document
      frequency bin, then by hash. Unshared shingles are omitted and would sort first. The list is
      empty if it is too short to reach the similarity threshold; the columns below are then null.
    - ``n_prefix``: how many of ``shingles`` are in the prefix, which must overlap the prefix of
      any similar set (prefix filtering).
    - ``anchor``: the first shingle in the prefix's highest frequency bin. Near-duplicates usually
      have the same anchor.
    - ``copy``: a fingerprint shared by documents with identical sets.
    """
    texts_df = documents.select(F.col("doc_id").cast("long"), "text").filter(
        F.isnotnull("doc_id")
    )
    n_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = choose_bucket_count(texts_df, n_bytes / BYTES_PER_WORD)
    # Sort for determinism: a retried task must build the same chunks and emit the same records.
    sorted_df = texts_df.sortWithinPartitions("doc_id", "text")
    indexed_df = sorted_df.withColumn("row", F.monotonically_increasing_id())
    partition_fn = partial(
        _partition_shingles, shingle_words=shingle_words, n_buckets=n_buckets
    )
    counts_df = map_buckets(
        indexed_df.mapInArrow(partition_fn, PACKED_SCHEMA), n_buckets, _count_shingles
    )
    return map_buckets(
        counts_df,
        n_buckets,
        partial(_assemble_sets, threshold=threshold),
        SHINGLE_SETS_SCHEMA,
    )


def count_distinct_shingles(text: Column | str, shingle_words: int) -> Column:
    """Count the distinct shingles in each text without a shuffle."""

    def count_per_text(texts: pa.Array) -> pa.Array:
        _, text_indices = _distinct_shingles(texts, shingle_words)
        return pa.array(np.bincount(text_indices, minlength=len(texts)))

    return map_texts(count_per_text, "long", text)


def _distinct_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, text index) pairs in sorted order."""
    words = split_words(pc.ascii_lower(texts))
    # Pad each text so that one with fewer than shingle_words words still yields a single shingle.
    n_padding = shingle_words - 1
    offsets = counts_to_offsets(words.counts + n_padding)
    padded = np.zeros(offsets[-1], np.int64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - n_padding, words.counts > 0)
    keys = ngram_hashes(padded, shingle_words)[concat_ranges(offsets[:-1], counts)] & (
        2**HASH_BITS - 1
    )
    text_indices = counts_to_parent_indices(counts)
    distinct_indices = distinct_pair_indices(keys, text_indices)
    return keys[distinct_indices], text_indices[distinct_indices]


def _partition_shingles(
    batches: Iterator[pa.RecordBatch], shingle_words: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit one count request per distinct shingle in each chunk, for its first occurrence.

    The remaining occurrences are routed to the bucket that assembles the chunk's sets.
    """
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            doc_ids, row_ids = (
                batch[name][chunk].to_numpy() for name in ("doc_id", "row")
            )
            keys, text_indices = _distinct_shingles(batch["text"][chunk], shingle_words)
            chunk_bucket = hash_pair(row_ids[:1], 1)[0] % n_buckets
            is_first = changes(keys)
            request_keys = keys[is_first]
            counts = np.diff(np.flatnonzero(is_first), append=len(keys))
            response_buckets = np.full(len(request_keys), chunk_bucket)
            yield pack_records(
                "question",
                request_keys % n_buckets,
                request_keys,
                row_ids[text_indices[is_first]],
                counts,
                response_buckets,
            )
            yield pack_records(
                "waiting",
                chunk_bucket,
                keys[~is_first],
                row_ids[text_indices[~is_first]],
            )
            yield pack_records(
                "document",
                chunk_bucket,
                row_ids,
                doc_ids,
                np.bincount(text_indices, minlength=len(row_ids)),
            )


def _count_shingles(bucket: pa.Table) -> list[pa.RecordBatch]:
    keys, row_ids, counts, response_buckets = unpack_records(bucket, "question", 4)
    shingle_indices = np.unique(keys, return_inverse=True)[1]
    doc_freqs = np.bincount(shingle_indices, counts).astype(np.int64)[shingle_indices]
    is_shared = doc_freqs > 1
    responses = pack_records(
        "answer",
        response_buckets[is_shared],
        keys[is_shared],
        row_ids[is_shared],
        doc_freqs[is_shared],
    )
    return [responses, *forward_records(bucket, "waiting", "document")]


def _shared_shingles(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a bucket's sorted (row id, shingle) pairs, with frequency bins in the high byte."""
    keys, row_ids, doc_freqs = unpack_records(bucket, "answer", 3)
    shingles = np.frexp(doc_freqs - 1)[1].astype(np.int64) << HASH_BITS | keys
    pending_keys, pending_row_ids = unpack_records(bucket, "waiting", 2)
    key_order = np.argsort(keys)
    response_indices = key_order[np.searchsorted(keys[key_order], pending_keys)]
    row_ids = np.append(row_ids, pending_row_ids)
    shingles = np.append(shingles, shingles[response_indices])
    order = np.lexsort((shingles, row_ids))
    return row_ids[order], shingles[order]


def _assemble_sets(bucket: pa.Table, threshold: Fraction) -> list[pa.RecordBatch]:
    row_ids, doc_ids, sizes = unpack_records(bucket, "document", 3)
    shingle_row_ids, shingles = _shared_shingles(bucket)
    starts = np.searchsorted(shingle_row_ids, row_ids)
    counts = np.searchsorted(shingle_row_ids, row_ids, side="right") - starts
    n_prefix = counts - min_overlap(sizes, threshold) + 1
    counts[n_prefix <= 0] = 0

    anchors = [None] * len(row_ids)
    fingerprints = [None] * len(row_ids)
    for i in np.flatnonzero(counts):
        doc_shingles = shingles[starts[i] :][: counts[i]]
        freq_bin = doc_shingles[n_prefix[i] - 1] >> HASH_BITS
        anchors[i] = doc_shingles[np.searchsorted(doc_shingles, freq_bin << HASH_BITS)]
        # A set with an unshared shingle has no exact duplicate, so make its fingerprint unique.
        suffix = b"" if counts[i] == sizes[i] else row_ids[i].tobytes()
        fingerprints[i] = xxhash.xxh3_128_digest(doc_shingles) + suffix
    columns = {
        "doc_id": doc_ids,
        "n_shingles": sizes,
        "shingles": as_lists(counts, shingles[concat_ranges(starts, counts)]),
        "n_prefix": pa.array(n_prefix, pa.int32(), mask=counts == 0),
        "anchor": pa.array(anchors, pa.int64()),
        "copy": pa.array(fingerprints, pa.binary()),
    }
    return [pa.record_batch(columns)]
