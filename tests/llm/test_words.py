import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ratebook.llm.arrays import ngram_hashes, reduce_windows, iter_chunk_slices
from ratebook.llm.buckets import pack_records, unpack_records
from ratebook.llm.words import split_words
from tests.llm.brute_force import word_ngrams, words_of

LONGS = st.integers(-(2**63), 2**63 - 1)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab é\n\t\x0b\x1c\u00a0🙂"), min_size=1))
def test_splits_words_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    actual = [
        (text_index, word.decode())
        for text_index, word in zip(words.text, words.vocabulary[words.code])
    ]
    assert actual == [
        (text_index, word)
        for text_index, text in enumerate(texts)
        for word in words_of(text)
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 12))
def test_ngram_hashes_match_only_for_equal_windows(values, length):
    array = np.array(values, np.int64)
    windows = word_ngrams(values, length)
    hashes = ngram_hashes(array, length).tolist()
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )
    assert reduce_windows(np.minimum, array, length).tolist() == list(map(min, windows))


@settings(deadline=None)
@given(st.lists(st.integers(0, 30)))
def test_chunks_cover_all_rows_with_bounded_size(sizes):
    chunks = [
        sizes[chunk_slice]
        for chunk_slice in iter_chunk_slices(np.array(sizes, np.int64), 10)
    ]
    assert sum(chunks, []) == sizes
    assert all(sum(chunk[:-1]) < 10 for chunk in chunks)


@settings(deadline=None)
@given(st.lists(st.tuples(st.sampled_from([0, 3, 70_000]), LONGS, LONGS)))
def test_pack_and_unpack_records_round_trip(records):
    buckets, *fields = np.array(records, np.int64).reshape(-1, 3).T
    packed = pa.Table.from_batches([pack_records("kind", buckets, buckets, *fields)])
    assert packed["bucket"].to_pylist() == sorted(set(buckets))
    assert sorted(zip(*unpack_records(packed, "kind", 3))) == sorted(records)
