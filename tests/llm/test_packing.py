import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratebook.llm.packing import assemble_sequences, pack_best_fit, pack_pieces
from ratebook.llm.queries import TOKENIZER_FILE, packed_pieces
from ratebook.llm.tokens import TOKEN_ID_DTYPE, tokenize_pieces
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)

LENGTHS_SCHEMA = "doc_id long, length long"


def tokenizer_path(filename=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def expected_pieces(rows, path, capacity):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = np.array(token_ids[start : start + capacity], TOKEN_ID_DTYPE)
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def count_sequences(packed, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the count."""
    packed = packed.sort_values(["sequence_id", "offset"])
    end_offsets = packed.groupby("sequence_id").length.cumsum()
    assert (end_offsets == packed.offset + packed.length).all()
    assert end_offsets.max() <= capacity
    return packed.sequence_id.nunique()


@given(st.lists(st.integers(1, 20)))
def test_best_fit_selects_fullest_bin_that_fits(lengths):
    bin_loads = {}
    for length, bin_id, offset in zip(
        lengths, *pack_best_fit(lengths, 20), strict=True
    ):
        best_load = max(
            (load for load in bin_loads.values() if load + length <= 20), default=0
        )
        assert offset == best_load == bin_loads.get(bin_id, 0)
        bin_loads[bin_id] = offset + length


@pytest.mark.parametrize("length", [None, 0, 21])
def test_invalid_length_raises(length):
    with pytest.raises(ValueError, match="fits no sequence"):
        pack_best_fit([length], 20)


@pytest.mark.parametrize(
    "name, by_word", [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_full_text_tokenization(spark, small_steps, name, by_word):
    special_text = (
        "it's <|endoftext|>x <|ENDOFTEXT|> e\u0301 \u0301 ΟΔΟΣ J\u030c 12.5, end."
    )
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                special_text,
                "a " * 63,
                "a " * 64,
                generate_text(0, 3_000),
            ]
        )
    )
    pieces = tokenize_pieces(
        create_documents_df(spark, rows), tokenizer_path(name), 64, by_word=by_word
    )
    assert collect_sorted_rows(pieces) == list(
        expected_pieces(rows, tokenizer_path(name), 64)
    )


def test_underfilled_bins_are_merged_hierarchically(spark):
    rows = [(None if i % 5 == 0 else i % 150, 1) for i in range(200)]
    packed = pack_pieces(
        with_clashing_columns(make_df(spark, LENGTHS_SCHEMA, rows)), 1000, 10
    ).toPandas()
    assert (len(packed), count_sequences(packed, 1000)) == (200, 1)
    assert_extra_columns_preserved(packed.to_dict("records"))


def test_packing_across_many_groups_is_near_optimal(spark):
    lengths = random.Random(0).choices(range(1, 70), k=6_000)
    pieces = with_clashing_columns(
        make_df(spark, LENGTHS_SCHEMA, list(enumerate(lengths)))
    )
    packed = pack_pieces(pieces, 100, 600).toPandas()
    assert count_sequences(packed, 100) < 1.01 * sum(lengths) / 100


def test_assembled_sequences_round_trip_document_tokens(spark):
    rows = [(i, generate_text(i, 3 * i)) for i in range(20)]
    packed = pack_pieces(
        tokenize_pieces(create_documents_df(spark, rows), tokenizer_path(), 64), 64
    )
    actual = [
        (
            piece.doc_id,
            piece.piece,
            sequence.ids[4 * piece.offset :][: 4 * piece.length],
        )
        for sequence in assemble_sequences(packed).collect()
        for piece in sequence.pieces
    ]
    expected = expected_pieces(rows, tokenizer_path(), 64)
    assert sorted(actual) == [
        (doc_id, piece, ids) for doc_id, piece, *_, ids in expected
    ]


def test_handles_empty_input(no_documents):
    assert pack_pieces(tokenize_pieces(no_documents, tokenizer_path())).collect() == []


def test_query_packs_all_tokens_near_optimally(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(small_dir, "documents")
    ]
    pieces = expected_pieces(rows, tokenizer_path(), 2048)
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in pieces]
    packed = packed_pieces(spark, small_dir).toArrow()
    assert collect_sorted_rows(
        packed, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    assert (
        count_sequences(packed.to_pandas(), 2048)
        < sum(piece[3] for piece in expected) / 2048 + 2
    )
