"""Tokenize documents and split the token ids into pieces for sequence packing."""

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratebook.llm.arrays import (
    as_lists,
    list_lengths,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    iter_chunk_slices,
)
from ratebook.llm.words import text_sizes, iter_text_chunks

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Token ids are stored contiguously as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Bytes of text whose distinct words are tokenized together. Larger values reduce repeated work.
VOCABULARY_BYTES = 32 * 1024 * 1024
WORDS_PER_CALL = 500

# Inserting a space between these groups preserves token ids and lets "end." reuse the word "end".
LETTER_AND_PUNCTUATION = "([A-Za-zÀ-ÖØ-öø-ÿ])([!#$%&*,.:;?])"


def tokenize_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    eos_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``PIECES_SCHEMA`` rows. Pieces are numbered from 0, ``start`` is the token offset within
    the document, and all but the last piece are full. A null or empty text yields one piece
    containing only ``eos_id``. Rows are tokenized independently, even if their ids are null or
    duplicated. Other columns are ignored.

    ``tokenizer_file`` is a ``tokenizers`` JSON file and is only needed on the driver. Set
    ``by_word`` for a BPE tokenizer that drops whitespace, splits letters from punctuation and uses
    an end-of-word suffix. Each distinct word in a batch of texts is then tokenized once, which
    produces the same ids several times faster.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    eos_bytes = np.array([eos_id], TOKEN_ID_DTYPE).tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokenizer = Tokenizer.from_str(tokenizer_json)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            for vocab_chunk in iter_chunk_slices(
                text_sizes(batch["text"]), VOCABULARY_BYTES
            ):
                doc_ids, texts = batch[vocab_chunk].columns
                encode = (_make_word_encoder if by_word else _make_text_encoder)(
                    tokenizer, texts
                )
                for chunk in iter_text_chunks(texts):
                    token_ids = pc.binary_join_element_wise(
                        encode(chunk), eos_bytes, b""
                    )
                    yield _split_into_pieces(doc_ids[chunk], token_ids, capacity)

    texts_df = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts_df.mapInArrow(tokenize, PIECES_SCHEMA)


def _encode_text(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    """Encode one text at a time so the tokenizer uses only the task's own core."""
    [encoding] = tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)
    return np.array(encoding.ids, TOKEN_ID_DTYPE)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    return pa.array(
        [_encode_text(tokenizer, text).tobytes() for text in raw_texts], pa.binary()
    )


def _make_text_encoder(
    tokenizer: Tokenizer, texts: pa.Array
) -> Callable[[slice], pa.Array]:
    """Return a function that encodes a slice of ``texts`` as serialized token ids."""
    return lambda chunk: _encode_texts(tokenizer, texts[chunk])


def _make_word_encoder(
    tokenizer: Tokenizer, texts: pa.Array
) -> Callable[[slice], pa.Array]:
    """Return a function that encodes a slice of ``texts`` by concatenating cached per-word ids."""
    counts, word_chunks = [], []
    for chunk in iter_text_chunks(texts):
        spaced_texts = pc.replace_substring_regex(
            texts[chunk], LETTER_AND_PUNCTUATION, r"\1 \2"
        )
        words_by_text = pc.ascii_split_whitespace(spaced_texts)
        counts.append(list_lengths(words_by_text))
        word_chunks.append(words_by_text.flatten().dictionary_encode())
    words = pa.chunked_array(word_chunks).unify_dictionaries().combine_chunks()
    is_alpha = pc.utf8_is_alpha(words.dictionary)
    alpha_words = words.dictionary.filter(is_alpha)
    other_words = words.dictionary.filter(pc.invert(is_alpha))
    token_ids = pa.concat_arrays(
        [
            _encode_texts(tokenizer, other_words),
            *_encode_alphabetic_words(tokenizer, alpha_words),
        ]
    )
    token_ids = token_ids.take(pc.sort_indices(pc.sort_indices(is_alpha)))
    codes = as_lists(np.concatenate(counts), words.indices)

    def encode(chunk: slice) -> pa.Array:
        chunk_codes = codes[chunk]
        return pc.binary_join(
            as_lists(list_lengths(chunk_codes), token_ids.take(chunk_codes.flatten())),
            b"",
        )

    return encode


def _encode_alphabetic_words(
    tokenizer: Tokenizer, words: pa.Array
) -> Iterator[pa.Array]:
    """Encode alphabetic words in batches, splitting the output on end-of-word tokens."""
    vocabulary = tokenizer.get_vocab()
    suffix = tokenizer.model.end_of_word_suffix
    is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
    is_word_end[
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)]
    ] = True
    for start in range(0, len(words), WORDS_PER_CALL):
        word_batch = words[start : start + WORDS_PER_CALL].cast(pa.binary())
        token_ids = _encode_text(
            tokenizer, b" ".join(word_batch.to_numpy(zero_copy_only=False))
        )
        word_ends = np.flatnonzero(is_word_end[token_ids])
        # Every word has at least one end-of-word token, so equal counts imply exactly one per word.
        if len(word_ends) == len(word_batch):
            yield _as_binaries(np.diff(word_ends, prepend=-1), token_ids.tobytes())
        else:
            yield _encode_texts(tokenizer, word_batch)


def _as_binaries(n_tokens: np.ndarray, data: bytes) -> pa.Array:
    """Split a buffer of token ids into binary values, where value i holds ``n_tokens[i]`` ids."""
    offsets = (counts_to_offsets(n_tokens) * TOKEN_ID_DTYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(n_tokens), buffers)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.Array, capacity: int
) -> pa.RecordBatch:
    n_tokens = text_sizes(token_ids) // TOKEN_ID_DTYPE.itemsize
    n_pieces = -(-n_tokens // capacity)
    doc_indices = counts_to_parent_indices(n_pieces)
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(n_tokens[doc_indices] - piece_indices * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": _as_binaries(lengths, b"".join(token_ids.to_pylist())),
        }
    )
