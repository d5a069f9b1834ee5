"""The words of many texts at once, as arrays, for use inside tasks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ratebook.llm.arrays import (
    changes,
    counts_to_offsets,
    counts_to_parent_indices,
    iter_chunk_slices,
)

# The text that a task works on at a time. Its arrays take some twenty times as much memory.
STEP_BYTES = 1024 * 1024

# A word is a run of anything but these: tab, line feed, vertical tab, form feed, return and space.
WHITE_SPACE = b"\t\n\v\f\r "

# The kind of each byte. A token is a run of bytes of one kind, and kind 0 is skipped.
WORD_BYTE_CLASSES = bytes(byte not in WHITE_SPACE for byte in range(256))
WORD_AND_SYMBOL_BYTE_CLASSES = bytes(
    0 if byte in WHITE_SPACE else 1 if byte >= 0x80 or chr(byte).isalnum() else 2
    for byte in range(256)
)


def text_sizes(texts: pa.Array) -> np.ndarray:
    """The UTF-8 bytes in each text, 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def iter_text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Slices of about ``STEP_BYTES``. A text is never cut.

    Workers live on from task to task, so what Arrow has freed is given back before and after.
    """
    pa.default_memory_pool().release_unused()
    yield from iter_chunk_slices(text_sizes(texts), STEP_BYTES)
    pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class Words:
    """The words of some texts, numbered through from the first text to the last.

    Attributes:
        data: the texts' bytes, end to end.
        text_offsets: where each text starts in ``data``, and where the last one ends.
        counts: the number of words in each text.
        text: each word's text.
        start: where each word starts in ``data``.
        stop: where it ends.
        vocabulary: the distinct words.
        code: each word's place in ``vocabulary``.
    """

    data: bytes
    text_offsets: np.ndarray
    counts: np.ndarray
    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    vocabulary: np.ndarray
    code: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        distinct = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary), np.uint64
        )
        return distinct.view(np.int64)[self.code]

    def windows(self, length: int) -> np.ndarray:
        """The first word of every run of ``length`` words that lies within one text."""
        last = self.text[length - 1 :]
        return np.flatnonzero(self.text[: len(last)] == last)

    def covered(
        self, windows: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The first and last word of each unbroken span that some ascending windows cover."""
        opens = changes(self.text[windows])
        opens[1:] |= np.diff(windows) > length
        return windows[opens], windows[np.roll(opens, -1)] + length - 1

    def sum_by_text(self, words: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Add up integers that belong to some of the words, text by text."""
        return np.bincount(self.text[words], values, len(self.counts)).astype(np.int64)


def split_words(texts: pa.Array, kinds: bytes = WORD_BYTE_CLASSES) -> Words:
    """Split texts at white space, and wherever else the kind of byte changes. Null has no words."""
    data = b"".join(texts.cast(pa.large_binary()).drop_null().to_pylist())
    text_offsets = counts_to_offsets(text_sizes(texts))
    kind = np.frombuffer(data.translate(kinds), np.uint8)
    is_edge = np.append(changes(kind), True)
    is_edge[text_offsets] = True
    edges = np.flatnonzero(is_edge)
    buffers = [None, pa.py_buffer(edges), pa.py_buffer(data)]
    runs = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers)
    chosen = np.flatnonzero(kind[edges[:-1]] > 0)
    encoded = runs.take(chosen).dictionary_encode()
    start = edges[chosen]
    counts = np.diff(np.searchsorted(start, text_offsets))
    return Words(
        data=data,
        text_offsets=text_offsets,
        counts=counts,
        text=counts_to_parent_indices(counts),
        start=start,
        stop=edges[chosen + 1],
        vocabulary=encoded.dictionary.to_numpy(zero_copy_only=False),
        code=encoded.indices.to_numpy(),
    )
