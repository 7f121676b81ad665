"""NumPy utilities for splitting and hashing words in text batches, used by executor-side operators."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in batches of about this size to bound the size of intermediate arrays.
TARGET_BATCH_BYTES = 2**20

# Lookup tables that flag which byte values are part of a word.
NON_WHITESPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))


class Words(NamedTuple):
    """Word offsets into ``data``, a buffer of concatenated, newline-terminated texts.

    Text ``i`` starts at byte offset ``text_start[i]`` and word index ``first_word[i]``, and ends
    where the next text starts.
    """

    data: bytes
    text_start: np.ndarray
    first_word: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_byte_table: bytes = NON_WHITESPACE_TABLE
    ) -> "Words":
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()), "", "\n"
        )
        text_start = sizes_to_offsets(pc.binary_length(terminated_texts).to_numpy())
        data = terminated_texts.buffers()[2][: text_start[-1]].to_pybytes()
        is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
        start, end = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(data, text_start, np.searchsorted(start, text_start), start, end)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.first_word)

    def text_of(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.first_word) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing it in 8-byte blocks."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        block_counts = (self.end - self.start + 7) // 8
        block_offsets = np.repeat(self.start, block_counts) + 8 * concat_ranges(
            0, block_counts
        )
        remaining_bytes = np.repeat(self.end, block_counts) - block_offsets
        blocks = uint64_view[block_offsets] << (
            8 * np.maximum(8 - remaining_bytes, 0)
        ).astype(np.uint64)
        block_hashes = mix64(
            blocks ^ remaining_bytes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        )
        return np.add.reduceat(block_hashes, sizes_to_offsets(block_counts)[:-1])


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    size: int = TARGET_BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each holds about ``size`` bytes of a text column."""
    for batch in batches:
        yield from split_batch(batch, pc.binary_length(batch[column]).to_numpy(), size)


def split_batch(
    batch: pa.RecordBatch, row_sizes: np.ndarray, size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into non-empty slices whose ``row_sizes`` sum to about ``size``."""
    slice_ids = sizes_to_offsets(row_sizes)[:-1] // size
    _, starts, row_counts = np.unique(slice_ids, return_index=True, return_counts=True)
    return map(batch.slice, starts, row_counts)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
