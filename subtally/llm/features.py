"""Extract hashed binary features from documents for the classifiers."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from subtally.llm.words import ALPHANUMERIC_TABLE, Words, sizes_to_offsets, mix64

FEATURE_BITS = 20
FEATURE_COUNT = 2**FEATURE_BITS

BLOCK_ROWS = 500

# Character classes whose proportions in a text are used as features.
CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(CHAR_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)

# Thermometer encoding thresholds: a metric emits one feature for each threshold it reaches.
RATIO_BINS = np.array(
    [0.01, 0.02, 0.04, 0.07, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
)
SIZE_BINS = 2.0 ** np.arange(1, 20)
WORD_LENGTH_BINS = np.arange(2, 14, 0.5)


class FeatureSets(NamedTuple):
    """Sparse binary feature matrix for ``size`` documents, in coordinate (COO) format.

    Document ``row[i]`` has feature ``feature[i]``. Entries are sorted by row.
    """

    size: int
    row: np.ndarray
    feature: np.ndarray

    @classmethod
    def of(cls, size: int, *entries: tuple[np.ndarray, np.ndarray]) -> "FeatureSets":
        """Build from (row indices, 64-bit hashes) pairs, which may be unsorted or have duplicates."""
        keys = [
            rows << FEATURE_BITS | hashes.astype(np.int64) & FEATURE_COUNT - 1
            for rows, hashes in entries
        ]
        unique_keys = _sorted_unique(np.concatenate(keys))
        return cls(size, unique_keys >> FEATURE_BITS, unique_keys & FEATURE_COUNT - 1)

    @classmethod
    def in_blocks(
        cls, feature_lists: pa.ChunkedArray
    ) -> Iterator[tuple[int, "FeatureSets"]]:
        """Yield (row offset, block) pairs from a column produced by ``to_arrow``."""
        for offset in range(0, len(feature_lists), BLOCK_ROWS):
            block = feature_lists.slice(offset, BLOCK_ROWS)
            rows = np.repeat(
                np.arange(len(block)), pc.list_value_length(block).to_numpy()
            )
            yield offset, cls(len(block), rows, pc.list_flatten(block).to_numpy())

    def to_arrow(self) -> pa.Array:
        offsets = sizes_to_offsets(np.bincount(self.row, minlength=self.size))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), self.feature.astype(np.int32)
        )


def extract_content_features(texts: pa.Array) -> FeatureSets:
    """Extract unigram, character class ratio and repetition features."""
    num_docs = len(texts)
    words = Words.of(pc.utf8_lower(texts), ALPHANUMERIC_TABLE)
    rows = words.text_of()
    hashes = words.hashes()
    counts = words.counts()
    bigrams = mix64(hashes[:-1]) + hashes[1:]
    same_doc = rows[:-1] == rows[1:]
    bigram_sets = FeatureSets.of(num_docs, (rows[1:][same_doc], bigrams[same_doc]))
    adjacent_repeats = np.bincount(
        rows[1:][same_doc & (hashes[:-1] == hashes[1:])], minlength=num_docs
    )
    bigram_repeats = np.maximum(counts - 1, 0) - np.bincount(
        bigram_sets.row, minlength=num_docs
    )
    repeat_ratios = [adjacent_repeats, bigram_repeats] / np.maximum(counts, 1)
    metrics = [
        (ratio, RATIO_BINS)
        for ratio in (*repeat_ratios, *_compute_char_class_ratios(texts))
    ]
    return FeatureSets.of(num_docs, (rows, hashes), *_thermometer_encode(metrics))


def extract_page_features(texts: pa.Array, metadata: pa.Array) -> FeatureSets:
    """Extract page-level features: hashed ``metadata``, size, layout and compression ratio."""
    num_bytes = pc.binary_length(texts).to_numpy()
    num_lines = pc.count_substring(texts, "\n").to_numpy() + 1
    num_words = pc.count_substring(texts, " ").to_numpy() + num_lines
    compressor = zstandard.ZstdCompressor(level=1)
    compressed_sizes = np.array(
        [len(compressor.compress(text.as_buffer())) for text in texts]
    )
    metrics = [
        (num_bytes, SIZE_BINS),
        (num_lines, SIZE_BINS),
        (num_bytes / num_lines, SIZE_BINS),
        (pc.utf8_length(texts).to_numpy() / num_words, WORD_LENGTH_BINS),
        (compressed_sizes / np.maximum(num_bytes, 1), RATIO_BINS),
    ]
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(metadata).to_numpy())
    metadata_features = (rows, pc.list_flatten(metadata).to_numpy())
    return FeatureSets.of(len(texts), metadata_features, *_thermometer_encode(metrics))


def _compute_char_class_ratios(texts: pa.Array) -> np.ndarray:
    sizes = pc.binary_length(texts).to_numpy()
    data = b"".join(texts.cast(pa.binary()).to_pylist())
    class_ids = np.frombuffer(data.translate(BYTE_TO_CHAR_CLASS), np.uint8)
    counts = [
        np.diff(
            np.searchsorted(
                np.flatnonzero(class_ids == index + 1), sizes_to_offsets(sizes)
            )
        )
        for index in range(len(CHAR_CLASSES))
    ]
    return counts / np.maximum(sizes, 1)


def _thermometer_encode(metrics: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple]:
    entries = []
    for metric_id, (values, thresholds) in enumerate(metrics, 1):
        rows, bin_indices = np.nonzero(values[:, None] >= thresholds)
        entries.append((rows, mix64((metric_id << 8 | bin_indices).astype(np.uint64))))
    return entries


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate non-negative values. Much faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]
