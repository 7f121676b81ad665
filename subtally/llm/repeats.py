"""Remove duplicate text spans from a corpus by hashing lines or paragraphs.

Quoted passages rarely align with line boundaries, so fixed-length word windows (passages) are also
deduplication units. Storing a digest per passage would take several times the size of the corpus.
Winnowing (Schleimer, Wilkerson and Aiken, 2003) avoids that: a passage's anchor is its half-length
n-gram with the minimum hash, and adjacent passages with the same anchor are hashed as one anchored
span. Identical passages have identical anchors, so individual passages only need to be compared
where different spans share an anchor, which happens at the boundaries of a quote.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    least,
    lit,
    sort_array,
    struct,
)

from subtally.llm.frames import growing, materialize, prepare_docs
from subtally.llm.words import Words, rebatch_by_bytes, concat_ranges, mix64
from subtally.operators.skew import join_dimension

# Minimum number of newlines between two words that marks a unit boundary.
NEWLINES_BY_UNIT = {"line": 1, "paragraph": 2}

# A unit covers ``size`` words from index ``word``. For anchored spans, ``high`` is the anchor hash.
UNITS_SCHEMA = "rank double, doc_id long, word int, size int, high long, low long"

SPAN_TYPE = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("first_doc_id", pa.int64())]
)
RESULT_SCHEMA = (
    "doc_id long, text string, n_removed_chars long, "
    "removed array<struct<start: int, end: int, first_doc_id: long>>"
)


def remove_repeats(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 20,
    passage_words: int | None = 50,
    rank: Column | None = None,
) -> DataFrame:
    """Deduplicate text units across ``docs`` (``doc_id``, ``text``), keeping the first occurrence.

    A unit is a ``"line"`` or ``"paragraph"`` of at least ``min_words`` words; shorter ones, such as
    headings, can legitimately repeat. Unless ``passage_words`` is None, every window of that many
    words is also a unit. Units are compared by a 128-bit digest that ignores case and whitespace.
    The first occurrence is the one with the lowest numeric ``rank`` (nulls last), with ties broken
    by document id and then by position.

    Returns ``doc_id``, the remaining ``text``, ``n_removed_chars`` and the ``removed`` spans. Each
    span has ``start`` and ``end`` (exclusive) code point offsets into the original text, and the
    ``first_doc_id`` where its leading unit first occurs. Text outside these spans is unchanged.

    Null text is returned as an empty string. Rows with a null id are dropped and the rest are
    deduplicated by id. A unit that overlaps its own first occurrence is kept. Other columns are
    ignored.
    """
    if (
        unit not in NEWLINES_BY_UNIT
        or min_words < 1
        or (passage_words is not None and passage_words < 4)
    ):
        raise ValueError(
            "the unit must be a line or paragraph, and a passage needs four words"
        )
    rank = (
        lit(0.0) if rank is None else coalesce(rank.cast("double"), lit(float("inf")))
    )
    docs = prepare_docs(docs, rank.alias("rank"))
    units = materialize(
        _extract_units(docs, NEWLINES_BY_UNIT[unit], min_words, passage_words), "units"
    )
    duplicates = materialize(_find_duplicate_units(units, passage_words), "later-units")
    if passage_words:
        candidate_docs = docs.join(
            growing(materialize(_find_partial_duplicates(units, duplicates), "edges")),
            "doc_id",
        )
        passages = materialize(
            _extract_passages(candidate_docs, passage_words), "passages"
        )
        duplicates = duplicates.union(_find_duplicate_units(passages, passage_words))
    removals = sort_array(collect_list(struct("word", "size", "first_doc_id"))).alias(
        "cuts"
    )
    removals = materialize(duplicates.groupBy("doc_id").agg(removals), "cuts")
    return (
        docs.drop("rank")
        .join(growing(removals), "doc_id", "left")
        .mapInArrow(_apply_removals, RESULT_SCHEMA)
    )


def _find_duplicate_units(units: DataFrame, passage_words: int | None) -> DataFrame:
    """Return repeat occurrences of each digest, unless they overlap the first at passage level."""
    first_occurrences = (
        units.groupBy("high", "low")
        .agg(
            F.min(struct("rank", "doc_id", "word")).alias("first"),
            count("*").alias("count"),
        )
        .filter(col("count") > 1)
        .select("high", "low", "first.doc_id", "first.word")
        .toDF("high", "low", "first_doc_id", "first_word")
    )
    is_non_overlapping = col("word") - col("first_word") >= least(
        "size", lit(passage_words)
    )
    return (
        join_dimension(
            units,
            materialize(first_occurrences, "first-units"),
            ["high", "low"],
            spread_by="doc_id",
        )
        .filter((col("doc_id") != col("first_doc_id")) | is_non_overlapping)
        .select("doc_id", "word", "size", "first_doc_id")
    )


def _find_partial_duplicates(units: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Collect each document's spans that share an anchor but are not full duplicates."""
    anchors = units.groupBy("high").agg(
        (F.min("low") < F.max("low")).alias("is_shared")
    )
    anchors = materialize(anchors.filter("is_shared").select("high"), "shared-anchors")
    return (
        join_dimension(units, anchors, "high", spread_by="doc_id")
        .join(duplicates, ["doc_id", "word", "size"], "left_anti")
        .groupBy("doc_id")
        .agg(collect_list(struct("word", "size")).alias("stretches"))
    )


def _extract_units(
    docs: DataFrame, min_newlines: int, min_words: int, passage_words: int | None
) -> DataFrame:
    def hash_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            words = Words.of(pc.utf8_lower(batch["text"]))
            hashes = words.hashes()
            starts, sizes = _find_blocks(words, min_newlines, min_words)
            yield _build_units_batch(
                batch, words, starts, sizes, *_compute_digests(hashes, starts, sizes)
            )
            if passage_words and len(hashes) >= passage_words:
                starts, sizes, anchors = _find_anchored_spans(
                    words, hashes, passage_words
                )
                _, low = _compute_digests(hashes, starts, sizes)
                yield _build_units_batch(batch, words, starts, sizes, anchors, low)

    return docs.mapInArrow(hash_units, UNITS_SCHEMA)


def _extract_passages(docs: DataFrame, passage_words: int) -> DataFrame:
    """Expand the anchored spans in the ``stretches`` column into one unit per passage."""

    def hash_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            words, spans = Words.of(pc.utf8_lower(batch["text"])), batch["stretches"]
            word_offsets, sizes = (
                column.to_numpy() for column in spans.flatten().flatten()
            )
            doc_starts = np.repeat(
                words.first_word[:-1], pc.list_value_length(spans).to_numpy()
            )
            starts = concat_ranges(doc_starts + word_offsets, sizes - passage_words + 1)
            sizes = np.full_like(starts, passage_words)
            yield _build_units_batch(
                batch,
                words,
                starts,
                sizes,
                *_compute_digests(words.hashes(), starts, sizes)
            )

    return docs.mapInArrow(hash_passages, UNITS_SCHEMA)


def _find_blocks(
    words: Words, min_newlines: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and word count of each line or paragraph of at least ``min_words``."""
    line_ends = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    newlines_before = np.bincount(np.searchsorted(words.start, line_ends))
    boundaries = np.union1d(
        np.flatnonzero(newlines_before >= min_newlines), words.first_word
    )
    sizes = np.diff(boundaries)
    return boundaries[:-1][sizes >= min_words], sizes[sizes >= min_words]


def _find_anchored_spans(
    words: Words, hashes: np.ndarray, passage_words: int
) -> tuple[np.ndarray, ...]:
    """Return the start index, word count and anchor hash of each anchored span."""
    ngram_size = passage_words // 2
    doc_indices = words.text_of()
    bigram_cumsum = np.cumsum(mix64(hashes + mix64(np.roll(hashes, 1))))
    ngram_hashes = bigram_cumsum[ngram_size - 1 :] - bigram_cumsum[: 1 - ngram_size]
    # argmin copies the sliding window view, so process long texts in chunks to limit memory use.
    views = np.array_split(
        sliding_window_view(ngram_hashes, passage_words - ngram_size + 1),
        len(ngram_hashes) // 2**15 + 1,
    )
    anchor_offsets = np.concatenate([view.argmin(axis=1) for view in views])
    starts = np.flatnonzero(
        doc_indices[: len(anchor_offsets)] == doc_indices[passage_words - 1 :]
    )
    anchor_indices, first_indices, counts = np.unique(
        starts + anchor_offsets[starts], return_index=True, return_counts=True
    )
    return (
        starts[first_indices],
        counts + passage_words - 1,
        ngram_hashes[anchor_indices].view(np.int64),
    )


def _compute_digests(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the high and low 64-bit halves of each unit's digest."""
    view = memoryview(hashes)
    spans = map(slice, starts.tolist(), (starts + sizes).tolist())
    digests = b"".join([xxhash.xxh3_128_digest(view[span]) for span in spans])
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T


def _build_units_batch(
    batch: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    sizes: np.ndarray,
    *digest_halves: np.ndarray
) -> pa.RecordBatch:
    doc_indices = words.text_of()[starts]
    span_columns = [
        (starts - words.first_word[doc_indices]).astype(np.int32),
        sizes.astype(np.int32),
    ]
    columns = [
        batch["rank"].take(doc_indices),
        batch["doc_id"].take(doc_indices),
        *span_columns,
        *digest_halves,
    ]
    return pa.record_batch(columns, ["rank", "doc_id", "word", "size", "high", "low"])


def _apply_removals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        words = Words.of(batch["text"])
        removed_spans = [
            (
                _merge_to_char_spans(words, doc_index, removals.values)
                if removals.is_valid
                else []
            )
            for doc_index, removals in enumerate(batch["cuts"])
        ]
        deduped_texts = pa.array(
            map(_remove_spans, batch["text"].to_pylist(), removed_spans), pa.string()
        )
        n_removed_chars = pc.subtract(
            pc.utf8_length(batch["text"]), pc.utf8_length(deduped_texts)
        ).cast(pa.int64())
        columns = [
            batch["doc_id"],
            deduped_texts,
            n_removed_chars,
            pa.array(removed_spans, pa.list_(SPAN_TYPE)),
        ]
        yield pa.record_batch(columns, ["doc_id", "text", "n_removed_chars", "removed"])


def _merge_to_char_spans(
    words: Words, doc_index: int, removals: pa.StructArray
) -> list[tuple[int, int, int]]:
    """Merge overlaps in a document's sorted word spans and convert them to code point offsets."""
    word_offsets, sizes, first_doc_ids = (
        column.to_numpy() for column in removals.flatten()
    )
    first_words = words.first_word[doc_index] + word_offsets
    last_words = np.maximum.accumulate(first_words + sizes - 1)
    is_span_start = np.append(True, first_words[1:] > last_words[:-1])
    doc_start, doc_end = words.text_start[doc_index : doc_index + 2]
    byte_offsets = (
        np.array(
            [
                words.start[first_words[is_span_start]],
                words.end[last_words[np.roll(is_span_start, -1)]],
            ]
        )
        - doc_start
    )
    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.data[doc_start:doc_end], np.uint8) >> 6 == 2
    )
    return list(
        zip(
            *(byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)),
            first_doc_ids[is_span_start]
        )
    )


def _remove_spans(text: str, spans: list[tuple[int, int, int]]) -> str:
    boundaries = [
        0,
        *(offset for start, end, _ in spans for offset in (start, end)),
        len(text),
    ]
    return "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
