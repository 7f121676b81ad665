"""Detect benchmark contamination in a corpus using spaced seeds, tolerating word substitutions.

A seed is a hash of the words at the positions selected by a mask (Ma, Tromp and Li, 2002). A few
well-chosen masks guarantee that at least one seed matches, wherever the substitutions occur.
"""

from collections.abc import Iterator
from itertools import chain, combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_count,
    bit_get,
    bit_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    get,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from subtally.llm.frames import nested_literal, materialize, prepare_docs, sanitize_text
from subtally.llm.words import ALPHANUMERIC_TABLE, Words, rebatch_by_bytes, mix64
from subtally.operators.rows import union_all
from subtally.operators.skew import join_dimension

# Log2 of the maximum Bloom filter size in 64-bit cells. Below the cap, it has 8 or more per seed.
MAX_FILTER_CELL_BITS = 22

# Offsets of the three 6-bit fields of a seed that select which bits it sets in its cell.
BLOOM_BIT_SHIFTS = (24, 30, 36)

# A hit is compared directly with each benchmark passage sharing its seed, up to this many passages.
# More frequent seeds (e.g. an instruction prefix shared by many items) use a window hash lookup.
FEW_PASSAGES = 64

# Non-ASCII whitespace and punctuation.
NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"

OVERLAPS_SCHEMA = (
    "array<struct<start_word: int, end_word: int, item_id: long, substitutions: int>>"
)


class SeedConfig(NamedTuple):
    """Settings for matching ``window`` consecutive words with up to ``substitutions`` mismatches."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    @property
    def margin(self) -> int:
        """Maximum number of words by which an overlap can start before its seed."""
        return self.window - min(map(len, self.masks))

    @property
    def sizes(self) -> range:
        """Possible overlap lengths. Lengths below ``window`` are full matches of short items."""
        return range(self.window - self.margin, self.window + 1)

    def blanks(self) -> list[int]:
        """Return a bitmask for each set of word positions that may differ in an overlap."""
        bits = [1 << pos for pos in range(self.window)]
        subsets = (combinations(bits, count) for count in range(self.substitutions + 1))
        return list(map(sum, chain.from_iterable(subsets)))

    def is_lossless(self) -> bool:
        """Check whether every overlap has a matching seed, wherever its substitutions occur."""
        seed_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        return all(
            any(not seed & mismatches for seed in seed_masks)
            for mismatches in self.blanks()
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Find where ``docs`` (``doc_id``, ``text``) overlap ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters and digits, compared case-insensitively. Returns one row per document
    with ``doc_id``, ``contaminated``, ``n_overlap_words`` and ``overlaps``. Adjacent or overlapping
    windows are merged into spans with ``start_word``, ``end_word`` (exclusive), the smallest
    matching ``item_id``, and the maximum ``substitutions`` needed by any window in the span.

    Items shorter than the window must match exactly and in full. Items shorter than the contiguous
    mask are too short to count as leakage. Null text is treated as empty and never matches.
    Documents with a null id are dropped and the rest are deduplicated by id; benchmark items are
    used even if their id is null. Other columns are ignored.
    """
    if not config.is_lossless() or config.window + config.margin > 62:
        raise ValueError("the masks miss some overlaps, or the window is too long")
    docs = prepare_docs(docs)
    items = benchmark.select(col("item_id").cast("long"), sanitize_text("text"))
    item_seeds = (
        _extract_seeds(items, config)
        .groupBy("seed", col("context").alias("item_context"), "size")
        .agg(F.min("id").alias("item_id"))
    )
    item_seeds = materialize(item_seeds, "benchmark-seeds")
    hits = _extract_seeds(docs, config, _build_bloom_filter(item_seeds)).drop("size")
    hits = materialize(hits.withColumnRenamed("id", "doc_id"), "seed-hits")
    return (
        docs.select("doc_id")
        .join(
            _merge_windows(_find_matching_windows(hits, item_seeds, config)),
            "doc_id",
            "left",
        )
        .select(
            "doc_id",
            col("overlaps").isNotNull().alias("contaminated"),
            coalesce("n_overlap_words", lit(0)).alias("n_overlap_words"),
            coalesce("overlaps", array().cast(OVERLAPS_SCHEMA)).alias("overlaps"),
        )
    )


def _extract_seeds(
    texts: DataFrame, config: SeedConfig, bloom: Broadcast | None = None
) -> DataFrame:
    """Extract seeds from (id, text) rows, keeping only those that pass the optional Bloom filter.

    ``context`` holds the hashes of all words that an overlap around the seed can cover, zero-padded
    outside the text. ``size`` is the length of such an overlap.
    """
    context_offsets = np.arange(-config.margin, config.window)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            normalized = pc.replace_substring_regex(
                pc.utf8_lower(batch["text"]), NON_ASCII_SEPARATOR_PATTERN, " "
            )
            words = Words.of(normalized, ALPHANUMERIC_TABLE)
            hashes, row_ids = words.hashes(), words.text_of()
            for mask in config.masks:
                seeds = _compute_masked_hashes(hashes, mask)
                pos = (
                    np.arange(len(seeds))
                    if bloom is None
                    else _probe_bloom_filter(seeds, bloom.value)
                )
                pos = pos[row_ids[pos] == row_ids[pos + len(mask) - 1]]
                start = words.first_word[row_ids[pos]]
                end = words.first_word[row_ids[pos] + 1]
                context_pos = pos[:, None] + context_offsets
                in_bounds = (context_pos >= start[:, None]) & (
                    context_pos < end[:, None]
                )
                context = (
                    hashes.take(context_pos, mode="clip").astype(np.int32) | 1
                ) * in_bounds
                context = pa.FixedSizeListArray.from_arrays(
                    context.ravel(), len(context_offsets)
                )
                yield pa.record_batch(
                    {
                        "id": batch[0].take(row_ids[pos]),
                        "word": (pos - start).astype(np.int32),
                        "size": np.minimum(end - start, config.window).astype(np.int32),
                        "seed": seeds[pos].view(np.int64),
                        "context": context.cast(pa.list_(pa.int32())),
                    }
                )

    return texts.mapInArrow(
        extract_partition, "id long, word int, size int, seed long, context array<int>"
    )


def _compute_masked_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Compute the seed at every word position where ``mask`` fits."""
    factors = mix64(
        np.arange(len(mask), dtype=np.uint64) + 64 * int(mask, 2)
    ) | np.uint64(1)
    num_seeds = max(len(hashes) - len(mask) + 1, 0)
    offsets = (offset for offset, bit in enumerate(mask) if bit == "1")
    return sum(
        hashes[offset : offset + num_seeds] * factors[offset] for offset in offsets
    )


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    """Broadcast a size-capped Bloom filter that prunes nearly all corpus seeds before the shuffle.

    If the benchmark saturates it, more false positives reach the join but the result is unchanged.
    """
    cell_bits = min(seeds.count().bit_length() + 3, MAX_FILTER_CELL_BITS)
    bit_exprs = (
        f"shiftleft(1L, int(seed >> {shift} & 63))" for shift in BLOOM_BIT_SHIFTS
    )
    nonzero_cells = (
        seeds.groupBy(shiftrightunsigned("seed", 64 - cell_bits).alias("cell"))
        .agg(bit_or(expr(" | ".join(bit_exprs))).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(2**cell_bits, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(cells.view(np.uint64))


def _probe_bloom_filter(seeds: np.ndarray, cells: np.ndarray) -> np.ndarray:
    bits = cells[(seeds >> 65 - len(cells).bit_length()).view(np.int64)]
    indices = np.flatnonzero(bits != 0)
    for shift in BLOOM_BIT_SHIFTS:
        indices = indices[bits[indices] >> (seeds[indices] >> shift & 63) & 1 == 1]
    return indices


def _find_matching_windows(
    hits: DataFrame, item_seeds: DataFrame, config: SeedConfig
) -> DataFrame:
    """Return the distinct matching windows. Work per hit is bounded even for hot seeds."""
    hot_seeds = item_seeds.groupBy("seed").count().filter(col("count") > FEW_PASSAGES)
    hot_seeds = materialize(hot_seeds, "common-seeds")
    matches = []
    if not hot_seeds.isEmpty():
        item_seeds = join_dimension(
            item_seeds, hot_seeds, "seed", spread_by="item_context", how="left"
        )
        item_seeds = materialize(item_seeds, "counted-seeds")
        is_hot = col("count").isNotNull()
        hot_hits = join_dimension(hits, hot_seeds, "seed", spread_by="doc_id")
        matches.append(
            _match_by_hash_lookup(hot_hits, item_seeds.filter(is_hot), config)
        )
        item_seeds = item_seeds.filter(~is_hot)
    matches.append(
        _match_by_comparison(
            join_dimension(hits, item_seeds, "seed", spread_by="doc_id"), config
        )
    )
    return (
        union_all(matches)
        .groupBy(
            "doc_id", "start_word", (col("start_word") + col("size")).alias("end_word")
        )
        .agg(
            F.min("item_id").alias("item_id"),
            F.min("substitutions").alias("substitutions"),
        )
    )


def _match_by_comparison(hits: DataFrame, config: SeedConfig) -> DataFrame:
    """Compare document and item windows around each hit; keep those within the substitution limit."""
    word_pairs = [
        (get("context", pos), get("item_context", pos), lit(1 << pos).cast("long"))
        for pos in range(config.margin + config.window)
    ]
    diff_mask = sum(
        when(doc != item, bit).otherwise(0) for doc, item, bit in word_pairs
    )
    padding_mask = sum(
        when((doc == 0) | (item == 0), bit).otherwise(0)
        for doc, item, bit in word_pairs
    )
    window_mask = expr("shiftleft(shiftleft(1L, size) - 1, shift)")
    max_diffs = when(col("size") == config.window, config.substitutions).otherwise(0)
    return (
        hits.withColumns({"differing": diff_mask, "absent": padding_mask})
        .withColumn("shift", _explode_shifts(config))
        .withColumn(
            "substitutions", bit_count(window_mask.bitwiseAND(col("differing")))
        )
        .filter(
            (window_mask.bitwiseAND(col("absent")) == 0)
            & (col("substitutions") <= max_diffs)
        )
        .select("doc_id", _start_word(config), "size", "item_id", "substitutions")
    )


def _match_by_hash_lookup(
    hits: DataFrame, item_seeds: DataFrame, config: SeedConfig
) -> DataFrame:
    """Find the same windows as ``_match_by_comparison`` without generating hit-item pairs.

    Each window is hashed once per wildcard mask, omitting only the words allowed to differ. Equal
    hashes then imply an overlap, so only the smallest item id per hash needs to be kept.
    """
    words = F.slice("context", col("shift") + 1, col("size")).alias("words")
    wildcard_masks = when(
        col("size") == config.window, nested_literal(config.blanks(), "array<long>")
    )
    unmasked_words = F.filter("words", lambda _, pos: bit_get("blanks", pos) == 0)

    def hash_windows(seeds: DataFrame, *id_cols: Column | str) -> DataFrame:
        return (
            seeds.withColumn("shift", _explode_shifts(config))
            .select(*id_cols, "size", words)
            .filter(~array_contains("words", 0))
            .distinct()
            .withColumn("blanks", explode(wildcard_masks.otherwise(lit([0]))))
            .select("*", xxhash64("blanks", unmasked_words).alias("key"))
        )

    items = hash_windows(
        item_seeds.withColumnRenamed("item_context", "context"), "item_id"
    )
    items = materialize(
        items.groupBy("key").agg(F.min("item_id").alias("item_id")), "item-windows"
    )
    hits_by_size = hits.withColumn("size", explode(lit(list(config.sizes))))
    windows = hash_windows(hits_by_size, "doc_id", _start_word(config)).select(
        "key",
        "doc_id",
        "start_word",
        "size",
        bit_count("blanks").alias("substitutions"),
    )
    return join_dimension(windows, items, "key", spread_by="doc_id").drop("key")


def _explode_shifts(config: SeedConfig) -> Column:
    """Generate one row per offset in a seed's context at which an overlap can start."""
    return explode(lit(list(range(config.margin + 1))))


def _start_word(config: SeedConfig) -> Column:
    return (col("word") - config.margin + col("shift")).alias("start_word")


def _merge_windows(windows: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc_id").orderBy("start_word", "end_word")
    prev_max_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlap = struct("start_word", "end_word", "item_id", "substitutions")
    return (
        windows.withColumn("after_gap", col("start_word") > prev_max_end)
        .withColumn("overlap", count_if("after_gap").over(window_spec))
        .groupBy("doc_id", "overlap")
        .agg(
            F.min("start_word").alias("start_word"),
            F.max("end_word").alias("end_word"),
            F.min("item_id").alias("item_id"),
            F.max("substitutions").alias("substitutions"),
        )
        .groupBy("doc_id")
        .agg(
            F.sum(col("end_word") - col("start_word")).alias("n_overlap_words"),
            sort_array(collect_list(overlap)).alias("overlaps"),
        )
    )
