"""Remove exact and near-duplicate lines by edit distance. All processing runs in the JVM.

Candidate pairs are generated as in Pass-Join (Li, Deng, Wang and Feng, 2011): if a line is split
into k + 1 segments, k edits leave at least one segment intact and close to its original position.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_position,
    bit_count,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    equal_null,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    min_by,
    nvl2,
    octet_length,
    overlay,
    posexplode,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    stack,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from subtally.llm.edit_distance import banded_distance
from subtally.llm.frames import nested_literal, growing, materialize, prepare_docs
from subtally.operators.identity import find_connected_components
from subtally.operators.skew import join_dimension
from subtally.session import get_shuffle_partitions

# Up to this bucket size, pairwise comparison is cheaper than further indexing.
SMALL_BUCKET = 64

TRIM_CHARS = " \t\r"

PROBES_SCHEMA = "array<struct<edits: int, shorter_by: int, segment: int, shift: int>>"
REMOVED_LINES_SCHEMA = "array<struct<line: int, kept_doc_id: long, kept_line: int>>"


class EditTolerance(NamedTuple):
    """Allow one edit per ``chars_per_edit`` characters of the shorter line, up to ``max_edits``."""

    max_edits: int = 2
    chars_per_edit: int = 20

    def edits(self, length: Column) -> Column:
        return least(floor(length / self.chars_per_edit), lit(self.max_edits)).cast(
            "int"
        )

    def probes(self) -> list[dict[str, int]]:
        """List the offsets to probe for each segment of a line ``shorter_by`` characters shorter.

        At least one intact segment is preceded by no more edits than segments, and likewise
        followed, so only a few values of ``shift`` need to be checked.
        """
        return [
            {
                "edits": edits,
                "shorter_by": shorter_by,
                "segment": segment,
                "shift": shift,
            }
            for edits in range(1, self.max_edits + 1)
            for shorter_by in range(edits + 1)
            for segment in range(edits + 1)
            for shift in range(-segment, segment + 1)
            if abs(shorter_by - shift) <= edits - segment
        ]


def dedup_lines(
    docs: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Keep one line per cluster of exact or near duplicates in ``docs`` (``doc_id``, ``text``).

    Lines are trimmed before comparison and identified by a 64-bit digest. Near duplicates are
    clustered transitively, and each cluster keeps the line with the lowest id and line number.

    Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed``, ``n_links`` (the number
    of distinct near duplicates per line, summed over the document) and ``removed``: each removed
    ``line`` (0-based), with the ``kept_doc_id`` and ``kept_line`` that identify its cluster.

    Blank lines are always kept, and null text is returned as an empty string. Rows with a null id
    are dropped and the rest are deduplicated by id. Other columns are ignored.
    """
    docs = prepare_docs(docs)
    occurrences = materialize(_explode_lines(docs).drop("content"), "line-places")
    edges = materialize(
        find_similar_line_pairs(_explode_lines(docs), tolerance), "line-links"
    )
    clusters = materialize(_cluster_lines(occurrences, edges), "line-classes")

    is_canonical = (col("doc_id") == col("kept_doc_id")) & (
        col("line") == col("kept_line")
    )
    removed_lines = collect_list(
        when(~is_canonical, struct("line", "kept_doc_id", "kept_line"))
    )
    removals = (
        join_dimension(occurrences, clusters, "digest", spread_by="doc_id")
        .groupBy("doc_id")
        .agg(
            F.sum("n_links").alias("n_links"),
            sort_array(removed_lines).alias("removed"),
        )
    )
    annotated_docs = docs.join(
        growing(materialize(removals, "line-verdicts")), "doc_id", "left"
    ).select(
        "doc_id",
        split("text", "\n").alias("lines"),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("removed", array().cast(REMOVED_LINES_SCHEMA)).alias("removed"),
    )
    kept_indices = array_except(
        sequence(lit(0), size("lines") - 1), col("removed.line")
    )
    return annotated_docs.select(
        "doc_id",
        array_join(
            transform(kept_indices, lambda line: get("lines", line)), "\n"
        ).alias("text"),
        size("lines").alias("n_lines"),
        size("removed").alias("n_removed"),
        "n_links",
        "removed",
    )


def find_similar_line_pairs(lines: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Return each pair of distinct, similar ``lines`` once, as ``digest``, ``other``, ``distance``.

    ``lines`` has ``doc_id``, ``content`` and its ``digest``. Thousands of templated lines can share
    a segment, so lines with any segment match are re-indexed under more selective keys. Buckets
    that are still oversized are matched on deletion variants instead. This bounds the work per
    line by its length, regardless of corpus size, without missing any pair.
    """
    suspects = materialize(
        _with_sketches(_find_candidate_lines(lines, tolerance), tolerance), "suspects"
    )
    probes = (
        _explode_probes(suspects, tolerance)
        .select("*", posexplode("traces").alias("group", "trace"))
        .withColumn("key", xxhash64("key", "group", "trace"))
        .select("key", "digest", "parity", "length", "edits", "is_segment")
    )
    probes, index = _uncrowded(materialize(probes, "fine-probes"), suspects, tolerance)
    index = index.toDF("key", "other", "other_parity", "other_length", "edits")
    length_diff = col("length") - col("other_length")
    candidates = (
        join_dimension(probes.drop("edits"), index, "key", spread_by="digest")
        .filter((length_diff > 0) | (length_diff == 0) & (col("digest") < col("other")))
        .filter(
            bit_count(col("parity").bitwiseXOR(col("other_parity"))) <= 4 * col("edits")
        )
        .select("digest", "other", "edits")
        .distinct()
    )
    pairs = materialize(candidates, "line-candidates")
    contents = suspects.select("digest", "content")
    pairs = join_dimension(pairs, contents, "digest", spread_by="other")
    pairs = join_dimension(
        pairs, contents.toDF("other", "other_content"), "other", spread_by="digest"
    )
    distance = banded_distance(
        col("content"), col("other_content"), tolerance.max_edits
    )
    scored_pairs = materialize(
        pairs.select("digest", "other", "edits", distance.alias("distance")), "pairs"
    )
    return scored_pairs.filter(col("distance") <= col("edits")).drop("edits")


def _explode_lines(docs: DataFrame) -> DataFrame:
    lines = docs.select(
        "doc_id", posexplode(split("text", "\n")).alias("line", "content")
    )
    return (
        lines.withColumn("content", _trim_line(col("content")))
        .filter(col("content") != "")
        .withColumn("digest", xxhash64("content"))
    )


def _trim_line(line: Column) -> Column:
    """Trim a line only if it is padded, because Spark decodes the whole string to trim it."""
    is_padded = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in TRIM_CHARS)
    )
    return when(is_padded, btrim(line, lit(TRIM_CHARS))).otherwise(line)


def _explode_probes(lines: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Return one row per probe substring, with ``is_segment`` flagging the line's own segments."""
    length = col("length") - col("shorter_by")
    start, end = (
        (length * segment / (col("edits") + 1)).cast("int")
        for segment in (col("segment").cast("long"), col("segment").cast("long") + 1)
    )
    # ASCII lines can be sliced by byte offset, which avoids scanning the preceding characters.
    is_ascii = col("length") == octet_length("content")
    keys = (
        xxhash64(
            length,
            "segment",
            substring(col_name, start + col("shift") + 1, end - start),
        )
        for col_name in ("bytes", "content")
    )
    return (
        lines.withColumn("length", F.length("content"))
        .withColumn("bytes", when(is_ascii, col("content").cast("binary")))
        .select("*", inline(nested_literal(tolerance.probes(), PROBES_SCHEMA)))
        .filter(col("edits") == tolerance.edits(length))
        .withColumn("key", nvl2("bytes", *keys))
        .withColumn("is_segment", (col("shorter_by") == 0) & (col("shift") == 0))
    )


def _find_candidate_lines(lines: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Return the distinct lines on either side of a match between a probe and another's segment.

    Each line is read from a single document, so copies of a frequent line do not cause skew.
    """
    probes = _explode_probes(lines, tolerance).select(
        "doc_id", "digest", "key", "is_segment"
    )
    probes = materialize(probes, "probes")
    owner_aggs = [
        F.min("digest").alias("owner"),
        min_by("doc_id", "digest").alias("owner_doc_id"),
    ]
    index = probes.filter("is_segment").groupBy("key").agg(*owner_aggs)
    both_sides = stack(lit(2), "digest", "doc_id", "owner", "owner_doc_id")
    matches = (
        join_dimension(probes, growing(index), "key", spread_by="doc_id")
        .filter(col("digest") != col("owner"))
        .select(both_sides.alias("digest", "doc_id"))
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    matched_lines = lines.join(
        growing(materialize(matches, "lines-met")), ["digest", "doc_id"], "left_semi"
    )
    return matched_lines.select("digest", "content").distinct()


def _with_sketches(lines: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Add two sketches that prune most candidate pairs with no false negatives.

    An edit affects at most two characters. With the alphabet split into more groups than the edits
    can affect, near duplicates have an identical subsequence in at least one group, so they share
    one of their ``traces``. An edit also changes at most four character bigrams, and therefore at
    most four bits of ``parity``.
    """
    num_groups = 2 * tolerance.max_edits + 1
    codes = col("codes")

    def hash_subsequence(group: int) -> Column:
        return xxhash64(F.filter(codes, lambda code: code % num_groups == group))

    def flip_bit(parity: Column, bigram_hash: Column) -> Column:
        return parity.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("long"), bigram_hash)
        )

    bigram_hashes = transform(codes, lambda code, i: F.hash(code, get(codes, i + 1)))
    return lines.withColumn("codes", transform(split("content", ""), F.ascii)).select(
        "digest",
        "content",
        array(*map(hash_subsequence, range(num_groups))).alias("traces"),
        aggregate(bigram_hashes, lit(0).cast("long"), flip_bit).alias("parity"),
    )


def _uncrowded(
    probes: DataFrame, suspects: DataFrame, tolerance: EditTolerance
) -> tuple[DataFrame, DataFrame]:
    """Return the probes and their index, replacing oversized buckets with deletion keys."""
    probes, index = probes.drop("is_segment"), probes.filter("is_segment").drop(
        "is_segment"
    )
    large_buckets = index.groupBy("key").count().filter(col("count") > SMALL_BUCKET)
    large_buckets = materialize(large_buckets, "large-buckets")
    if large_buckets.isEmpty():
        return probes, index
    members = materialize(
        join_dimension(probes, large_buckets, "key", spread_by="digest"),
        "bucket-members",
    )
    oversized_buckets = _find_oversized_buckets(
        members.join(suspects.select("digest", "content"), "digest")
    )
    oversized_buckets = materialize(oversized_buckets, "crowded-buckets")
    affix_lengths = (
        join_dimension(members, oversized_buckets, "key", spread_by="digest")
        .groupBy("digest")
        .agg(F.min("head").alias("head"), F.min("tail").alias("tail"))
    )
    variants = _generate_deletion_keys(
        suspects.join(materialize(affix_lengths, "line-cores"), "digest"), tolerance
    )
    variants = materialize(variants.select(probes.columns), "shortened-lines")
    index = join_dimension(
        index, oversized_buckets, "key", spread_by="digest", how="left"
    )
    index = index.filter(col("head").isNull()).select(probes.columns)
    return probes.union(variants), index.union(variants)


def _find_oversized_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets whose line count exceeds the number of deletion variants per line.

    ``head`` and ``tail`` are the lengths of the bucket's common prefix and suffix. Edit distances
    depend only on the text between them, such as a number substituted into a template.
    """

    def common_prefix_length(text: Column) -> Column:
        min_chars, max_chars = (split(agg_fn(text), "") for agg_fn in (F.min, F.max))
        char_matches = array_append(zip_with(min_chars, max_chars, equal_null), False)
        return array_position(char_matches, False).cast("int") - 1

    buckets = members.groupBy("key", "count", "edits").agg(
        common_prefix_length(col("content")).alias("head"),
        common_prefix_length(reverse("content")).alias("tail"),
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
    )
    return (
        buckets.withColumn("tail", least("tail", col("shortest") - col("head")))
        .filter(
            col("count") > F.pow(col("longest") - col("head") - col("tail"), "edits")
        )
        .select("key", "head", "tail")
    )


def _generate_deletion_keys(lines: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Generate a ``key`` for each way to delete up to ``edits`` characters from a line.

    The common prefix and suffix are left intact. Near duplicates become equal once the edited
    characters are deleted from both (Bocek, Hunt and Stiller, 2007), and any lines that share a
    deletion variant are within twice the tolerance of each other.
    """
    variants = lines.repartition(
        get_shuffle_partitions(lines.sparkSession), "digest"
    ).withColumns(
        {
            "length": F.length("content"),
            "edits": tolerance.edits(F.length("content")),
            "at": col("head"),
        }
    )
    last_pos = F.length("content") - col("tail") - 1
    no_deletion = array(lit(None).cast("int"))
    after_deletion = overlay("content", lit(""), col("at") + 1, 1)
    for num_deleted in range(tolerance.max_edits):
        can_delete = (col("edits") > num_deleted) & (col("at") <= last_pos)
        positions = when(
            can_delete, concat(sequence("at", last_pos), no_deletion)
        ).otherwise(no_deletion)
        variants = variants.withColumn("at", explode(positions))
        variants = variants.withColumn("content", coalesce(after_deletion, "content"))
    return variants.withColumn("key", xxhash64("content"))


def _cluster_lines(occurrences: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each exact or near-duplicate line's degree and its cluster's first occurrence."""
    degrees = edges.select(explode(array("digest", "other")).alias("digest"))
    degrees = degrees.groupBy("digest").agg(count("*").alias("n_links"))
    components = find_connected_components(
        edges.select("digest", "other"), in_jvm=True
    ).toDF("digest", "label")
    members = (
        occurrences.groupBy("digest")
        .agg(F.min(struct("doc_id", "line")).alias("first"), count("*").alias("copies"))
        .join(components.join(degrees, "digest"), "digest", "left")
        .filter((col("copies") > 1) | col("label").isNotNull())
        .select(
            "digest", "first", "n_links", coalesce("label", "digest").alias("label")
        )
    )
    members = materialize(members, "line-members")
    canonical_lines = members.groupBy("label").agg(F.min("first").alias("kept"))
    return join_dimension(members, canonical_lines, "label", spread_by="digest").select(
        "digest",
        "n_links",
        col("kept.doc_id").alias("kept_doc_id"),
        col("kept.line").alias("kept_line"),
    )
