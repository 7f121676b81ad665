"""Near-duplicate clustering with SimHash (Charikar, 2002), using Golay-code join keys."""

from itertools import cycle, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    format_string,
    get,
    greatest,
    inline,
    lit,
    regexp_replace,
    sequence,
    shiftright,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from subtally.llm.frames import ascii_lower, materialize, prepare_docs
from subtally.llm.golay import find_near_codewords
from subtally.operators.identity import find_connected_components
from subtally.operators.skew import join_dimension

# Bit offset and width of each fingerprint segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster ``docs`` (``doc_id``, ``text``) into connected components of near-duplicates.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``.
    Returns ``doc_id``, the ``fingerprint`` as 16 hex digits, and ``component_id``, the component's
    smallest id. Fingerprints are deduplicated before the join, so exact duplicates add no pairs.

    Null and empty texts have fingerprint zero and are linked like any other text. Rows with a null
    id are dropped and the rest are deduplicated by id. Other columns are ignored.
    """
    doc_fingerprints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct_fingerprints = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first")
    )
    distinct_fingerprints = materialize(distinct_fingerprints, "distinct-fingerprints")
    labels = find_connected_components(
        find_similar_pairs(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "label")
    members = distinct_fingerprints.join(labels, "fingerprint", "left")
    members = materialize(
        members.withColumn("label", coalesce("label", "fingerprint")), "members"
    )
    component_ids = members.groupBy("label").agg(F.min("first").alias("component_id"))
    components = join_dimension(
        members, component_ids, "label", spread_by="fingerprint"
    )
    return join_dimension(
        doc_fingerprints, components, "fingerprint", spread_by="doc_id"
    ).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute a ``fingerprint`` per ``doc_id`` as the bitwise majority of its XXH64 shingle hashes.

    A bit is set only if more than half of the hashes set it. Text is ASCII-lowercased and split on
    ASCII whitespace. A text with fewer than ``shingle_words`` words forms a single shingle.
    """
    normalized_text = regexp_replace(ascii_lower(col("text")), r"[\x09-\x0D]", " ")
    words = array_remove(split(normalized_text, " "), "")
    last_start = greatest(size("words") - shingle_words, lit(0))
    shingle = concat_ws(
        " ", *(get("words", col("at") + i) for i in range(shingle_words))
    )
    # Pack two bit counters into each sum, one in each 32-bit half of a long.
    bit_counts = [expr(f"sum(hash >> {bit} & {2**32 + 1})") for bit in range(32)]
    majority_exprs = [
        f"if(2 * (counts[{bit % 32}] >> {bit & 32} & {2**32 - 1}) > shingles, 1L << {bit}, 0)"
        for bit in range(64)
    ]
    return (
        prepare_docs(docs)
        .select("doc_id", words.alias("words"))
        .withColumn("at", explode(sequence(lit(0), last_start)))
        .withColumn("hash", when(size("words") > 0, xxhash64(shingle)).otherwise(0))
        .groupBy("doc_id")
        .agg(count("*").alias("shingles"), array(*bit_counts).alias("counts"))
        .select("doc_id", expr(" | ".join(majority_exprs)).alias("fingerprint"))
    )


def find_similar_pairs(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return all ``fingerprint`` pairs ``one < other`` within Hamming distance ``max_distance``.

    The bit errors can be allocated across the three segments in only a few ways. For each
    allocation, both sides generate join keys that match if no segment exceeds its error budget.
    Keys have about 40 bits of selectivity, and a bucket can only contain similar fingerprints.
    """
    segments = array(
        *(_extract_segment(col("fingerprint"), i) for i in range(len(SEGMENTS)))
    )
    decoded = fingerprints_df.select(
        "fingerprint", find_near_codewords(segments).alias("codewords")
    )
    decoded = materialize(decoded, "codewords")
    left = _generate_join_keys(decoded, max_distance, is_left=True).toDF(
        "one", "shares", "key"
    )
    right = (
        _generate_join_keys(decoded, max_distance, is_left=False)
        .drop("shares")
        .toDF("other", "key")
    )
    # Force a sort-merge join: Spark estimates one row per fingerprint and would broadcast a table
    # dozens of times that size.
    right = right.hint("merge")
    differing_bits = col("one").bitwiseXOR(col("other"))
    # Keep a pair only for the allocation that exactly matches its first two segment distances.
    first_matches, second_matches = (
        bit_count(_extract_segment(differing_bits, i)) == col("shares")[i]
        for i in (0, 1)
    )
    return (
        join_dimension(left, right, "key", spread_by="one")
        .filter(
            (col("one") < col("other")) & (bit_count(differing_bits) <= max_distance)
        )
        .filter(first_matches & second_matches)
        .select("one", "other")
        .distinct()
    )


def _extract_segment(fingerprint: Column, index: int) -> Column:
    bit_offset, width = SEGMENTS[index]
    return shiftright(fingerprint, bit_offset).bitwiseAND(2**width - 1).cast("int")


def _generate_join_keys(
    decoded: DataFrame, max_distance: int, is_left: bool
) -> DataFrame:
    allocations = [
        struct(
            lit(list(error_budgets)).alias("shares"),
            _segment_key_candidates(error_budgets, is_left).alias("values"),
        )
        for error_budgets in product(range(max_distance + 1), repeat=len(SEGMENTS))
        if sum(error_budgets) == max_distance
    ]
    keys = decoded.select("fingerprint", inline(array(*allocations)))
    key_columns = [f"part_{index}" for index in range(len(SEGMENTS))]
    for index, column in enumerate(key_columns):
        keys = keys.withColumn(column, explode(col("values")[index]))
    return keys.select("fingerprint", "shares", xxhash64("shares", *key_columns))


def _segment_key_candidates(error_budgets: tuple[int, ...], is_left: bool) -> Column:
    """Return the candidate join key values for each segment, given its error budget.

    With a one-bit error, only one side has to emit all nearby codewords; the other emits just its
    nearest. The sides alternate roles to keep the number of keys small on both.
    """
    emit_all_codewords = cycle((is_left, not is_left))
    candidates = []
    for index, max_errors in enumerate(error_budgets):
        codewords = col("codewords")[index]
        if max_errors == 0:
            candidates.append(array(_extract_segment(col("fingerprint"), index)))
        elif max_errors == 1:
            candidates.append(
                codewords if next(emit_all_codewords) else F.slice(codewords, 1, 1)
            )
        else:
            candidates.append(codewords if max_errors == 2 else lit([0]))
    return array(*candidates)
