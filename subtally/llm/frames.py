"""DataFrame helpers shared by the LLM operators."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    from_json,
    length,
    lit,
    lower,
    make_valid_utf8,
    max_by,
    octet_length,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from subtally.session import materialise

SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch directory and clean up its shuffle files.

    The shuffle files are never read again, but Spark would keep them until the next garbage
    collection, so a multi-step job would need disk space for all of its shuffles at once.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF_KEY)
    conf.set(SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        return materialise(df, label)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF_KEY, previous_value)


def growing(df: DataFrame) -> DataFrame:
    """Add a shuffle hash hint to the smaller side of a join, for data that scales with the corpus.

    This prevents a broadcast, so a run on a sample uses the same plan as a full run. Building a
    hash table per partition also avoids sorting the larger side, which holds the text.
    """
    return df.hint("shuffle_hash")


def deduplicate_by_key(df: DataFrame, key: str, *order: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order`` values per key.

    Keys are almost always unique, so check that first: it reads one column and avoids shuffling
    the rest.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).count().filter(col("count") > 1).isEmpty():
        return df
    max_row = max_by(struct("*"), struct(*order))
    return df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def sanitize_text(column: str) -> Column:
    """Convert a text column to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def prepare_docs(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return one row per document with ``doc_id``, sanitized ``text`` and ``extra_cols``."""
    df = docs.select(col("doc_id").cast("long"), sanitize_text("text"), *extra_cols)
    return deduplicate_by_key(df, *df.columns)


def sample_docs(docs: DataFrame, max_docs: int, seed: int = 0) -> DataFrame:
    """Deterministically sample up to ``max_docs`` rows using a seeded hash of ``doc_id``."""
    return docs.orderBy(xxhash64("doc_id", lit(seed))).limit(max_docs)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Sample up to ``max_docs`` labelled documents, joined with their ``labels``."""
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    return docs.join(
        broadcast(materialize(sample_docs(matched_labels, max_docs), "labelled")),
        "doc_id",
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def nested_literal(value: object, schema: str) -> Column:
    """Build a large nested literal, sending it to the JVM in one call instead of one per element."""
    return from_json(lit(json.dumps(value)), schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return transform(array(value), body)[0]
