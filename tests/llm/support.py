"""Helpers for building small synthetic test corpora."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Stop words and syllables for each synthetic language.
LANGUAGES = {
    "en": ("the of and to in", "th er on an re he ing st wh ou ly ble"),
    "de": ("der die und ein zu", "sch ung keit ver ge ü ä ß ach pf tz lich"),
    "fr": ("le la et les des", "eau é è ç oi ment elle aux eux ier que pa"),
    "es": ("el los y con por", "ción ñ í ó ll rr ado ue ez ja ga bo"),
}


def words(rng: Random, word_count: int, lang: str = "en") -> list[str]:
    stop_words, syllables = (tokens.split() for tokens in LANGUAGES[lang])
    return [
        (
            rng.choice(stop_words)
            if rng.random() < 0.25
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(word_count)
    ]


def generate_text(rng: Random, word_count: int, lang: str = "en") -> str:
    return " ".join(words(rng, word_count, lang))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples. Omitted trailing columns are null."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add non-comparable map columns whose names collide with an operator's internal columns."""
    return df.withColumns(
        dict.fromkeys(column_names.split(), create_map(lit(1), lit(2)))
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dict keyed by ID, asserting that the IDs are unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
