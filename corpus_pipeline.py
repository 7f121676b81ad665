"""Turn raw documents into token files: filter, deduplicate, decontaminate, mix and tokenize.

Run with ``spark-submit corpus_pipeline.py TABLES OUTPUT``. ``TABLES`` is a directory containing the
Parquet tables ``documents``, ``labels`` and ``benchmark``; ``OUTPUT`` is created for the token files.

Every stage except the last returns the retained rows unchanged, with all of their columns
regardless of name. These stages drop rows with a null id, keep at most one row per id, and treat
null text as an empty string. Empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from subtally.llm.decontamination import find_contamination
from subtally.llm.frames import growing, deduplicate_by_key, materialize
from subtally.llm.quality import build_quality_expression
from subtally.llm.queries import export_tokens, mix_languages, table
from subtally.llm.simhash import find_near_duplicates
from subtally.session import build_session

# Spark config key for the token output directory. Defaults to a new scratch directory.
TOKEN_OUTPUT_CONF_KEY = "spark.subtally.tokenOutput"


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as junk or toxic. Without labels, the classifier rejects none."""
    docs = _deduplicate_docs(docs)
    return docs.filter(
        build_quality_expression(docs, table(spark, sf_dir, "labels"))["keep"]
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    docs = _deduplicate_docs(docs)
    clusters = find_near_duplicates(docs, shingle_words=3, max_distance=2)
    return _exclude_docs(docs, clusters.filter(col("doc_id") != col("component_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    docs = _deduplicate_docs(docs)
    overlaps = find_contamination(docs, table(spark, sf_dir, "benchmark"))
    return _exclude_docs(docs, overlaps.filter("contaminated"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample languages that exceed their target weight. Documents are never upsampled."""
    docs = _deduplicate_docs(docs)
    return _exclude_docs(docs, mix_languages(docs).filter(col("copies") == 0))


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row as token ids and return its file location, length and checksum."""
    return export_tokens(docs, spark.conf.get(TOKEN_OUTPUT_CONF_KEY, None))


STAGES = [
    ("quality_classifier", drop_poor_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("mix_to_target_weights", mix_to_weights),
    ("token_id_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in order, materializing each stage's output as Parquet."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _deduplicate_docs(docs: DataFrame) -> DataFrame:
    return deduplicate_by_key(docs, "doc_id", "text", "lang", "source")


def _exclude_docs(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    rejected_ids = growing(materialize(rejected_docs.select("doc_id"), "rejected"))
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    written = run(build_session(settings={TOKEN_OUTPUT_CONF_KEY: output}), tables)
    written.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()
