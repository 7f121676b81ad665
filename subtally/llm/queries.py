"""Run each operator with its production settings on a directory of ``<table>.parquet`` tables."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from subtally.llm.decontamination import find_contamination
from subtally.llm.frames import materialize
from subtally.llm.licenses import scan_licenses
from subtally.llm.main_text import extract_main_text
from subtally.llm.mixing import mix_domains
from subtally.llm.near_lines import dedup_lines
from subtally.llm.prefix_forest import find_nearest_neighbours
from subtally.llm.quality import score_quality
from subtally.llm.repeats import remove_repeats
from subtally.llm.simhash import find_near_duplicates
from subtally.llm.token_files import read_tokens, write_tokens
from subtally.session import new_scratch_path

log = logging.getLogger(__name__)

# Target fraction of training tokens per language.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate and number of copies in the training mix."""
    return mix_languages(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long lines and passages that already appear earlier in the corpus."""
    return remove_repeats(table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100, nearest first."""
    vectors = table(spark, data_dir, "embeddings")
    neighbours = find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 100 == 0), k=10
    )
    return materialize(neighbours, "neighbours").orderBy("query_id", "rank")


def near_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within two edits of an earlier line in the corpus."""
    return dedup_lines(table(spark, data_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document overlaps the benchmark."""
    return find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses and rights statements in each document."""
    return scan_licenses(table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicates(
        table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether to keep it for training."""
    return score_quality(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    )


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and return per-document checksums of the output."""
    return export_tokens(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(table(spark, data_dir, "pages"))


def mix_languages(docs: DataFrame) -> DataFrame:
    """Compute the sampling mix of ``docs`` that matches ``LANGUAGE_WEIGHTS``.

    The ``lang`` tags are used only to train the classifier, so a document with a missing or
    incorrect tag counts towards its detected language.
    """
    return mix_domains(
        docs, docs.select("doc_id", col("lang").alias("domain")), LANGUAGE_WEIGHTS
    )


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as token ids, read them back, and return each one's offset, length and CRC-32.

    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``; its path is logged.
    ``tokenizer_dir``, which contains ``TOKENIZER_FILE``, defaults to ``$TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_tokens(docs, output_dir, tokenizer_path, END_ID)
    log.info("wrote token ids to %s", output_dir)
    checksum = crc32("ids").alias("ids_crc32")
    return read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )
