"""Write a corpus as compressed token ids, and read it back.

The output folder contains ``shards``, files in the ``planes`` format whose names sort in document
order, and ``documents``, a Parquet index of each document's shard and offset. The index is written
last and acts as the shard manifest, so orphaned files from failed tasks are never read.
"""

import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from subtally.llm.frames import materialize, sanitize_text
from subtally.llm.planes import ID_BYTES, PLANE_COUNTS, PlaneReader, PlaneWriter
from subtally.llm.tokenizing import Encoder
from subtally.llm.words import TARGET_BATCH_BYTES, rebatch_by_bytes, split_batch
from subtally.operators.skew import join_dimension
from subtally.session import resolve_hadoop_path


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    planes: str = "byte",
    chunk_ids: int = 2**16,
) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) and write them to a new ``folder``, sorted by id.

    Each text is encoded in full and terminated with ``end_id``. Token ids are stored in chunks of
    ``chunk_ids``, as ``"byte"`` or ``"bit"`` planes. Each task streams one range partition to one
    shard, so ``folder`` must be accessible to all executors: a shared mount, HDFS, S3 or GCS.

    A null or empty text is encoded as just ``end_id``. Rows are not deduplicated; rows with the
    same id are ordered by a hash of their text, and null ids sort first. Empty input produces a
    folder with no shards. Other columns are ignored.
    """
    spark = docs.sparkSession
    hadoop_fs, path = resolve_hadoop_path(spark, folder)
    if hadoop_fs.exists(path):
        raise FileExistsError(f"{folder} exists already")
    plane_count = PLANE_COUNTS[planes]
    shards_uri = _resolve_shards_uri(spark, folder)
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"]
            )
        arrow_fs, root = FileSystem.from_uri(shards_uri)
        text_batches = rebatch_by_bytes(batches, size=4 * TARGET_BATCH_BYTES)
        for shard_id, shard_batches in groupby(
            text_batches, key=lambda batch: batch["shard"][0].as_py()
        ):
            filename = f"{shard_id:07d}-{uuid.uuid4().hex}.ids"
            arrow_fs.create_dir(root)
            with arrow_fs.open_output_stream(f"{root}/{filename}") as sink:
                writer = PlaneWriter(sink, chunk_ids, plane_count)
                for batch in shard_batches:
                    token_ids, end_offsets = tokenizer_broadcast.value[
                        "encoder"
                    ].encode(batch["text"])
                    token_counts = np.diff(end_offsets, prepend=0) + 1
                    start_offsets = (
                        writer.count + np.cumsum(token_counts) - token_counts
                    )
                    writer.append(np.insert(token_ids, end_offsets, end_id).tobytes())
                    columns = [
                        batch["doc_id"],
                        pa.repeat(filename, len(batch)),
                        start_offsets,
                        token_counts,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "file", "offset", "n_tokens"]
                    )
                writer.finish()

    sort_keys = ("doc_id", xxhash64("text"))
    index_df = (
        docs.select(col("doc_id").cast("long"), sanitize_text("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("shard", spark_partition_id())
        .mapInArrow(
            write_partition, "doc_id long, file string, offset long, n_tokens long"
        )
    )
    _with_start_offsets(materialize(index_df, "token-places")).write.parquet(
        f"{folder}/documents"
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tokenized documents that ``write_tokens`` wrote to ``folder``.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and the token
    ``ids`` as little-endian unsigned 32-bit integers.
    """
    shards_uri = _resolve_shards_uri(spark, folder)

    def read_token_ids(index_batch: pa.RecordBatch) -> Iterator[bytes]:
        arrow_fs, root = FileSystem.from_uri(shards_uri)
        for filename, entries in groupby(
            index_batch.to_pylist(), key=itemgetter("file")
        ):
            with arrow_fs.open_input_file(f"{root}/{filename}") as source:
                reader = PlaneReader(source)
                yield from (
                    reader.read(entry["offset"], entry["n_tokens"]) for entry in entries
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index_batch in split_batch(
                batch, batch["n_tokens"].to_numpy() * ID_BYTES, 8 * TARGET_BATCH_BYTES
            ):
                token_ids = pa.array(read_token_ids(index_batch), pa.binary())
                yield index_batch.select(["doc_id", "start", "n_tokens"]).append_column(
                    "ids", token_ids
                )

    index_df = spark.read.parquet(f"{folder}/documents")
    return index_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _with_start_offsets(index_df: DataFrame) -> DataFrame:
    """Add each document's global token offset, ``start``. The window has only one row per shard."""
    shard_sizes = index_df.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    preceding_tokens = F.sum("size").over(Window.orderBy("file")) - col("size")
    shard_offsets = materialize(
        shard_sizes.select("file", preceding_tokens.alias("before")), "token-shards"
    )
    return (
        join_dimension(index_df, shard_offsets, "file", spread_by="doc_id")
        .withColumn("start", col("before") + col("offset"))
        .select("doc_id", "start", "n_tokens", "file", "offset")
        .repartitionByRange(max(shard_offsets.count(), 1), "start")
        .sortWithinPartitions("start")
    )


def _resolve_shards_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified, Arrow-compatible URI of the shards directory."""
    hadoop_fs, path = resolve_hadoop_path(spark, f"{folder}/shards")
    return re.sub("^s3a:", "s3:", hadoop_fs.makeQualified(path).toUri().toASCIIString())
