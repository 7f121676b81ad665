"""Batch and streaming reads of input tables from a directory of Parquet files."""

import os

from pyspark.sql import DataFrame, SparkSession

from subtally.sources.schemas import SCHEMAS, conform_to_schema
from subtally.sources.storage import Storage

# Cap the micro-batch size, so that a failure during a backlog reprocesses at most one batch.
MAX_BYTES_PER_BATCH = 2**39


class FileSource:
    """A directory in which each table is a file or subdirectory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = os.fspath(folder).rstrip("/")

    def __contains__(self, name: str) -> bool:
        return Storage(self.spark, self.folder).exists(f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read only the columns in the table's declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def whole_table(self, name: str) -> DataFrame:
        """Read all columns of a table, validating and casting those in its declared schema."""
        df = self.spark.read.parquet(f"{self.folder}/{name}.parquet", mergeSchema=True)
        return conform_to_schema(df, name)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, using its declared schema."""
        if name not in self:
            raise FileNotFoundError(f"{self.folder} has no {name}.parquet")
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        # A literal path must be a directory, whereas a glob can also match a single file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
