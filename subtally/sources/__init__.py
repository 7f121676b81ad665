"""Data sources and warehouse storage."""

import os

from pyspark.sql import SparkSession

from subtally.sources.database import DatabaseSource
from subtally.sources.files import FileSource
from subtally.sources.parts import Parts, id_ranges_of, months_of, months_with
from subtally.sources.stored import StoredSource
from subtally.sources.warehouse import NotCommitted, Snapshot, Transaction, Warehouse

Source = FileSource | DatabaseSource | StoredSource

# Jobs accept either a source or its path or URL.
Location = str | Source


def open_source(
    spark: SparkSession, location: Location, published_only: bool = True
) -> Source:
    """Open a JDBC database, a warehouse or a directory of files as a source.

    By default a warehouse is read at its published snapshot. With ``published_only=False``, the
    committed stages of a run that has not built its marts yet are also visible.
    """
    if isinstance(location, Source):
        return location
    location = os.fspath(location)
    if location.startswith("jdbc:"):
        return DatabaseSource(spark, location)
    warehouse = Warehouse(spark, location)
    snapshot = warehouse.published() if published_only else warehouse.snapshot()
    return StoredSource(snapshot) if snapshot.version else FileSource(spark, location)


__all__ = [
    "DatabaseSource",
    "FileSource",
    "Location",
    "NotCommitted",
    "Parts",
    "Snapshot",
    "Source",
    "StoredSource",
    "Transaction",
    "Warehouse",
    "id_ranges_of",
    "months_of",
    "months_with",
    "open_source",
]
