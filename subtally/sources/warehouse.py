"""A directory of Parquet tables with atomic multi-table commits.

Each write goes to a new folder, ``<root>/<table>/<random name>``. A commit is a single small
manifest, ``<root>/_commits/<version>.json``, that lists the folders of each table. Readers resolve
tables only through manifests, so they never see partial changes or files left by a failed job.
Table data is never overwritten or deleted.

A warehouse supports one writer at a time and any number of concurrent readers.
"""

import json
import logging
import uuid
from collections.abc import Callable, Container, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from subtally.session import new_scratch_path, setting, side_by_side
from subtally.sources.parts import MAX_OPEN_FILES, Parts
from subtally.sources.storage import Storage

log = logging.getLogger(__name__)

PARTITION_COLUMN = "_part"

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Metadata key for the version that readers are pinned to during a multi-commit change.
PUBLISHED_VERSION_KEY = "readers_version"

# Each append adds a folder. A partition that exceeds this limit is compacted into one folder.
MAX_FOLDERS_PER_PART = 32


class NotCommitted(LookupError):
    """The requested table has not been committed."""


class ConcurrentCommitError(RuntimeError):
    """Another job committed to the warehouse while this one was writing."""


class Snapshot:
    """A view of the tables as of one commit, isolated from later commits.

    ``notes`` holds commit metadata: small JSON values that jobs commit along with their tables.
    """

    def __init__(
        self, warehouse: "Warehouse", version: int, manifest: Mapping[str, Any]
    ):
        self.warehouse = warehouse
        self.version = version
        self.tables: dict[str, dict] = dict(manifest.get("tables", {}))
        self.notes: dict[str, Any] = dict(manifest.get("notes", {}))

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    @property
    def holds_readers(self) -> bool:
        """Whether readers are pinned to an earlier version during a multi-commit change."""
        return PUBLISHED_VERSION_KEY in self.notes

    def table(self, name: str, partitions: Parts | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given partitions."""
        if name not in self:
            raise NotCommitted(f"{name} was never committed to {self.warehouse.root}")
        folders = self.folders(name)
        if partitions is None:
            return self._read(name, folders)
        partition_numbers = {*partitions.numbers, None}
        df = self._read(
            name,
            [
                folder
                for folder in folders
                if _parse_partition_number(folder) in partition_numbers
            ],
        )
        return (
            df.filter(partitions.holds_row())
            if None in map(_parse_partition_number, folders)
            else df
        )

    def table_outside(self, name: str, partitions: Parts) -> DataFrame:
        """Read a table, excluding the given partitions."""
        folders = _exclude_partitions(self.folders(name), partitions.numbers)
        return self._read(name, folders).filter(~partitions.holds_row())

    def table_or_empty(
        self, name: str, template_df: DataFrame, partitions: Parts | None = None
    ) -> DataFrame:
        """Read a table, or return an empty DataFrame with ``template_df``'s schema if missing."""
        return self.table(name, partitions) if name in self else template_df.limit(0)

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, relative to the warehouse root."""
        return self.tables[name]["folders"] if name in self else []

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self.tables[name]["schema"])

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        urls = map(self.warehouse.storage.url, folders)
        df = self.warehouse.spark.read.schema(self._schema(name)).parquet(*urls)
        # limit(0) marks the relation as empty, so the optimizer can prune joins and unions with it.
        return df if folders else df.limit(0)


class Transaction(Snapshot):
    """The next version of a warehouse, visible only to its writer until committed."""

    def __init__(self, base: Snapshot):
        manifest = {"tables": base.tables, "notes": base.notes}
        super().__init__(base.warehouse, base.version + 1, manifest)
        self.base = base

    def replace(
        self, name: str, df: DataFrame, partitions: Parts | None = None
    ) -> DataFrame:
        """Overwrite the whole table with ``df`` and return the written rows.

        If given, ``partitions`` must cover every row of ``df``.
        """
        return self._store(name, df, [], partitions)

    def replace_parts(self, name: str, df: DataFrame, partitions: Parts) -> DataFrame:
        """Overwrite the given partitions with ``df`` and return the rows written to them.

        Other partitions keep their files. Any unpartitioned data is rewritten into partitions.
        """
        df = self._aligned(name, df)
        folders = self.folders(name)
        output_partitions = partitions
        if unpartitioned_folders := [
            folder for folder in folders if _parse_partition_number(folder) is None
        ]:
            retained_df = self._read(name, unpartitioned_folders).filter(
                ~partitions.holds_row()
            )
            df = df.unionByName(retained_df)
            output_partitions = partitions.and_those_of(retained_df)
        written_df = self._store(
            name,
            df,
            _exclude_partitions(folders, {*partitions.numbers, None}),
            output_partitions,
        )
        return (
            written_df.filter(partitions.holds_row())
            if unpartitioned_folders
            else written_df
        )

    def append(
        self, name: str, df: DataFrame, partitions: Parts | None = None
    ) -> DataFrame:
        """Append ``df`` to a table, creating it if needed, and return the written rows."""
        appended_df = self._store(
            name, self._aligned(name, df), self.folders(name), partitions
        )
        folders = self.folders(name)
        partition_numbers = list(map(_parse_partition_number, folders))
        if to_compact := {
            number
            for number in set(partition_numbers)
            if partition_numbers.count(number) > MAX_FOLDERS_PER_PART
        }:
            compacted_df = self._read(
                name,
                [
                    folder
                    for folder in folders
                    if _parse_partition_number(folder) in to_compact
                ],
            )
            partitions = partitions and partitions.and_those_of(compacted_df)
            self._store(
                name, compacted_df, _exclude_partitions(folders, to_compact), partitions
            )
        return appended_df

    def clear(self, name: str) -> None:
        """Truncate a table if it exists. Its files are retained for earlier versions."""
        if name in self:
            self.tables[name] = {**self.tables[name], "folders": []}

    def side_by_side(self, *writes: Callable[[], Any]) -> list:
        """Run write functions concurrently. No two may write to the same table."""
        return side_by_side(
            self.warehouse.spark, writes, self.warehouse.parallel_writes
        )

    def hold_readers(self) -> None:
        """Pin readers to the currently published version until a later commit unpins them."""
        self.notes.setdefault(PUBLISHED_VERSION_KEY, self.base.version)

    def release_readers(self) -> None:
        """Unpin readers so that this commit becomes the published version."""
        self.notes.pop(PUBLISHED_VERSION_KEY, None)

    def commit(self) -> None:
        """Commit the pending changes, if any."""
        if (self.tables, self.notes) == (self.base.tables, self.base.notes):
            return
        manifest = {"tables": self.tables, "notes": self.notes}
        if not self.warehouse.storage.create_text(
            _get_manifest_path(self.version), json.dumps(manifest)
        ):
            raise ConcurrentCommitError(
                f"another job made version {self.version} of the warehouse"
            )

    def _aligned(self, name: str, df: DataFrame) -> DataFrame:
        """Align ``df`` to the table schema: missing columns become null and new ones go last."""
        if name not in self:
            return df
        table_schema = self._schema(name)
        new_fields = [
            field for field in df.schema if field.name not in table_schema.names
        ]
        return df.to(StructType([*table_schema, *new_fields]))

    def _store(
        self,
        name: str,
        df: DataFrame,
        retained_folders: list[str],
        partitions: Parts | None = None,
    ) -> DataFrame:
        new_folders = self.warehouse.write_folders(name, df, partitions)
        schema = df.schema.toNullable().jsonValue()
        self.tables[name] = {
            "schema": schema,
            "folders": retained_folders + new_folders,
        }
        return self._read(name, new_folders)


class Warehouse:
    """Versioned tables on storage shared by all executors.

    ``root`` defaults to a new scratch folder.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, parallel_writes: int = 4
    ):
        self.spark = spark
        self.storage = Storage(spark, root or new_scratch_path(spark, "warehouse"))
        self.root = self.storage.root
        self.parallel_writes = parallel_writes

    def in_session(self, spark: SparkSession) -> "Warehouse":
        """Return the same warehouse bound to another Spark session."""
        return type(self)(spark, self.root, self.parallel_writes)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version`` (default: latest). Version 0 is empty."""
        version = self.latest_version() if version is None else version
        manifest = (
            json.loads(self.storage.read_text(_get_manifest_path(version)))
            if version
            else {}
        )
        return Snapshot(self, version, manifest)

    def published(self) -> Snapshot:
        """Return the snapshot for readers: the pinned version if set, otherwise the latest."""
        latest = self.snapshot()
        return (
            self.snapshot(latest.notes[PUBLISHED_VERSION_KEY])
            if latest.holds_readers
            else latest
        )

    def table(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().table(name)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` in a single commit and return the written rows."""
        with self.transaction() as txn:
            return txn.replace(name, df)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction that commits on exit, or is discarded if the block raises."""
        txn = Transaction(self.snapshot())
        yield txn
        txn.commit()

    def write_folders(
        self, name: str, df: DataFrame, partitions: Parts | None
    ) -> list[str]:
        """Write ``df`` to new, uncommitted folders and return their paths.

        If given, ``partitions`` must cover every row of ``df``.
        """
        if partitions and not partitions.numbers:
            return []
        folder = f"{name}/{uuid.uuid4().hex}"
        log.info("writing %s", folder)
        if partitions is None or len(partitions.numbers) == 1:
            if partitions:
                folder += f"/{PARTITION_COLUMN}={min(partitions.numbers)}"
            df.write.parquet(self.storage.url(folder))
            return [folder]
        df = df.withColumn(PARTITION_COLUMN, partitions.split_by)
        if partitions.scattered:
            # Unlike repartition, rebalance splits a partition that is too large for one task.
            df = df.hint("rebalance", PARTITION_COLUMN)
        # Concurrent writers keep one file open per partition, which avoids a sort in each task.
        with setting(df.sparkSession, OPEN_FILES_SETTING, str(MAX_OPEN_FILES)):
            df.write.parquet(self.storage.url(folder), partitionBy=PARTITION_COLUMN)
        return [f"{folder}/{partition}" for partition in self.storage.folders(folder)]

    def unused_folders(self, versions_kept: int) -> list[str]:
        """List folders that no recent or published version references, for retention cleanup.

        The result includes the uncommitted folders of any write in progress.
        """
        latest = self.latest_version()
        retained_snapshots = [
            self.snapshot(latest - offset)
            for offset in range(min(versions_kept, latest))
        ]
        retained_snapshots.append(self.published())
        referenced_folders = {
            folder.partition(f"/{PARTITION_COLUMN}=")[0]
            for snapshot in retained_snapshots
            for name in snapshot.tables
            for folder in snapshot.folders(name)
        }
        tables = [
            name for name in self.storage.folders("") if name in retained_snapshots[0]
        ]
        all_folders = [
            f"{name}/{folder}"
            for name in tables
            for folder in self.storage.folders(name)
        ]
        return [
            self.storage.url(folder)
            for folder in all_folders
            if folder not in referenced_folders
        ]

    def latest_version(self) -> int:
        """Return the latest committed version.

        Versions are contiguous, so a binary search avoids listing every manifest.
        """
        low, high = 0, 1
        while self.storage.exists(_get_manifest_path(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self.storage.exists(_get_manifest_path(mid)):
                low = mid
            else:
                high = mid
        return low


def _get_manifest_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _parse_partition_number(folder: str) -> int | None:
    """Return the partition number in a folder path, or None if the folder is unpartitioned."""
    _, separator, number = folder.rpartition(f"/{PARTITION_COLUMN}=")
    return int(number) if separator else None


def _exclude_partitions(
    folders: Iterable[str], partition_numbers: Container
) -> list[str]:
    return [
        folder
        for folder in folders
        if _parse_partition_number(folder) not in partition_numbers
    ]
