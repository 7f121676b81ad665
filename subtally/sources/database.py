"""JDBC support for reading the operational tables in parallel and exporting marts."""

from collections.abc import Mapping
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from subtally.sources.schemas import (
    OPERATIONAL_TABLES,
    SCHEMAS,
    conform_to_schema,
    get_primary_key,
)

# Number of buckets that an oversized id range is split into at each refinement step.
HISTOGRAM_BUCKETS = 64


class IdRange(NamedTuple):
    """The observed minimum id, maximum id and row count of a key range."""

    low: int
    high: int
    rows: int


class DatabaseSource:
    """Reads the operational tables over JDBC.

    ``options`` are passed through to Spark's JDBC reader (``user``, ``password``, ``fetchsize``
    and so on). Each table is read over at most ``connections`` connections, one per id range.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.options = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **(options or {}),
        }
        self.connections = connections

    def __contains__(self, name: str) -> bool:
        return name in OPERATIONAL_TABLES

    def table(self, name: str) -> DataFrame:
        """Read only the columns in the table's declared schema."""
        return self.whole_table(name).select(*SCHEMAS[name].names)

    def whole_table(self, name: str) -> DataFrame:
        """Read all columns of a table, validating and casting those in its declared schema."""
        df = self.spark.read.jdbc(
            self.url, name, predicates=self.id_predicates(name), properties=self.options
        )
        # Some databases fold unquoted identifiers to upper case.
        return conform_to_schema(
            df.toDF(*(column.lower() for column in df.columns)), name
        )

    def id_predicates(self, name: str) -> list[str]:
        """Build predicates that split a table into similarly sized partitions despite id skew.

        The first and last are open-ended, so each row matches exactly one predicate even if it
        was inserted after the boundaries were computed.
        """
        key = get_primary_key(name)
        bounds = self._even_cuts(name, key)
        if not bounds:
            return ["1 = 1"]
        inner = [
            f"{key} >= {low} AND {key} < {high}"
            for low, high in zip(bounds, bounds[1:])
        ]
        return [
            f"{key} < {bounds[0]} OR {key} IS NULL",
            *inner,
            f"{key} >= {bounds[-1]}",
        ]

    def _even_cuts(self, name: str, key: str) -> list[int]:
        """Split oversized id histogram buckets, then return balanced partition boundaries."""
        pending = self._ranges(
            f"SELECT MIN({key}) lo, MAX({key}) hi, COUNT({key}) n FROM {name}"
        )
        rows_per_partition = sum(bucket.rows for bucket in pending) / self.connections
        refined_buckets: list[IdRange] = []
        while pending:
            bucket = pending.pop()
            if bucket.rows > rows_per_partition / 4 and bucket.low < bucket.high:
                pending += self._ranges(_build_histogram_query(name, key, bucket))
            else:
                refined_buckets.append(bucket)

        bounds, cumulative_rows = [], 0
        for bucket in sorted(refined_buckets):
            if cumulative_rows >= rows_per_partition * (len(bounds) + 1):
                bounds.append(bucket.low)
            cumulative_rows += bucket.rows
        return bounds

    def _ranges(self, query: str) -> list[IdRange]:
        """Push down a query for about ``HISTOGRAM_BUCKETS`` ranges and collect non-empty ones."""
        ranges_df = self.spark.read.jdbc(
            self.url, f"({query}) id_ranges", properties=self.options
        )
        return [IdRange(*map(int, row)) for row in ranges_df.collect() if row[2]]


def replace_tables(
    spark: SparkSession,
    url: str,
    tables: Mapping[str, DataFrame],
    options: Mapping[str, str] | None = None,
) -> None:
    """Atomically replace the contents of several small database tables.

    Spark tasks commit independently, so they first write to ``<table>_incoming`` staging tables.
    A single transaction then copies the rows to the targets, preserving their grants and views.
    """
    options = dict(options or {})
    for name, df in tables.items():
        df.limit(0).write.jdbc(url, name, mode="ignore", properties=options)
        df.write.jdbc(url, f"{name}_incoming", mode="overwrite", properties=options)

    properties = spark._jvm.java.util.Properties()
    properties.putAll(options)
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(url, properties)
    ) as connection:
        connection.setAutoCommit(False)
        try:
            statement = connection.createStatement()
            for name in tables:
                statement.execute(f"DELETE FROM {name}")
                statement.execute(f"INSERT INTO {name} SELECT * FROM {name}_incoming")
            connection.commit()
        finally:
            connection.rollback()


def _build_histogram_query(table: str, key: str, id_range: IdRange) -> str:
    """Build SQL that buckets an id range. Works whether or not the dialect truncates division."""
    width = (id_range.high - id_range.low) // HISTOGRAM_BUCKETS + 1
    return (
        "SELECT MIN(id) lo, MAX(id) hi, COUNT(*) n FROM ("
        f"SELECT {key} id, FLOOR({key} / {width} - ({id_range.low // width})) piece FROM {table} "
        f"WHERE {key} BETWEEN {id_range.low} AND {id_range.high}) pieces GROUP BY piece"
    )
