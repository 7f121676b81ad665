"""Partitioning schemes that let a batch read and rewrite only the affected partitions."""

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, shiftright, spark_partition_id

from subtally.functions.dates import EPOCH, month_number

# Each range spans about 17 million ids, so at most a few hundred MB regardless of table size.
ID_RANGE_BITS = 24

# A task writes one file per partition it has rows for. Above this limit the files get too small.
MAX_PARTITIONS_PER_TASK = 8

# Maximum open files per task. A task that writes to more partitions must sort its rows.
MAX_OPEN_FILES = 32


class Parts(NamedTuple):
    """A set of table partitions, defined by a partition expression and partition ids.

    ``scattered`` indicates that rows must be repartitioned by that expression before writing.
    """

    split_by: Column
    numbers: frozenset[int]
    scattered: bool

    def holds_row(self) -> Column:
        """Return a predicate that matches rows in these partitions."""
        return self.split_by.isin(*self.numbers)

    def and_those_of(self, df: DataFrame) -> "Parts":
        """Return the union of these partitions and those affected by ``df``."""
        return _build_partitions(
            self.split_by,
            self.numbers | _find_affected_partitions(df, self.split_by).numbers,
        )


def id_range_partition(column: str) -> Column:
    """Return an id's range partition. Ids are sequential, so recent ones span few partitions."""
    return shiftright(column, ID_RANGE_BITS)


def get_partitions_for_copy(df: DataFrame, partition_expr: Column) -> Parts:
    """Return the partitions for a direct copy, whose input is often already clustered by them."""
    task_files = df.select(
        partition_expr.alias("part"), spark_partition_id().alias("task")
    ).distinct()
    task_files = task_files.withColumn(
        "open_files", count("*").over(Window.partitionBy("task"))
    )
    agg_exprs = (collect_set("part"), count("*"), F.max("task"), F.max("open_files"))
    partition_ids, file_count, max_task_id, peak_open_files = task_files.agg(
        *agg_exprs
    ).first()
    too_many_files = file_count > len(partition_ids) + MAX_PARTITIONS_PER_TASK * (
        (max_task_id or 0) + 1
    )
    return Parts(
        partition_expr,
        frozenset(partition_ids),
        too_many_files or (peak_open_files or 0) >= MAX_OPEN_FILES,
    )


def months_of(df: DataFrame, column: str) -> Parts:
    """Return the month partitions affected by ``df``, based on a date or timestamp column."""
    return _find_affected_partitions(df, month_number(column))


def months_with(dates: Iterable[date], column: str) -> Parts:
    """Return the month partitions of a date column that contain the given dates."""
    partition_ids = ((day.year - EPOCH.year) * 12 + day.month - 1 for day in dates)
    return _build_partitions(month_number(column), partition_ids)


def id_ranges_of(df: DataFrame, column: str) -> Parts:
    """Return the id range partitions affected by ``df``."""
    return _find_affected_partitions(df, id_range_partition(column))


def _find_affected_partitions(df: DataFrame, partition_expr: Column) -> Parts:
    rows = df.select(partition_expr.alias("part")).dropna().distinct().collect()
    return _build_partitions(partition_expr, (partition_id for (partition_id,) in rows))


def _build_partitions(partition_expr: Column, partition_ids: Iterable[int]) -> Parts:
    partition_ids = frozenset(partition_ids)
    return Parts(
        partition_expr,
        partition_ids,
        scattered=len(partition_ids) > MAX_PARTITIONS_PER_TASK,
    )
