"""Utilities for data skew, where a single key may account for a large share of all rows.

Most operators avoid skew by pre-aggregating by the key. This module is for the joins and
windows that must keep every row.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, lit, pmod, sequence, when, xxhash64

from subtally.session import fits_broadcast, get_shuffle_partitions

SALT_COLUMN = "_salt"

# A key is hot once it would fill 1 / SPLITS_PER_PARTITION of an average shuffle partition.
SPLITS_PER_PARTITION = 16

# Hot keys are detected by sampling. The keys found affect only partitioning, never results.
SAMPLE_FRACTION = 0.01
MIN_SAMPLE_OCCURRENCES = 5
MAX_HOT_KEYS = 256

MAX_RANGE_BUCKETS = 4096

# A task needs at most a few hundred megabytes to sort and group this many narrow rows.
ROWS_PER_TASK = 500_000


class HotKeys(NamedTuple):
    """The very frequent values of a key, possibly including null, and the salt count for each.

    ``row_count`` is the total row count estimated from the sample, or 0 if no sample was taken.
    """

    is_hot: Column
    salts: int
    row_count: int = 0

    @classmethod
    def find(cls, df: DataFrame, *key: str, bounded: bool = False) -> "HotKeys":
        """Detect the hot values of a single-column or composite key.

        The most frequent key gets enough salts that no split is hot, capped at its sample count so
        that the replicated rows on the other side stay few relative to its own rows.

        Set ``bounded`` for rows passed on to ``repartition_by_row_count``. Once those tasks outnumber
        the shuffle partitions, a hot key gets several splits per task. Otherwise its splits would
        grow with the table, as would the tasks that happen to receive several of them.
        """
        key_hash = xxhash64(*key)
        sample = df.select(key_hash.alias("value")).sample(SAMPLE_FRACTION, seed=0)
        counts_with_total = sample.rollup("value").count()
        counts = dict(counts_with_total.orderBy(desc("count")).head(MAX_HOT_KEYS + 1))
        sample_size = counts.pop(None, 0)
        num_partitions = get_shuffle_partitions(df.sparkSession)
        row_count = round(sample_size / SAMPLE_FRACTION)
        max_count = max(counts.values(), default=1)
        num_tasks = (
            max(num_partitions, math.ceil(row_count / ROWS_PER_TASK))
            if bounded
            else num_partitions
        )
        num_splits = SPLITS_PER_PARTITION * num_tasks
        split_size = max(sample_size / num_splits, 1)
        hot_hashes = [
            value
            for value, count in counts.items()
            if count >= max(split_size, MIN_SAMPLE_OCCURRENCES)
        ]
        num_salts = (
            min(num_splits, max_count)
            if num_tasks > num_partitions
            else math.ceil(max_count / split_size)
        )
        return cls(key_hash.isin(hot_hashes), num_salts if hot_hashes else 1, row_count)

    @classmethod
    def for_join(cls, df: DataFrame, dimension: DataFrame, *key: str) -> "HotKeys":
        """Find the keys to salt in a join; none if the dimension is small enough to broadcast."""
        return cls(lit(False), 1) if fits_broadcast(dimension) else cls.find(df, *key)

    @classmethod
    def for_sums(cls, df: DataFrame, *key: str) -> "HotKeys":
        """Find the keys to salt for ``sum_by_key``; none if ``df`` is small enough to broadcast."""
        return cls(lit(False), 1) if fits_broadcast(df) else cls.find(df, *key)

    def salted(self, *key: str) -> list[str]:
        """Return the columns on which to partition, group and join salted rows.

        The salt is omitted when there is only one. Spark would constant-fold it, no longer recognise
        that the rows are partitioned by the key, and shuffle them again.
        """
        return [*key, SALT_COLUMN] if self.salts > 1 else list(key)

    def spread(self, df: DataFrame, by: str) -> DataFrame:
        """Add the salt column: a hash of the column ``by`` for hot keys, otherwise 0."""
        salt = pmod(xxhash64(by), lit(self.salts)).cast("int")
        return df.withColumn(SALT_COLUMN, when(self.is_hot, salt).otherwise(0))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Salt the other side of a join, replicating each hot key's rows once per salt."""
        if self.salts == 1:
            return df.withColumn(SALT_COLUMN, lit(0))
        max_salt = when(self.is_hot, self.salts - 1).otherwise(0)
        return df.withColumn(SALT_COLUMN, explode(sequence(lit(0), max_salt)))


def repartition_by_row_count(df: DataFrame, row_count: int, *key: str) -> DataFrame:
    """Repartition by ``key``, scaling the number of partitions with the estimated ``row_count``.

    Spark sizes tasks by compressed shuffle bytes, but narrow rows take about thirty times that once
    sorted and grouped. An explicit partition count prevents Spark from coalescing the partitions.
    """
    if row_count <= ROWS_PER_TASK:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(row_count / ROWS_PER_TASK), parallelism), *key)


def repartition_for_join(df: DataFrame, row_count: int, *key: str) -> DataFrame:
    """Repartition one side of a join by ``key``, so that a window can reuse the join's shuffle.

    As with a join directly after ``repartition_by_row_count``, large inputs get at least one task
    per shuffle partition. Both sides must be given the same ``row_count``.
    """
    if row_count <= ROWS_PER_TASK:
        return df.repartition(*key)
    min_row_count = get_shuffle_partitions(df.sparkSession) * ROWS_PER_TASK
    return repartition_by_row_count(df, max(row_count, min_row_count), *key)


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate a table that has few duplicate rows.

    Map-side deduplication would hold a whole input split in memory without reducing the shuffle,
    so a large table is repartitioned first.
    """
    row_count = 0 if fits_broadcast(df) else df.count()
    return repartition_by_row_count(df, row_count, *df.columns).distinct()


def sum_by_key(
    df: DataFrame,
    key: str,
    *subkeys: Column | str,
    hot: HotKeys | None = None,
    **metrics: Column,
) -> DataFrame:
    """Sum the named ``metrics`` by ``key`` and ``subkeys``, for data where most groups are tiny.

    Map-side aggregation would hold a whole input split in memory without reducing the shuffle, so
    in a large table only hot keys are pre-aggregated. A join on ``key`` then needs no extra shuffle.

    Detecting the hot keys and separating them cost one scan each. Rows already salted by ``hot``
    need neither: they are also grouped by salt, and the caller combines the sums after its join.
    """
    keys = hot.salted(key) if hot else [key]
    df = df.select(
        *keys, *subkeys, *(value.alias(name) for name, value in metrics.items())
    )
    group_columns = df.columns[: len(keys) + len(subkeys)]

    def sum_metrics(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*group_columns).agg(
            *(F.sum(name).alias(name) for name in metrics)
        )

    if hot:
        return sum_metrics(repartition_by_row_count(df, hot.row_count, *keys))
    if fits_broadcast(df) or (hot := HotKeys.find(df, key)).row_count <= ROWS_PER_TASK:
        return sum_metrics(df)
    partially_aggregated = df.filter(~hot.is_hot).unionByName(
        sum_metrics(df.filter(hot.is_hot))
    )
    return sum_metrics(
        repartition_by_row_count(partially_aggregated, hot.row_count, key)
    )


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    key: str | Sequence[str],
    spread_by: str,
    how: str = "inner",
    bounded: bool = False,
) -> DataFrame:
    """Inner- or left-join a large ``df`` to a ``dimension`` that has few rows per ``key``.

    A small enough dimension is left for Spark to broadcast. Otherwise, hot keys are salted by the
    column ``spread_by`` to distribute their rows across tasks. ``bounded`` is for narrow rows: it
    counts the dimension and sizes the tasks by the combined row count of both sides.
    """
    key = [key] if isinstance(key, str) else list(key)
    if fits_broadcast(dimension):
        return df.join(dimension, key, how)
    hot = HotKeys.find(df, *key, bounded=bounded)
    salted_df = hot.spread(df, spread_by)
    if bounded:
        salted_df = repartition_by_row_count(
            salted_df, hot.row_count + dimension.count(), *hot.salted(*key)
        )
    return salted_df.join(hot.replicate(dimension), [*key, SALT_COLUMN], how).drop(
        SALT_COLUMN
    )


def with_range_bucket(df: DataFrame, order: Column) -> DataFrame:
    """Add ``stretch``, the index of a roughly equal-sized range bucket of the numeric ``order``.

    A window partitioned by key and bucket sees only a small share of even the hottest key,
    wherever its rows fall in the ordering.
    """
    num_buckets = min(4 * get_shuffle_partitions(df.sparkSession), MAX_RANGE_BUCKETS)
    with_sort_key = df.withColumn("_place", order.cast("double"))
    quantiles = with_sort_key.approxQuantile(
        "_place", [i / num_buckets for i in range(1, num_buckets)], 0.5 / num_buckets
    )
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    bucketizer = Bucketizer(splits=splits, inputCol="_place", outputCol="stretch")
    return bucketizer.transform(with_sort_key).drop("_place")
