"""Generic row operations that are not specific to any table."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from subtally.operators.skew import repartition_by_row_count

# Number of independently numbered hash buckets used to generate surrogate keys.
ID_BUCKETS = 4096


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], *columns: str
) -> DataFrame:
    """Create a small DataFrame of literals in the JVM, without starting a Python worker."""
    structs = [struct(*map(lit, row)) for row in rows]
    return spark.tvf.inline(array(*structs)).toDF(*columns)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(column), lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Return the ``total`` of each column, aliased to the original column name."""
    return [total(name).alias(name) for name in columns]


def explode_range(start: Column, end: Column) -> Column:
    """Generate a row per number or date from ``start`` through ``end``; none if ``end`` is earlier."""
    return explode(when(start <= end, sequence(start, end)))


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest record for each key, ordered by the ``order`` columns.

    This uses an aggregate rather than a window, so each task reduces its share of a hot key to one
    row before the shuffle.
    """
    return _select_record_per_key(rows, keys, order, F.max)


def get_earliest_records(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest record for each key, ordered by the ``order`` columns."""
    return _select_record_per_key(rows, keys, order, F.min)


def filter_by_batch_keys(
    existing: DataFrame, batch: DataFrame, *key: str, span: tuple | None = None
) -> DataFrame:
    """Return the ``existing`` rows whose key is in ``batch``.

    Only the batch's range of the first key column is scanned, which skips nearly all files when
    that column increases over time. With a small batch, the scanned rows need no shuffle.
    Pass that range as ``span``, a (min, max) pair, to avoid scanning the batch for it.
    """
    min_key, max_key = span or (
        batch.agg(agg_func(key[0])).scalar() for agg_func in (F.min, F.max)
    )
    matched = existing.filter(col(key[0]).between(min_key, max_key)).join(
        batch, list(key), "left_semi"
    )
    return matched.to(existing.schema)


def unseen(
    rows: DataFrame,
    existing: DataFrame,
    *key: str,
    row_count: int = 0,
    span: tuple | None = None
) -> DataFrame:
    """Anti-join the already distinct ``rows`` against the much larger ``existing`` on ``key``.

    Pass their combined ``row_count`` to bound the number of keys each task compares.
    ``span`` is the range of the rows' first key column, as in ``filter_by_batch_keys``.
    """
    batch_keys = repartition_by_row_count(rows.select(*key), row_count, *key)
    return rows.join(
        filter_by_batch_keys(existing, batch_keys, *key, span=span),
        list(key),
        "left_anti",
    )


def compute_bucket_offsets(
    rows: DataFrame, bucket_column: str, descending: bool = False
) -> DataFrame:
    """Compute each bucket's offset (``rows_before``) and the total row count (``rows_in_all``).

    A rank within a bucket plus the bucket's offset gives the global rank. One count per bucket is
    shuffled to a single task, so the number of buckets must be bounded.
    """
    running_window = Window.orderBy(
        desc(bucket_column) if descending else asc(bucket_column)
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_counts = rows.groupBy(bucket_column).count()
    return bucket_counts.select(
        bucket_column,
        (F.sum("count").over(running_window) - col("count")).alias("rows_before"),
        F.sum("count").over(full_window).alias("rows_in_all"),
    )


def assign_surrogate_keys(
    rows: DataFrame,
    id_column: str,
    existing: DataFrame,
    unique_by: str,
    wanted: Column | bool = True,
) -> DataFrame:
    """Add ``id_column``, giving rows that match ``wanted`` unique IDs above all those in ``existing``.

    Rows are hashed into independently numbered buckets whose IDs interleave, so no task sees all
    rows. The IDs have small gaps and are deterministic: a retried task assigns the same ones.
    """
    wanted, bucket = lit(wanted), col("lane")
    index_in_bucket = (
        count_if(wanted).over(Window.partitionBy(bucket).orderBy(unique_by)) - 1
    )
    max_id = existing.agg(coalesce(F.max(id_column), lit(0))).scalar()
    return (
        rows.withColumn("lane", pmod(xxhash64(unique_by), lit(ID_BUCKETS)))
        .withColumn(id_column, when(wanted, index_in_bucket * ID_BUCKETS + bucket))
        .withColumn(id_column, col(id_column) + max_id + 1)
        .drop("lane")
    )


def _select_record_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func
) -> DataFrame:
    other_columns = [name for name in rows.columns if name not in (*keys, *order)]
    selected = rows.groupBy(*keys).agg(
        agg_func(struct(*order, *other_columns)).alias("winner")
    )
    return selected.select(*keys, "winner.*").select(*rows.columns)
