from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, least, lit, raise_error

from subtally.operators.rows import create_literal_df
from subtally.sources import NotCommitted, Warehouse, id_ranges_of, months_of
from subtally.sources.parts import id_range_partition, get_partitions_for_copy
from subtally.sources.warehouse import ConcurrentCommitError
from tests.support import sorted_rows

JANUARY, FEBRUARY, MARCH = (date(2025, month, 15) for month in (1, 2, 3))


@pytest.fixture
def warehouse(spark, root):
    return Warehouse(spark, root)


@pytest.fixture
def dated(spark):
    return lambda *rows: create_literal_df(spark, rows, "id", "day")


def test_changes_are_visible_only_after_commit(warehouse, dated):
    with warehouse.transaction() as txn:
        txn.replace("a", dated((1, JANUARY)))
        txn.replace("b", dated((2, MARCH)))
        assert sorted_rows(txn.table("a")) == [(1, JANUARY)]
        with pytest.raises(NotCommitted):
            warehouse.table("a")
    assert warehouse.snapshot().tables.keys() == {"a", "b"}


def test_failed_transaction_leaves_tables_unchanged(warehouse, dated):
    warehouse.replace("a", dated((1, JANUARY)))
    with pytest.raises(Exception, match="broken"), warehouse.transaction() as txn:
        txn.replace("a", dated((2, JANUARY)))
        txn.replace(
            "b", dated((3, JANUARY)).filter(raise_error("broken").cast("boolean"))
        )
    assert sorted_rows(warehouse.table("a")) == [(1, JANUARY)]
    assert "b" not in warehouse.snapshot()


def test_snapshot_is_isolated_from_later_commits(warehouse, dated):
    warehouse.replace("a", dated((1, JANUARY)))
    snapshot = warehouse.snapshot()
    for row_id in range(2, 7):
        warehouse.replace("a", dated((row_id, JANUARY)))
    assert sorted_rows(snapshot.table("a"), "id") == [(1,)]
    assert sorted_rows(warehouse.table("a"), "id") == [(6,)]


def test_second_concurrent_commit_is_rejected(warehouse, dated):
    with pytest.raises(ConcurrentCommitError), warehouse.transaction() as stale_txn:
        stale_txn.replace("a", dated((1, JANUARY)))
        warehouse.replace("a", dated((2, JANUARY)))
    assert sorted_rows(warehouse.table("a"), "id") == [(2,)]


def test_untouched_partitions_are_not_rewritten(warehouse, dated):
    initial_df = dated((1, JANUARY), (2, FEBRUARY), (3, FEBRUARY))
    updates_df = dated((3, date(2025, 2, 1)))
    with warehouse.transaction() as txn:
        txn.append("a", initial_df, months_of(initial_df, "day"))
        january_folder, february_folder = txn.folders("a")
        txn.replace_parts("a", updates_df, months_of(updates_df, "day"))
    assert january_folder in txn.folders("a") and february_folder not in txn.folders(
        "a"
    )
    assert sorted_rows(warehouse.table("a")) == [(1, JANUARY), (3, date(2025, 2, 1))]


def test_unpartitioned_table_is_partitioned_on_first_partial_overwrite(
    warehouse, dated
):
    warehouse.replace("a", dated((1, JANUARY), (2, FEBRUARY)))
    updates_df = dated((5, FEBRUARY))
    february_partition = months_of(updates_df, "day")
    with warehouse.transaction() as txn:
        assert sorted_rows(txn.table("a", february_partition), "id") == [(2,)]
        assert sorted_rows(
            txn.replace_parts("a", updates_df, february_partition), "id"
        ) == [(5,)]
    assert sorted_rows(warehouse.table("a"), "id") == [(1,), (5,)]


def test_empty_overwrite_clears_partition(warehouse, dated):
    df = dated((1, JANUARY), (2, MARCH))
    with warehouse.transaction() as txn:
        txn.append("a", df, months_of(df, "day"))
        txn.replace_parts("a", df.limit(0), months_of(dated((0, MARCH)), "day"))
    assert sorted_rows(warehouse.table("a"), "id") == [(1,)]


@pytest.mark.parametrize("in_parts", [True, False])
def test_repeated_appends_are_compacted(warehouse, dated, monkeypatch, in_parts):
    monkeypatch.setattr("subtally.sources.warehouse.MAX_FOLDERS_PER_PART", 2)
    partitions = months_of(dated((0, JANUARY)), "day") if in_parts else None
    with warehouse.transaction() as txn:
        for row_id in range(4):
            appended_df = txn.append("a", dated((row_id, JANUARY)), partitions)
            assert sorted_rows(appended_df, "id") == [(row_id,)]
    assert len(txn.folders("a")) == 2
    assert sorted_rows(warehouse.table("a"), "id") == [(0,), (1,), (2,), (3,)]


def test_append_allows_missing_and_new_columns(warehouse, dated):
    with warehouse.transaction() as txn:
        txn.append("a", dated((1, JANUARY)))
        txn.append("a", dated((2, MARCH)).select(lit("x").alias("note"), "id"))
    assert sorted_rows(warehouse.table("a")) == [(1, JANUARY, None), (2, None, "x")]


def test_id_range_partitions_have_fixed_width(spark):
    for min_id in (-(2**63), 0, 2**40, 2**62):
        assert (
            len(id_ranges_of(spark.range(min_id, min_id + 2**26, 2**16), "id").numbers)
            == 4
        )


def test_small_table_is_still_partitioned(warehouse, dated):
    year_df = dated(*((n, date(2025, n, 15)) for n in range(1, 13)))
    updates_df = dated((0, MARCH))
    with warehouse.transaction() as txn:
        txn.append("a", year_df, months_of(year_df, "day"))
        assert len(txn.folders("a")) == 12
        assert sorted_rows(txn.table("a", months_of(updates_df, "day"))) == [(3, MARCH)]
        txn.replace_parts("a", updates_df, months_of(updates_df, "day"))
    assert sorted_rows(warehouse.table("a"), "id") == [
        (n,) for n in range(13) if n != 3
    ]


def test_copy_is_shuffled_only_if_rows_are_unordered(spark):
    ordered_df = spark.range(0, 10**9, 10**5, numPartitions=8)
    unordered_df = ordered_df.select((col("id") * 7919 % 10**9).alias("id"))
    partitions = get_partitions_for_copy(ordered_df, id_range_partition("id"))
    assert (
        partitions.numbers == id_ranges_of(ordered_df, "id").numbers
        and not partitions.scattered
    )
    assert get_partitions_for_copy(unordered_df, id_range_partition("id")).scattered


def test_unused_folders_excludes_folders_of_retained_versions(warehouse, dated):
    folders = []
    for row_id in range(4):
        with warehouse.transaction() as txn:
            txn.replace("a", dated((row_id, JANUARY)))
            if row_id == 1:
                txn.hold_readers()
        folders += map(warehouse.storage.url, txn.folders("a"))
    assert sorted_rows(warehouse.published().table("a"), "id") == [(0,)]
    assert warehouse.unused_folders(versions_kept=2) == [folders[1]]


def test_partitioned_write_skips_sort_and_restores_session_config(
    spark, warehouse, dated, monkeypatch
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_parquet = DataFrameWriter.parquet
    df = dated((1, JANUARY), (2, MARCH), (3, JANUARY))
    writer_limits = []
    partitions = months_of(df, "day")

    def parquet_spy(writer, *args, **kwargs):
        original_parquet(writer, *args, **kwargs)
        writer_limits.append(int(spark.conf.get(config_key)))

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    with warehouse.transaction() as txn:
        txn.side_by_side(
            lambda: txn.replace("a", df, partitions),
            lambda: txn.replace("b", df, partitions),
        )
    assert (
        min(writer_limits) > len(partitions.numbers)
        and spark.conf.get(config_key) == "0"
    )
    assert sorted_rows(txn.table("a")) == sorted_rows(txn.table("b")) == sorted_rows(df)


def test_single_task_spanning_many_partitions_triggers_shuffle(spark):
    df = spark.range(400, numPartitions=10)
    assert get_partitions_for_copy(df, least("id", lit(40))).scattered
