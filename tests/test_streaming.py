"""Test that streaming results match the batch definitions regardless of file order or restarts."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from subtally.jobs import get_sql_definitions
from subtally.operators.billing import messages_to_payments
from subtally.operators.rows import union_all
from subtally.sources import FileSource, Transaction, Warehouse
from subtally.streaming import first_payments, marts, provider
from tests.support import (
    assert_results_equal,
    make_cancellation,
    make_charge_result,
    make_payment,
    collect_rows,
    run_duckdb_sql,
    make_subscription,
    write_file,
)

STREAMED_TABLES = {
    "stream_fact_payments": ["charge_results"],
    "stream_hourly_outcomes": ["charge_results"],
    "stream_failure_streaks": ["charge_results"],
    "stream_mrr_daily": ["payments"],
    "stream_churn_monthly": ["cancellations"],
    "stream_first_payment_match": ["payments", "subscriptions"],
}


def write_stream_batch(source: Path, table: str, rows: list[dict]) -> None:
    folder = source / f"{table}.parquet"
    write_file(folder / f"{len(list(folder.glob('*')))}.parquet", table, rows)


def test_uncommitted_batch_is_reprocessed_on_restart(spark, small, root, monkeypatch):
    def fail_commit(txn: Transaction) -> None:
        raise OSError("stopped before the commit")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "commit", fail_commit)
        provider.stream_hourly_outcomes(spark, small, root)
    expected = run_duckdb_sql(get_sql_definitions()["stream_hourly_outcomes"], small)
    assert_results_equal(provider.stream_hourly_outcomes(spark, small, root), expected)


def test_late_arriving_success_resets_failure_streak_at_event_time(
    spark, tmp_path, root
):
    def ingest_and_get_streaks(outcome: str, *hours: int) -> list[tuple]:
        common_fields = {"payment_id": 1, "subscription_id": 7, "outcome": outcome}
        rows = [
            make_charge_result(
                hour, occurred_at=f"2025-06-20 {hour}:00", **common_fields
            )
            for hour in hours
        ]
        write_stream_batch(tmp_path, "charge_results", rows)
        return collect_rows(
            provider.stream_failure_streaks(spark, str(tmp_path), root), "failures"
        )

    assert ingest_and_get_streaks("failed", 10, 12, 14) == [(3,)]
    assert ingest_and_get_streaks("success", 11) == [(2,)]
    assert ingest_and_get_streaks("failed", 10, 12) == [(2,)]
    assert ingest_and_get_streaks("success", 13) == []


def test_stream_without_input_files_returns_empty_table(spark, tmp_path, root):
    (tmp_path / "charge_results.parquet").mkdir()
    assert provider.stream_fact_payments(spark, str(tmp_path), root).isEmpty()
    write_stream_batch(
        tmp_path, "charge_results", [make_charge_result(1, payment_id=5)]
    )
    assert provider.stream_fact_payments(spark, str(tmp_path), root).count() == 1


def test_future_dated_cancellation_is_counted_on_effective_date(spark, tmp_path, root):
    write_stream_batch(
        tmp_path, "subscriptions", [make_subscription(1), make_subscription(2)]
    )
    counts = []
    for key, day in ((1, date(2025, 6, 20)), (2, date(2025, 6, 21))):
        cancellation = make_cancellation(
            key, subscription_id=key, cancel_date="2025-06-21"
        )
        write_stream_batch(tmp_path, "cancellations", [cancellation])
        mart_df = marts.stream_churn_monthly(spark, str(tmp_path), root, run_day=day)
        counts += collect_rows(mart_df, "newly_cancelled")
    assert counts == [(0,), (2,)]


def test_restart_without_new_input_counts_due_cancellations(spark, tmp_path, root):
    write_stream_batch(tmp_path, "subscriptions", [make_subscription(1)])
    write_stream_batch(
        tmp_path,
        "cancellations",
        [make_cancellation(1, subscription_id=1, cancel_date="2025-06-21")],
    )
    for day, expected_count in ((20, 0), (21, 1)):
        mart_df = marts.stream_churn_monthly(
            spark, str(tmp_path), root, run_day=date(2025, 6, day)
        )
        assert collect_rows(mart_df, "newly_cancelled") == [(expected_count,)]


def test_cohorts_include_subscriptions_added_between_runs(spark, tmp_path, root):
    for key in (1, 2):
        write_stream_batch(tmp_path, "subscriptions", [make_subscription(key)])
        cancellation = make_cancellation(
            key, subscription_id=key, cancel_date="2025-06-01"
        )
        write_stream_batch(tmp_path, "cancellations", [cancellation])
        mart_df = marts.stream_churn_monthly(spark, str(tmp_path), root)
        assert collect_rows(mart_df) == [
            (date(2025, 1, 1), "Basic", key, key, key, 100.0)
        ]


SPARSE_IDS = [i << 40 for i in range(1, 11)]


def test_single_message_reads_and_rewrites_only_affected_id_range(
    spark, tmp_path, root, folders_read
):
    def ingest_and_get_folders(messages: list[dict]) -> set[str]:
        write_stream_batch(tmp_path, "charge_results", messages)
        events_df = FileSource(spark, str(tmp_path)).table("charge_results")
        batch_df = events_df.filter(
            events_df.event_id.isin([row["event_id"] for row in messages])
        )
        folders_read.clear()
        with Warehouse(spark, root).transaction() as txn:
            provider._process_payment_batch(txn, messages_to_payments(batch_df))
        return set(txn.folders(provider.LIVE_PAYMENTS_TABLE))

    before = ingest_and_get_folders(
        [make_charge_result(key, payment_id=key) for key in SPARSE_IDS]
    )
    after_insert = ingest_and_get_folders(
        [make_charge_result(1, payment_id=SPARSE_IDS[0] + 1)]
    )
    assert before < after_insert and len(folders_read & before) == 1
    after_update = ingest_and_get_folders(
        [
            make_charge_result(
                2, payment_id=SPARSE_IDS[5], occurred_at="2025-06-21 00:00"
            )
        ]
    )
    assert (
        after_insert - after_update == folders_read & after_insert
        and len(after_insert - after_update) == 1
    )


def test_single_payment_reads_and_rewrites_only_affected_match_range(
    spark, tables, root, folders_read
):
    source = tables(subscriptions=map(make_subscription, SPARSE_IDS))
    matches_df = first_payments.stream_first_payment_match(spark, source, root)
    payment_source = FileSource(
        spark, tables(payments=[make_payment(1, subscription_id=SPARSE_IDS[3])])
    )
    batch_df = union_all([matches_df.limit(0), payment_source.table("payments")])
    folders_read.clear()
    with Warehouse(spark, root).transaction() as txn:
        first_payments._process_batch(txn, batch_df, within_days=7)
    before, after = (
        set(state.folders(first_payments.MATCHES_TABLE)) for state in (txn.base, txn)
    )
    assert before - after == folders_read & before and len(before - after) == 1
