from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import udf

from subtally.jobs import get_sql_definitions
from subtally.operators import skew
from subtally.plans import loads, nightly, quality, refresh
from subtally.plans.tables import FACTS, MARTS, Tables
from subtally.sources import FileSource, Warehouse
from tests.support import (
    RUN_DAY,
    assert_results_equal,
    make_user_extract,
    make_payment,
    read_tables,
    run_duckdb_sql,
    sorted_rows,
    make_subscription,
    make_user,
)


def test_user_upsert_keeps_latest_extract_and_is_idempotent(spark, tables, root):
    old, new = "2025-01-01 02:00", "2025-02-01 02:00"
    existing_rows = [
        make_user_extract(key, user_id=key, country="KR", extracted_at=old)
        for key in (1, 2, 3, 4, 5)
    ]
    batch = tables(
        user_extracts=[
            make_user_extract(11, user_id=1, country="KR", extracted_at=new),
            *[make_user_extract(12, user_id=2, country=None, extracted_at=new)] * 2,
            make_user_extract(
                13, user_id=3, country="US", extracted_at="2024-12-01 02:00"
            ),
            make_user_extract(14, user_id=4, country="kr", extracted_at=old),
            make_user_extract(16, user_id=6, country="DE", extracted_at=new),
        ]
    )
    loads.upsert_dim_users(spark, tables(user_extracts=existing_rows), root)
    first_result, rerun_result = (
        sorted_rows(
            loads.upsert_dim_users(spark, batch, root), "user_id", "country", "action"
        )
        for _ in range(2)
    )
    assert first_result == [
        (1, "KR", "unchanged"),
        (2, None, "updated"),
        (3, "KR", "unchanged"),
        (4, "kr", "updated"),
        (5, "KR", "unchanged"),
        (6, "DE", "inserted"),
    ]
    assert rerun_result == [
        (key, country, "unchanged") for key, country, _ in first_result
    ]


def test_refresh_recomputes_only_dates_with_new_payments(spark, tables, root):
    jan_5 = date(2025, 1, 5)
    mar_5 = date(2025, 3, 5)
    mar_6 = date(2025, 3, 6)
    payment_dates = enumerate([jan_5, mar_5, mar_5, mar_6])
    all_payments = [
        make_payment(key, subscription_id=1, payment_date=day)
        for key, day in payment_dates
    ]
    warehouse = Warehouse(spark, root)

    def run_refresh(payments: list[dict]) -> list[tuple]:
        source = tables(payments=payments, subscriptions=[make_subscription(1)])
        return sorted_rows(
            refresh.incremental_mrr_refresh(spark, source, root).drop("plan_type")
        )

    run_refresh(all_payments[:2])
    january_folder, _ = warehouse.snapshot().folders("mart_mrr_daily")
    assert run_refresh(all_payments) == [
        (jan_5, 1, 100, 100.0, 100, 0),
        (mar_5, 1, 200, 100.0, 100, 1),
        (mar_6, 1, 100, 100.0, None, 1),
    ]
    refreshed = warehouse.snapshot()
    assert january_folder in refreshed.folders("mart_mrr_daily")

    assert [row[-2:] for row in run_refresh(all_payments)] == [
        (100, 0),
        (200, 0),
        (100, 0),
    ]
    assert warehouse.snapshot().tables == refreshed.tables


def test_refresh_after_nightly_run_matches_full_rebuild(spark, awkward, tables, root):
    data = read_tables(awkward, "users", "subscriptions", "payments")
    nightly.daily_warehouse_run(
        spark, tables(**{name: data[name][:-20] for name in data}), root
    )
    refresh.incremental_mrr_refresh(spark, awkward, root)
    for name in ("dim_users", *FACTS, *MARTS):
        assert_results_equal(
            Warehouse(spark, root).table(name),
            run_duckdb_sql(get_sql_definitions()[name], awkward),
        )
    expected = run_duckdb_sql(get_sql_definitions()["revenue_reconciliation"], awkward)
    assert_results_equal(quality.revenue_reconciliation(spark, root), expected)


def test_single_payment_refresh_reads_and_rewrites_one_monthly_partition(
    spark, tables, root, folders_read
):
    base_tables = {
        "users": [make_user(1)],
        "subscriptions": [make_subscription(1, user_id=1)],
    }
    monthly_payments = [
        make_payment(n, subscription_id=1, payment_date=date(2024, n, 1))
        for n in range(1, 13)
    ]
    late_payment = make_payment(13, subscription_id=1, payment_date="2024-03-02")
    source = FileSource(spark, tables(payments=monthly_payments, **base_tables))
    before = nightly.run(source, Warehouse(spark, root), RUN_DAY)
    folders_read.clear()
    refresh.incremental_mrr_refresh(
        spark, tables(payments=[late_payment], **base_tables), root
    )
    after = Warehouse(spark, root).snapshot()
    for name in ("mart_mrr_daily", "mart_revenue_by_country"):
        assert len(set(before.folders(name)) & set(after.folders(name))) == 11
    assert len(folders_read & set(before.folders("fact_payments"))) == 1


def test_initial_load_samples_payments_once(
    spark, awkward, root, as_if_huge, keys_sampled
):
    result_df = refresh.incremental_mrr_refresh(spark, awkward, root)
    assert keys_sampled == ["subscription_id"]
    mart_df = result_df.drop("previous_revenue", "added_payments")
    assert_results_equal(
        mart_df, run_duckdb_sql(get_sql_definitions()["mart_mrr_daily"], awkward)
    )


def test_refresh_computes_batch_stats_in_one_scan(spark, tables, root, as_if_huge):
    payments = [make_payment(key, subscription_id=1) for key in (1, 2)]
    source = Tables(
        spark, tables(payments=payments, subscriptions=[make_subscription(1)])
    )
    warehouse = Warehouse(spark, root)
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(lambda _: rows_read.add(1) or True, "boolean")
    refresh.merge_new_payments(
        warehouse, source["payments"].filter("payment_id = 1"), source
    )
    result_df = refresh.merge_new_payments(
        warehouse, source["payments"].filter(count_reads_udf("amount")), source
    )
    assert sorted_rows(result_df, "previous_revenue", "added_payments") == [(100, 1)]
    # The other two scans look up the batch's IDs and copy its rows.
    assert rows_read.value <= 3 * len(payments)


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_refresh_preserves_duplicates_and_nulls(
    spark, tables, root, configure, monkeypatch, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 4)
    # Synthetic edge cases: duplicate and null IDs, a null plan, and one hot subscription key.
    subscriptions = [
        make_subscription(1),
        make_subscription(1),
        make_subscription(2, plan_type=None),
    ]
    first_batch = [
        make_payment(key, subscription_id=1) for key in (1, 1, 2, 3, 4, None)
    ]
    first_batch += [
        make_payment(5, subscription_id=2),
        make_payment(6),
        make_payment(7, subscription_id=3),
    ]
    second_batch = [make_payment(key, subscription_id=1) for key in (1, 8, 8, None)]

    def run_refresh(payments: list[dict]) -> list[tuple]:
        source = tables(payments=payments, subscriptions=subscriptions)
        return sorted_rows(
            refresh.incremental_mrr_refresh(spark, source, root).drop("date")
        )

    null_plan_row = (None, 1, 100, 100.0, None, 0)
    assert run_refresh(first_batch) == [
        null_plan_row,
        ("Basic", 1, 1200, 100.0, None, 12),
    ]
    assert run_refresh(second_batch) == [
        null_plan_row,
        ("Basic", 1, 1800, 100.0, 1200, 6),
    ]
    assert run_refresh([]) == [null_plan_row, ("Basic", 1, 1800, 100.0, 1800, 0)]


def test_user_history_preserves_order_across_dst_transition(spark, tables):
    extract_times = [
        datetime(2025, 3, 9, 1) + timedelta(minutes=20 * i) for i in range(10)
    ]
    rows = [
        make_user_extract(i, user_id=1, country=str(i // 2), extracted_at=extracted_at)
        for i, extracted_at in enumerate(extract_times)
    ]
    history_df = loads.dim_users_history(spark, tables(user_extracts=rows))
    assert sorted_rows(history_df, "version", "valid_from", "valid_to") == list(
        zip(range(1, 6), extract_times[::2], [*extract_times[2::2], None])
    )
