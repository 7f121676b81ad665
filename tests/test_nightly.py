from collections import Counter
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from subtally.jobs import get_sql_definitions
from subtally.plans import (
    analyst_sql,
    billing,
    nightly,
    reports,
    serving,
    single_tables,
)
from subtally.plans.tables import FACTS, MARTS, read
from subtally.sources import FileSource, Warehouse
from subtally.sources.schemas import SchemaError
from tests.support import (
    RUN_DAY,
    assert_results_equal,
    make_payment,
    price,
    collect_rows,
    run_duckdb_sql,
    sorted_rows,
    make_subscription,
    make_user,
)


class SimulatedCrash(BaseException):
    """Raised to abort a run without triggering a retry."""


class FaultyWarehouse(Warehouse):
    """Warehouse that counts writes per table and raises ``errors`` after writes to ``table``."""

    def __init__(self, spark, root, table=None, errors=()):
        super().__init__(spark, root, parallel_writes=1)
        self.failing = table
        self.errors = list(errors)
        self.writes = Counter()

    def write_folders(self, name, df, partitions):
        written = super().write_folders(name, df, partitions)
        self.writes[name] += 1
        if name == self.failing and self.errors:
            raise self.errors.pop()
        return written


@pytest.fixture
def source_paying(tables):
    def make_source(amount: int, **extra_tables) -> str:
        return tables(
            users=[make_user(1, country="KR")],
            subscriptions=[make_subscription(1, user_id=1)],
            payments=[make_payment(1, subscription_id=1, amount=amount)],
            **extra_tables,
        )

    return make_source


@pytest.fixture(scope="module")
def finished(spark, small, tmp_path_factory) -> str:
    """Run the nightly pipeline twice and return the warehouse root."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    for _ in range(2):
        nightly.run(FileSource(spark, small), warehouse, RUN_DAY)
    return warehouse.root


def set_column(source: str, table: str, column: str, values: pa.Array) -> None:
    path = f"{source}/{table}.parquet"
    arrow_table = pq.read_table(path)
    pq.write_table(
        pa.table(
            dict(zip(arrow_table.column_names, arrow_table.columns)) | {column: values}
        ),
        path,
    )


def test_tables_match_sql_definitions_after_rerun(spark, small, finished):
    snapshot = Warehouse(spark, finished).snapshot()
    for name in ("dim_users", "dim_plans", *FACTS, *MARTS):
        assert_results_equal(
            snapshot.table(name), run_duckdb_sql(get_sql_definitions()[name], small)
        )
    for name in ("users", "subscriptions", "payments"):
        assert_results_equal(
            snapshot.table(f"raw_{name}"), run_duckdb_sql(f"FROM {name}", small)
        )


def test_analyst_reports_sample_payments_once(
    spark, small, finished, root, as_if_huge, keys_sampled
):
    totals_df = reports.run_analyst_reports(spark, finished, root)
    assert keys_sampled == ["subscription_id"]
    assert_results_equal(
        totals_df, run_duckdb_sql(get_sql_definitions()["run_analyst_reports"], small)
    )


def test_warehouse_report_reads_only_its_mart(spark, finished):
    files = reports.revenue_by_plan(spark, finished).inputFiles()
    assert files and all("/mart_mrr_daily/" in file for file in files)


def test_failed_stage_is_retried_once(spark, source_paying, root):
    source = FileSource(spark, source_paying(100))
    flaky_warehouse = FaultyWarehouse(spark, root, "fact_payments", [OSError()])
    snapshot = nightly.run(source, flaky_warehouse, RUN_DAY, retry_delay=0)
    assert sorted_rows(snapshot.table("fact_payments"), "net_amount") == [(100,)]
    assert (
        flaky_warehouse.writes["raw_payments"],
        flaky_warehouse.writes["fact_payments"],
    ) == (1, 2)

    failing_warehouse = FaultyWarehouse(spark, root, "raw_users", [OSError()] * 3)
    with pytest.raises(OSError):
        nightly.run(source, failing_warehouse, RUN_DAY, retry_delay=0)
    assert failing_warehouse.writes["raw_users"] == 2


def test_crashed_run_publishes_nothing_and_resumes_from_failed_stage(
    spark, source_paying, root
):
    def read_revenue() -> list:
        revenue_cols = {
            "fact_payments": "net_amount",
            "mart_mrr_daily": "daily_revenue",
            "mart_revenue_by_country": "revenue",
        }
        return list(
            map(sorted_rows, read(spark, root, *revenue_cols), revenue_cols.values())
        )

    nightly.run(FileSource(spark, source_paying(100)), Warehouse(spark, root), RUN_DAY)
    updated_source = FileSource(spark, source_paying(250))
    with pytest.raises(SimulatedCrash):
        nightly.run(
            updated_source,
            FaultyWarehouse(spark, root, "mart_mrr_daily", [SimulatedCrash()]),
            RUN_DAY,
        )
    assert read_revenue() == [[(100,)]] * 3

    resumed_warehouse = FaultyWarehouse(spark, root)
    nightly.run(updated_source, resumed_warehouse, RUN_DAY)
    assert read_revenue() == [[(250,)]] * 3
    assert resumed_warehouse.writes.keys() == MARTS.keys()


def crash_during_mart_build(spark, source: str, root: str) -> None:
    warehouse = FaultyWarehouse(spark, root, "mart_mrr_daily", [SimulatedCrash()])
    with pytest.raises(SimulatedCrash):
        nightly.run(FileSource(spark, source), warehouse, RUN_DAY)


def test_resume_from_mart_stage_does_not_read_payments(
    spark, tables, root, folders_read
):
    # Synthetic edge cases: duplicate IDs, null keys and strings, and an unknown subscription.
    source = tables(
        users=[make_user(1, country="KR"), make_user(1, country=None)],
        subscriptions=[
            *[make_subscription(1, user_id=1)] * 2,
            make_subscription(2, plan_type=None),
        ],
        payments=[make_payment(1, subscription_id=key) for key in (1, 1, 2, 3, None)],
    )
    crash_during_mart_build(spark, source, root)
    folders_read.clear()
    snapshot = nightly.run(FileSource(spark, source), Warehouse(spark, root), RUN_DAY)
    assert not any("payments" in folder for folder in folders_read)
    daily_mart_folders = {
        folder for folder in folders_read if folder.startswith("mart_mrr_daily")
    }
    assert daily_mart_folders == set(snapshot.folders("mart_mrr_daily"))

    day = date(2025, 1, 1)
    assert sorted_rows(snapshot.table("mart_mrr_daily")) == [
        (day, None, 1, 100, 100.0),
        (day, "Basic", 1, 400, 100.0),
    ]
    assert sorted_rows(snapshot.table("mart_revenue_by_country")) == [
        (None, day, 400, 1),
        ("KR", day, 400, 1),
    ]
    assert snapshot.table("revenue_figures").isEmpty()
    unused_folders = snapshot.warehouse.unused_folders(versions_kept=1)
    assert any("/revenue_figures/" in folder for folder in unused_folders)


def test_run_can_restart_from_scratch_after_source_is_fixed(spark, source_paying, root):
    invalid_source = source_paying(100)
    set_column(invalid_source, "payments", "net_amount", pa.array([1]))
    with pytest.raises(SchemaError):
        nightly.daily_warehouse_run(spark, invalid_source, root, retry_delay=0)
    totals_df = nightly.daily_warehouse_run(
        spark, source_paying(250), root, resume=False
    )
    assert ("mart_mrr_daily", 1, 250) in collect_rows(totals_df)


def test_billing_job_in_same_warehouse_does_not_shadow_source(
    spark, source_paying, root
):
    billing.billing_day_run(spark, source_paying(100), root)
    totals = collect_rows(nightly.daily_warehouse_run(spark, source_paying(1000), root))
    for name in ("raw_payments", "fact_payments", "mart_mrr_daily"):
        assert (name, 1, 1000) in totals


REVENUE_RECONCILIATION_SQL = """
    SELECT net_amount FROM {0}fact_payments UNION ALL SELECT daily_revenue FROM {0}mart_mrr_daily
    UNION ALL SELECT revenue FROM {0}mart_revenue_by_country"""


def test_catalog_views_switch_snapshots_atomically(
    spark, source_paying, root, monkeypatch
):
    spark.sql("CREATE DATABASE IF NOT EXISTS shop")
    old_snapshot, new_snapshot = (
        nightly.run(
            FileSource(spark, source_paying(amount)), Warehouse(spark, root), RUN_DAY
        )
        for amount in (100, 250)
    )
    serving.serve_snapshot(old_snapshot, "shop")
    observed, original_sql = [], spark.sql

    def record_revenue() -> None:
        observed.append(
            collect_rows(
                spark.newSession().sql(REVENUE_RECONCILIATION_SQL.format("shop."))
            )
        )

    monkeypatch.setattr(
        spark, "sql", lambda statement: record_revenue() or original_sql(statement)
    )
    serving.serve_snapshot(new_snapshot, "shop")
    record_revenue()
    assert observed == [[(100,)] * 3, [(250,)] * 3]


def test_catalog_view_reads_only_its_table_and_exposes_new_columns(
    spark, tables, source_paying, root
):
    spark.sql("CREATE DATABASE IF NOT EXISTS growing")
    nightly.daily_warehouse_run(spark, tables(), root, database="growing")
    assert spark.newSession().table("growing.fact_payments").isEmpty()
    source = source_paying(100)
    set_column(source, "payments", "card", pa.array(["blue"]))
    nightly.daily_warehouse_run(spark, source, root, database="growing")
    cards_df = spark.newSession().sql(
        "SELECT card FROM growing.fact_payments WHERE amount = 100"
    )
    assert collect_rows(cards_df) == [("blue",)]
    assert all("/fact_payments/" in file for file in cards_df.inputFiles())


def test_analyst_sql_reads_only_published_snapshots(spark, source_paying, root):
    def read_revenue() -> list[tuple]:
        return collect_rows(
            analyst_sql.run_sql(spark, root, REVENUE_RECONCILIATION_SQL.format(""))
        )

    nightly.daily_warehouse_run(spark, source_paying(100), root)
    updated_source = FileSource(spark, source_paying(250))
    with pytest.raises(SimulatedCrash):
        nightly.run(
            updated_source,
            FaultyWarehouse(spark, root, "mart_mrr_daily", [SimulatedCrash()]),
            RUN_DAY,
        )
    assert read_revenue() == [(100,)] * 3
    nightly.daily_warehouse_run(spark, updated_source, root)
    assert read_revenue() == [(250,)] * 3


def test_dim_plans_does_not_update_existing_rows(spark, tables, root):
    single_tables.dim_plans(
        spark, tables(plan_prices=[price("Pro"), price("basic")]), root
    )
    repriced_source = tables(plan_prices=[price("Pro", monthly_price=1)])
    plans_df = single_tables.dim_plans(spark, repriced_source, root)
    assert dict(collect_rows(plans_df)) == {
        "Pro": None,
        "basic": None,
        "Free": 0,
        "Basic": 29000,
        "Enterprise": 149000,
    }


def test_rejects_source_column_colliding_with_derived_column(spark, source_paying):
    source = source_paying(100)
    set_column(source, "subscriptions", "Is_Churned", pa.array([1]))
    with pytest.raises(SchemaError, match="Is_Churned"):
        single_tables.fact_subscriptions(spark, source)
