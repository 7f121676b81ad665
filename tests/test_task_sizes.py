"""Task count scales with payment volume, while task size stays bounded and results are unchanged."""

import re
import uuid
from collections.abc import Callable
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from subtally.jobs import get_sql_definitions
from subtally.operators import marts, reports, skew, star
from subtally.operators.quality import reconcile_revenue
from subtally.operators.revenue import aggregate_by_country_at_payment
from subtally.operators.shifts import decompose_revenue_shift
from subtally.plans import analyst_sql, business_days, refresh
from subtally.plans.books import OperationalTables
from subtally.plans.quality import revenue_reconciliation
from subtally.plans.single_tables import mart_mrr_daily
from subtally.plans.tables import MARTS, read
from subtally.sources import Warehouse
from tests.support import (
    assert_results_equal,
    make_payment,
    run_duckdb_sql,
    sorted_rows,
    make_subscription,
)
from tests.test_scale import get_query_plan

PAYMENT_COUNT = 2_200_000


@pytest.fixture
def many(spark, as_if_huge) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return five tasks' worth of payments (half on one subscription), subscriptions and users."""
    payments = spark.range(PAYMENT_COUNT, numPartitions=2).selectExpr(
        "id AS payment_id",
        "if(id % 2 = 0, 0, id % 2000) AS subscription_id",
        "DATE '2025-01-30' + int(id / 1100000) AS payment_date",
        "'success' AS status",
        "false AS refund_flag",
        "1L AS amount",
        "1L AS net_amount",
    )
    subscriptions = spark.range(2000, numPartitions=1).selectExpr(
        "id AS subscription_id",
        "id AS user_id",
        "'Pro' AS plan_type",
        "DATE '2025' AS start_date",
    )
    users = subscriptions.selectExpr(
        "user_id", "'KR' AS country", "'ads' AS marketing_channel"
    )
    return payments, subscriptions, users


@pytest.fixture
def many_users(spark, many, monkeypatch) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return a few payments, subscriptions (half on one user) and users for seven small tasks."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10_000)
    payments, subscriptions, _ = many
    skewed_user_id = expr("if(user_id < 1000, 0, user_id)")
    users = spark.range(65_000, numPartitions=2).selectExpr(
        "id AS user_id",
        "'' AS email",
        "if(id = 0, 'JP', 'KR') AS country",
        "'ads' AS marketing_channel",
        "DATE '2025-06-20' - int(id % 100) AS signup_date",
    )
    return (
        payments.filter("payment_id < 2000"),
        subscriptions.withColumn("user_id", skewed_user_id),
        users,
    )


def collect_with_task_count(df: DataFrame) -> tuple[list[tuple], int]:
    """Collect a DataFrame and return its sorted rows and the maximum task count of any stage."""
    return run_job_with_task_count(df.sparkSession, lambda: df)


def run_job_with_task_count(
    spark: SparkSession, job_fn: Callable[[], DataFrame]
) -> tuple[list[tuple], int]:
    """Return a job's sorted rows and maximum tasks per stage, including stages it runs eagerly."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        rows = sorted_rows(job_fn())
    finally:
        sc.removeJobTag(tag)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, sc._jsc.sc().statusTracker().getJobIdsForTag(tag))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return rows, max(stage.numTasks for stage in stages if stage)


def test_daily_revenue_uses_one_task_per_500k_payments(many):
    rows, task_count = collect_with_task_count(
        marts.daily_revenue(*many[:2]).drop("date")
    )
    assert rows == [("Pro", 1001, PAYMENT_COUNT // 2, 1.0)] * 2
    assert task_count == 5


def test_daily_mart_matches_sql_with_small_tasks(
    spark, awkward, as_if_huge, monkeypatch
):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    assert_results_equal(
        mart_mrr_daily(spark, awkward),
        run_duckdb_sql(get_sql_definitions()["mart_mrr_daily"], awkward),
    )


def test_revenue_shift_uses_one_task_per_500k_payments(many):
    components = decompose_revenue_shift(*many, date(2025, 1, 31))
    rows, task_count = collect_with_task_count(
        components.filter("segment = 'repeated_charges'").select("after")
    )
    assert rows == [(PAYMENT_COUNT // 2 - 1001,)]
    assert task_count == 5


def test_sum_by_key_preserves_hot_and_null_keys_with_small_tasks(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 5000)
    df = spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1100 END AS key",
        "nullif(id % 4, 0) AS day",
        "nullif(id % 5, 0) AS value",
    )
    sums = skew.sum_by_key(df, "key", "day", value=col("value"))
    assert_results_equal(
        sums, df.groupBy("key", "day").agg(F.sum("value").alias("value"))
    )


def test_country_timelines_use_one_task_per_500k_rows(many, capsys):
    extracts = many[2].selectExpr(
        "user_id",
        "user_id AS extract_id",
        "TIMESTAMP '2025-01-31' AS extracted_at",
        "'JP' country",
    )
    revenue = aggregate_by_country_at_payment(*many, extracts).drop("month")
    revenue.explain()
    exchanges = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "5), REPARTITION_BY" in line
    ]
    assert all(
        any(f"({key}#" in line for line in exchanges)
        for key in ("user_id", "subscription_id")
    )
    assert sorted_rows(revenue) == [
        (country, PAYMENT_COUNT // 2, 1001) for country in ("JP", "KR")
    ]


def test_country_revenue_uses_one_task_per_500k_payments(many):
    assert collect_with_task_count(marts.country_revenue(*many).drop("month")) == (
        [("KR", PAYMENT_COUNT, 1001)],
        5,
    )


def test_revenue_reconciliation_matches_sql_with_small_tasks(
    spark, awkward, as_if_huge, monkeypatch
):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    expected = run_duckdb_sql(get_sql_definitions()["revenue_reconciliation"], awkward)
    assert_results_equal(revenue_reconciliation(spark, awkward), expected)


def test_daily_revenue_keeps_task_count_when_subscriptions_are_broadcast(
    many, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1m")
    rows, task_count = collect_with_task_count(
        marts.daily_revenue(*many[:2]).drop("date")
    )
    assert rows == [("Pro", 1001, PAYMENT_COUNT // 2, 1.0)] * 2
    assert task_count == 5


def test_refresh_detects_new_payments_in_bounded_tasks(spark, many, root):
    payments = many[0]
    payment_id = col("payment_id")
    with Warehouse(spark, root).transaction() as txn:
        refresh._append_new_payments(txn, payments.filter(payment_id >= 2))
        batch = payments.filter((payment_id < 4) | (payment_id == PAYMENT_COUNT - 1))
        assert run_job_with_task_count(
            spark, lambda: refresh._append_new_payments(txn, batch).select(payment_id)
        ) == ([(0,), (1,)], 5)


def test_operational_tables_sync_with_source_in_bounded_tasks(
    spark, many, root, monkeypatch
):
    payments = many[0].withColumn("created_at", lit(None).cast("timestamp_ntz"))
    merge_stats = []

    def record_merge(self: OperationalTables, name: str, updates_df: DataFrame) -> None:
        merge_stats.append(
            collect_with_task_count(updates_df.agg(count("*"), F.min("payment_id")))
        )

    monkeypatch.setattr(OperationalTables, "_merge", record_merge)
    with Warehouse(spark, root).transaction() as txn:
        txn.replace("payments", payments.filter("payment_id < 1000"))
        OperationalTables(
            txn, SimpleNamespace(whole_table=lambda name: payments), "payments"
        )
    assert merge_stats == [([(PAYMENT_COUNT - 1000, 1000)], 5)]


def test_business_day_counts_payments_in_bounded_tasks(many):
    payments, subscriptions, _ = many
    tables = {
        "fact_payments": payments,
        "fact_subscriptions": subscriptions,
        "mart_churn_monthly": marts.build_monthly_churn_mart(
            subscriptions.withColumn("is_churned", lit(0))
        ),
        "mart_mrr_daily": subscriptions.selectExpr("plan_type", "3L AS daily_revenue"),
    }
    metrics = business_days._compute_plan_metrics(SimpleNamespace(table=tables.get))
    assert "5), REPARTITION_BY_NUM" in get_query_plan(metrics)
    assert sorted_rows(metrics) == [("Pro", 2000, 0, PAYMENT_COUNT, 6000)]


def test_default_query_rebalances_column_pruned_payments_before_aggregating(
    spark, many, root
):
    payments, subscriptions, users = many
    fact_subscriptions = subscriptions.selectExpr(
        "*", "0 AS is_churned", "3 AS subscription_days"
    )
    with Warehouse(spark, root).transaction() as txn:
        txn.replace("fact_payments", payments)
        txn.replace("fact_subscriptions", fact_subscriptions)
        txn.replace("dim_users", users)
        txn.replace("dim_plans", star.build_standard_plans(spark))
        for name in MARTS:
            txn.replace(name, spark.range(0))
    result = analyst_sql.warehouse_sql_access(spark, root)
    assert re.search(
        r"Input \[3\].*\n.*\(subscription_id#.*REBALANCE", get_query_plan(result)
    )
    assert sorted_rows(result) == [
        ("Pro", "KR", 2000, 0, 6000, PAYMENT_COUNT, PAYMENT_COUNT, 79000)
    ]


def test_first_vs_renewal_revenue_runs_in_bounded_tasks(many):
    rows, task_count = collect_with_task_count(
        reports.first_vs_renewal_revenue(many[0])
    )
    payment_types = (reports.FIRST_PAYMENT, reports.RENEWAL_PAYMENT)
    assert rows == [
        (payment_type, PAYMENT_COUNT // 2, PAYMENT_COUNT // 2)
        for payment_type in payment_types
    ]
    assert task_count == 5


def test_refunds_are_counted_in_bounded_tasks(many):
    refund_flag = expr("CASE payment_id % 4 WHEN 0 THEN true WHEN 1 THEN false END")
    rates = reports.refund_rate_by_plan(
        many[0].withColumn("refund_flag", refund_flag), many[1]
    )
    assert collect_with_task_count(rates) == (
        [("Pro", PAYMENT_COUNT, PAYMENT_COUNT // 4, 25.0)],
        5,
    )


def test_refund_rate_scans_and_shuffles_payments_once(many):
    plan = get_query_plan(reports.refund_rate_by_plan(*many[:2]))
    assert plan.count(f"Range (0, {PAYMENT_COUNT},") == 1
    # Payments and subscriptions are each shuffled once on the join key.
    assert plan.count("hashpartitioning(subscription_id") == 2


def test_unskewed_payments_are_shuffled_once(many):
    payments = many[0].filter("subscription_id > 0")
    subscriptions = many[1]
    cases = [
        (reports.refund_rate_by_plan(payments, subscriptions), 2),
        (reports.first_vs_renewal_revenue(payments), 1),
        (marts.daily_revenue(payments, subscriptions), 2),
    ]
    for result, table_count in cases:
        assert (
            get_query_plan(result).count("hashpartitioning(subscription_id")
            == table_count
        )


@pytest.mark.parametrize("shared", [True, False])
def test_payment_reports_preserve_edge_case_rows_when_salted(
    spark, tables, as_if_huge, monkeypatch, shared
):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    # Synthetic data: ten payments per variant, so each payment ID appears five times.
    variants = [
        {"subscription_id": 1, "refund_flag": True},
        {"subscription_id": 1, "payment_date": "2025-02-01"},
        {"subscription_id": 2, "status": None},
        {"subscription_id": 3},
        {"subscription_id": None},
    ]
    source = tables(
        subscriptions=[
            make_subscription(1),
            make_subscription(1),
            make_subscription(2, plan_type=None),
        ],
        payments=[
            make_payment(payment_id, **variant)
            for variant in variants
            for payment_id in range(10)
        ],
    )
    payments, subscriptions = read(spark, source, "fact_payments", "fact_subscriptions")
    kwargs = {"hot": skew.HotKeys.find(payments, "subscription_id")} if shared else {}
    assert sorted_rows(
        reports.refund_rate_by_plan(payments, subscriptions, **kwargs)
    ) == [
        (None, 10, 0, 0.0),
        ("Basic", 40, 20, 50.0),
    ]
    assert sorted_rows(reports.first_vs_renewal_revenue(payments, **kwargs)) == [
        (reports.FIRST_PAYMENT, 0, 20),
        (reports.RENEWAL_PAYMENT, 1000, 10),
    ]


def test_country_revenue_keeps_task_count_when_subscription_owners_are_broadcast(
    many, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1m")
    payments, subscriptions, users = many
    revenue = marts.country_revenue(payments, subscriptions.limit(2), users.limit(2))
    assert collect_with_task_count(revenue.drop("month")) == (
        [("KR", PAYMENT_COUNT // 2 + 1100, 2)],
        5,
    )


def test_salting_bounds_partition_size_for_hot_subscription(many, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20_000)
    payments, key = many[0], "subscription_id"
    hot_keys = marts._find_hot_payers(payments, many[1], "plan_type")
    repartitioned = skew.repartition_by_row_count(
        hot_keys.spread(payments, "payment_id"),
        hot_keys.row_count,
        key,
        skew.SALT_COLUMN,
    )
    partition_sizes = repartitioned.groupBy(spark_partition_id()).count()
    max_rows, total_rows = partition_sizes.agg(F.max("count"), F.sum("count")).first()
    assert total_rows == PAYMENT_COUNT
    assert max_rows < 2 * skew.ROWS_PER_TASK


def test_country_report_joins_users_in_bounded_tasks(many_users):
    report = reports.country_revenue_report(marts.country_revenue(*many_users))
    assert collect_with_task_count(report.drop("month")) == (
        [("JP", 1500, 501, 1), ("KR", 500, 500, 2)],
        7,
    )


def test_dim_users_deduplicates_in_bounded_tasks(many_users):
    users = many_users[2]
    duplicates = users.filter("user_id < 100").coalesce(1)
    null_country_users = duplicates.withColumn("country", lit(None).cast("string"))
    rows, task_count = collect_with_task_count(
        star.dim_users(
            users.union(duplicates).union(null_country_users).union(null_country_users)
        )
    )
    assert rows == sorted_rows(users.union(null_country_users))
    assert task_count == 7


def test_revenue_marts_are_built_together_in_bounded_tasks(many_users):
    metrics = marts.revenue_figures(*many_users).select(
        "plan_type", "country", "revenue", "payers"
    )
    rows, task_count = collect_with_task_count(metrics)
    assert rows == [
        (None, "JP", 1500, 501),
        (None, "KR", 500, 500),
        ("Pro", None, 2000, 1001),
    ]
    assert task_count == 7


@pytest.mark.parametrize("least_id", [0, 1], ids=["hot", "even"])
def test_revenue_marts_share_one_payments_join(many, least_id):
    payments = many[0].filter(col("subscription_id") >= least_id)
    plan = get_query_plan(marts.revenue_figures(payments, *many[1:]))
    assert len(re.findall(r"Left keys .*\[subscription_id", plan)) == 1
    # Payments, plans and countries are shuffled once each.
    assert plan.count("hashpartitioning(subscription_id") == 3


def test_reconciliation_finds_missing_users_in_bounded_tasks(spark, many_users):
    payments, subscriptions, users = many_users
    daily = spark.sql("SELECT DATE '2025-01-30' AS date, 2000L AS daily_revenue")
    monthly = spark.sql("SELECT DATE '2025-01-01' AS month, 500L AS revenue")
    reconciliation = reconcile_revenue(
        payments, subscriptions, users.filter("user_id > 0"), daily, monthly
    )
    assert collect_with_task_count(reconciliation.drop("month")) == (
        [(2000, 2000, 500, 0, 1500)],
        7,
    )
