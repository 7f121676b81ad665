from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from subtally.jobs import get_sql_definitions
from subtally.plans import quality
from subtally.sources import Warehouse
from tests.support import (
    make_payment,
    collect_rows,
    run_duckdb_sql,
    sorted_rows,
    make_subscription,
    make_user,
)


def get_top_contributors(attribution_df, metric: str) -> dict[str, tuple]:
    """Return the most-changed segment in each dimension and its share of the metric shift."""
    top_df = attribution_df.filter((col("metric") == metric) & (col("position") == 1))
    rows = collect_rows(
        top_df, "dimension", "period", "segment", "share_of_shift", "is_data_fault"
    )
    return {
        dimension: (period, segment, round(share, 6), is_fault)
        for dimension, period, segment, share, is_fault in rows
    }


def write_source_with_anomaly(tables, inject_anomaly) -> str:
    """Write daily payments for four subscribers in two countries, with a KR anomaly on day 50."""
    keys, start_date = range(4), date(2025, 4, 1)
    payments = []
    for day_offset in range(79):
        for key in keys:
            row = make_payment(
                0, subscription_id=key, payment_date=start_date + timedelta(day_offset)
            )
            payments += inject_anomaly(row) if day_offset == 49 and key < 2 else [row]
    return tables(
        users=[make_user(key, country="KR" if key < 2 else "US") for key in keys],
        subscriptions=[make_subscription(key, user_id=key) for key in keys],
        payments=[row | {"payment_id": key} for key, row in enumerate(payments)],
    )


@pytest.mark.parametrize(
    ("cause", "is_fault", "spoil"),
    [
        ("failed_charges", False, lambda row: [row | {"status": "failed"}]),
        ("unrecognised_status", True, lambda row: [row | {"status": "SUCCESS"}]),
        ("repeated_charges", True, lambda row: [row, row]),
    ],
)
def test_injected_revenue_anomaly_is_attributed_to_root_cause(
    spark, tables, cause, is_fault, spoil
):
    anomaly_date = date(2025, 5, 20)
    source = write_source_with_anomaly(tables, spoil)
    contributors = get_top_contributors(
        quality.explain_metric_shift(spark, source), "daily_revenue"
    )
    assert contributors["cause"] == (anomaly_date, cause, 1.0, is_fault)
    assert contributors["country"] == (anomaly_date, "KR", 1.0, False)


def test_churn_drop_is_attributed_to_immature_cohort(spark, tables):
    start_dates = [date(2025, month, 1) for month in (3, 4, 5, 6) for _ in range(10)]
    rows = [
        make_subscription(key, start_date=start)
        for key, start in enumerate(start_dates)
    ]
    for row in rows[:30:2]:
        row["cancelled_at"] = row["start_date"] + timedelta(30)
    source = tables(subscriptions=rows)
    contributors = get_top_contributors(
        quality.explain_metric_shift(spark, source), "churn_rate_pct"
    )
    assert contributors["cause"] == (date(2025, 6, 1), "longer_observed", 1.0, False)


def test_churn_drop_is_attributed_to_missing_cancel_dates(spark, tables):
    rows = [
        make_subscription(
            1, start_date="2025-01-31", status="cancelled", cancelled_at="2025-03-01"
        ),
        make_subscription(2, start_date="2025-01-01"),
        make_subscription(3, start_date="2025-02-28", status="cancelled"),
        make_subscription(4, start_date="2025-02-01"),
    ]
    source = tables(subscriptions=rows)
    contributors = get_top_contributors(
        quality.explain_metric_shift(spark, source), "churn_rate_pct"
    )
    assert contributors["cause"] == (date(2025, 2, 1), "cancel_date_missing", 1.0, True)


def test_mix_shift_is_distinguished_from_rate_change(spark, tables):
    cohort_sizes = {("Basic", 1): 2, ("Pro", 1): 8, ("Basic", 2): 8, ("Pro", 2): 2}
    rows = []
    for (plan, month), size in cohort_sizes.items():
        for i in range(size):
            end = date(2025, month, 20) if plan == "Basic" and i % 2 else None
            start = date(2025, month, 1)
            rows.append(
                make_subscription(
                    len(rows), plan_type=plan, start_date=start, cancelled_at=end
                )
            )
    attribution_df = quality.explain_metric_shift(spark, tables(subscriptions=rows))
    (basic_effects,) = collect_rows(
        attribution_df.filter("segment = 'Basic'"), "volume_effect", "rate_effect"
    )
    assert basic_effects == pytest.approx((30, 0))


def test_dimension_totals_reconcile_with_marts(spark, awkward):
    day, month = date(2025, 6, 13), date(2025, 5, 1)
    revenue = Counter()
    started = Counter()
    churned = Counter()
    for payment_date, _, _, amount, _ in collect_rows(
        run_duckdb_sql(get_sql_definitions()["mart_mrr_daily"], awkward)
    ):
        revenue[payment_date] += amount
    for cohort, _, new_count, churned_count, _ in collect_rows(
        run_duckdb_sql(get_sql_definitions()["mart_churn_monthly"], awkward)
    ):
        started[cohort] += new_count
        churned[cohort] += churned_count
    baseline = sum(revenue[day - timedelta(days_ago)] for days_ago in range(1, 29)) / 28
    expected = {
        "daily_revenue": [baseline, revenue[day]],
        "churn_rate_pct": [
            100 * churned[m] / started[m] for m in (date(2025, 4, 1), month)
        ],
    }
    attribution_df = quality.explain_metric_shift(
        spark, awkward, revenue_day=day, churn_month=month
    )
    by_dimension = attribution_df.groupBy("metric", "dimension")
    totals = collect_rows(by_dimension.sum("before", "after", "share_of_shift"))
    assert len(totals) == 11
    for metric, _, *actual in totals:
        assert actual == pytest.approx([*expected[metric], 1])


def test_audit_records_all_rule_violations_per_row(spark, tables, root):
    source = tables(
        subscriptions=[
            make_subscription(1, user_id=9, plan_type="pro", cancelled_at="2024-12-31")
        ],
        payments=[
            make_payment(5, subscription_id=1, status=None, refund_flag=True),
            make_payment(6),
        ],
    )
    quality.source_rule_audit(spark, source, root)
    assert sorted_rows(Warehouse(spark, root).table("rule_findings"), "id", "rule") == [
        (1, "cancel_state_mismatch"),
        (1, "cancelled_before_start"),
        (1, "plan_invalid"),
        (1, "user_unknown"),
        (5, "paid_after_cancel"),
        (5, "payment_status_invalid"),
        (5, "refund_without_success"),
        (6, "subscription_missing"),
    ]
