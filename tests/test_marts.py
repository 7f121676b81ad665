"""Example-based tests for the marts' business rules."""

from datetime import date

import pytest

from subtally.operators import marts, skew, star
from subtally.plans import reports, single_tables
from subtally.plans.tables import read
from tests.support import (
    RUN_DAY,
    make_payment,
    collect_rows,
    sorted_rows,
    make_subscription,
    make_user,
)


def test_refunded_payment_counts_as_paying_and_reduces_revenue(spark, tables):
    payments = [
        make_payment(1, subscription_id=1, amount=100, refund_flag=None),
        make_payment(2, subscription_id=1, amount=100, refund_flag=False),
        make_payment(3, subscription_id=2, amount=50, refund_flag=True),
        make_payment(4, subscription_id=3, status="failed"),
        make_payment(5, subscription_id=None),
    ]
    source = tables(subscriptions=map(make_subscription, (1, 2, 3)), payments=payments)
    mart_df = single_tables.mart_mrr_daily(spark, source)
    assert collect_rows(mart_df) == [(date(2025, 1, 1), "Basic", 2, 150, 50.0)]
    assert collect_rows(reports.refund_rate_by_plan(spark, source)) == [
        ("Basic", 4, 1, 25.0)
    ]


def test_all_payments_on_first_paid_date_count_as_first_payments(spark, tables):
    payments = [
        make_payment(1, subscription_id=1, payment_date="2025-01-01", status="failed"),
        *(
            make_payment(key, subscription_id=1, payment_date="2025-01-03")
            for key in (2, 3)
        ),
    ]
    result_df = reports.first_vs_renewal_revenue(spark, tables(payments=payments))
    assert collect_rows(result_df) == [("First Payment", 200, 2)]


def test_duplicate_user_id_doubles_sums_but_not_distinct_counts(spark, tables):
    emails = ["old@example.com", "new@example.com", "new@example.com"]
    source = tables(
        users=[
            make_user(1, email=email, country="KR", signup_date=RUN_DAY)
            for email in emails
        ],
        subscriptions=[make_subscription(1, user_id=1)],
        payments=[make_payment(1, subscription_id=1)],
    )
    users_df, *fact_dfs = read(
        spark, source, "users", "fact_payments", "fact_subscriptions"
    )
    users_df = star.dim_users(users_df)
    assert sorted_rows(marts.country_revenue(*fact_dfs, users_df)) == [
        ("KR", date(2025, 1, 1), 200, 1)
    ]
    assert collect_rows(marts.build_user_cohorts_mart(users_df, RUN_DAY)) == [
        (date(2025, 6, 1), None, 2, 1, 1)
    ]


@pytest.mark.parametrize("sampled", [0.001, 1.0], ids=["even", "hot"])
def test_revenue_marts_preserve_duplicates_and_nulls(
    spark, tables, as_if_huge, monkeypatch, sampled
):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", sampled)
    jan_1 = date(2025, 1, 1)
    jan_2 = date(2025, 1, 2)
    feb_1 = date(2025, 2, 1)
    # Synthetic edge cases: duplicate IDs and a null plan, country, user ID and payment date.
    payment_dates = [None, jan_1, jan_2, feb_1] * 2
    source = tables(
        users=[make_user(1, country="KR"), make_user(1, country="KR"), make_user(2)],
        subscriptions=[
            *(make_subscription(1, user_id=user_id) for user_id in (1, 2)),
            make_subscription(2, user_id=2, plan_type=None),
            make_subscription(3),
        ],
        payments=[
            *(
                make_payment(key, subscription_id=1, payment_date=day)
                for key, day in enumerate(payment_dates)
            ),
            *(make_payment(9, subscription_id=key) for key in (2, 2, 3, 4, None)),
        ],
    )
    input_dfs = read(spark, source, "fact_payments", "fact_subscriptions", "dim_users")
    daily_df, by_country_df = marts.build_revenue_marts(
        marts.revenue_figures(*input_dfs)
    )
    assert sorted_rows(daily_df.drop("arpu")) == [
        (None, "Basic", 1, 400),
        (jan_1, None, 1, 200),
        (jan_1, "Basic", 2, 500),
        (jan_2, "Basic", 1, 400),
        (feb_1, "Basic", 1, 400),
    ]
    assert sorted_rows(by_country_df) == [
        (None, None, 200, 1),
        (None, jan_1, 600, 2),
        (None, feb_1, 200, 1),
        ("KR", None, 400, 1),
        ("KR", jan_1, 800, 1),
        ("KR", feb_1, 400, 1),
    ]
