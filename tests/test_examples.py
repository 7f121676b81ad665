"""Test jobs against hand-calculated results at each business rule's boundary dates."""

from datetime import date, timedelta

import pytest

from subtally.plans import billing, churn, customers, forecasts, quality, revenue
from tests.support import (
    make_user_extract,
    make_charge_result,
    make_payment,
    period,
    price,
    sorted_rows,
    make_subscription,
    make_user,
)

JAN, FEB, MAR, APR, MAY, JUN = (date(2025, month, 1) for month in range(1, 7))
PRICES = [price("Basic", monthly_price=10), price("Pro", monthly_price=30)]


def running(
    subscription_id: int,
    user_id: int | None,
    start: str,
    end: str | None = None,
    **overrides
) -> dict:
    return make_subscription(
        subscription_id,
        user_id=user_id,
        start_date=start,
        cancelled_at=end,
        **overrides
    )


def charges(*rows: tuple) -> list[dict]:
    """Build payment rows from (subscription_id, payment_date, amount[, overrides]) tuples."""
    return [
        make_payment(
            payment_id,
            subscription_id=subscription_id,
            payment_date=day,
            amount=amount,
            **dict(*overrides)
        )
        for payment_id, (subscription_id, day, amount, *overrides) in enumerate(rows, 1)
    ]


FAILED = {"status": "failed"}
REFUND = {"refund_flag": True}


def test_net_revenue_retention(spark, tables):
    subscriptions = [
        running(1, 1, "2024-05-31"),
        running(2, 1, "2025-05-31", plan_type="Pro"),
        running(3, 2, "2024-05-01", "2025-05-31", plan_type="Pro"),
        running(4, 3, "2024-06-01"),
    ]
    source = tables(subscriptions=subscriptions, plan_prices=PRICES)
    assert sorted_rows(revenue.net_revenue_retention(spark, source)) == [
        (MAY, 2, 40, 40, 10, 100.0, 25.0)
    ]


def test_recognised_revenue(spark, tables):
    payments = charges(
        (1, "2025-04-01", 90), (1, "2025-04-21", 300), (1, "2025-05-31", 60)
    )
    source = tables(subscriptions=[make_subscription(1)], payments=payments)
    assert sorted_rows(revenue.recognised_revenue(spark, source)) == [
        (APR, "Basic", 390, 190, 200),
        (MAY, "Basic", 60, 202, 58),
    ]


def test_involuntary_churn(spark, tables):
    end_dates = {1: "2025-03-10", 2: "2025-03-10", 3: "2025-03-31", 4: "2025-06-21"}
    payments = charges(
        (1, "2025-03-10", 5, FAILED),
        (1, "2025-03-11", 5),
        (2, "2025-03-09", 5, FAILED),
        (2, "2025-03-09", 5),
        (4, "2025-06-01", 5, FAILED),
    )
    subscriptions = [
        running(key, key, "2025-01-01", end) for key, end in end_dates.items()
    ]
    source = tables(subscriptions=subscriptions, payments=payments)
    assert sorted_rows(churn.involuntary_churn(spark, source)) == [
        (MAR, "Basic", 3, 1, 33.33)
    ]


def test_winback_rate(spark, tables):
    reactivation_dates = {1: "2025-06-18", 2: "2025-06-19", 3: "2025-03-20"}
    subscriptions = [
        running(key, key, "2025-01-01", "2025-03-20") for key in reactivation_dates
    ]
    subscriptions += [
        running(10 + key, key, start) for key, start in reactivation_dates.items()
    ]
    subscriptions += [running(4, 4, "2025-01-01", "2025-03-21")]
    result_df = churn.winback_rate(spark, tables(subscriptions=subscriptions))
    assert sorted_rows(result_df) == [(MAR, 2, 1, 50.0, 90.0)]


def test_provider_reconciliation(spark, tables):
    days = ["2025-01-05", "2025-03-05", "2025-06-09", *["2025-06-10"] * 4]
    payments = charges(*((1, day, 100) for day in days))
    date_fields = {"charge_date": "2025-06-10", "occurred_at": "2025-06-10 23:00"}
    charge_results = [
        make_charge_result(
            1, payment_id=1, charge_date="2025-01-05", outcome="refunded"
        ),
        make_charge_result(2, payment_id=5, outcome="pending", **date_fields),
        make_charge_result(3, payment_id=6, outcome=None, **date_fields),
        make_charge_result(4, payment_id=6, **date_fields),
        make_charge_result(5, payment_id=7, amount=90, **date_fields),
        make_charge_result(6, payment_id=8, charge_date="2025-06-18"),
        make_charge_result(7, payment_id=9, charge_date="2025-06-19"),
    ]
    result_df = quality.provider_reconciliation(
        spark, tables(payments=payments, charge_results=charge_results)
    )
    assert sorted_rows(result_df.drop("payment_date")) == [
        (1, "outcome_differs", 100, -100),
        (4, "not_reported", 100, None),
        (5, "unrecognised_outcome", 100, None),
        (7, "amount_differs", 100, 90),
        (8, "not_booked", None, 100),
    ]


def test_late_arrival_profile(spark, tables):
    insert_times = [
        "2025-01-01 23:59",
        "2025-01-04 00:00",
        "2025-05-01 12:00",
        "2025-05-02 00:00",
        None,
    ]
    source = tables(
        users=[
            make_user(key, created_at=timestamp)
            for key, timestamp in enumerate(insert_times)
        ]
    )
    result_df = quality.late_arrival_profile(spark, source).filter(
        "table_name = 'users'"
    )
    arrivals_by_lag = {0: 1, 1: 1, 3: 2, 7: 2, 14: 2, 30: 2, 60: 2, 120: 3}
    assert sorted_rows(result_df) == [
        ("users", days, 4, n, 25.0 * n) for days, n in arrivals_by_lag.items()
    ]


def test_price_realisation(spark, tables):
    history = [
        period(1, monthly_price=999, valid_from="2025-01-02"),
        period(2, monthly_price=50, valid_from="2025-01-10", valid_to="2025-01-12"),
        period(3, monthly_price=100, valid_from="2025-01-02"),
        period(4, monthly_price=None, valid_from="2025-02-01"),
    ]
    days = ["2025-01-01", "2025-01-02", "2025-01-11", "2025-01-12", "2025-02-01"]
    payments = charges(*((1, day, 80, REFUND) for day in days))
    source = tables(
        subscriptions=[make_subscription(1)],
        payments=payments,
        plan_price_history=history,
    )
    assert sorted_rows(revenue.price_realisation(spark, source)) == [
        (JAN, "Basic", 4, 1, 250, 240, 40, 30, 96.0),
        (FEB, "Basic", 1, 1, 0, 0, 0, 0, None),
    ]


def test_mrr_movements(spark, tables):
    subscriptions = [
        running(1, 1, "2025-01-31", "2025-04-30"),
        running(2, 1, "2025-02-01", "2025-03-01", plan_type="Pro"),
        running(3, 1, "2025-05-31", plan_type="Pro"),
        running(4, None, "2025-01-01"),
    ]
    source = tables(subscriptions=subscriptions, plan_prices=PRICES)
    assert sorted_rows(revenue.mrr_movements(spark, source)) == [
        (JAN, 0, 10, 0, 0, 0, 0, 10),
        (FEB, 10, 0, 0, 30, 0, 0, 40),
        (MAR, 40, 0, 0, 0, 30, 0, 10),
        (APR, 10, 0, 0, 0, 0, 10, 0),
        (MAY, 0, 0, 30, 0, 0, 0, 30),
    ]


def test_contracted_mrr_daily(spark, tables):
    subscriptions = [
        running(1, 1, "2025-06-17", "2025-06-19"),
        running(2, None, "2025-06-18"),
        running(3, 1, "2025-06-10", "2025-06-10"),
        running(4, 1, "2025-06-20", plan_type="pro"),
    ]
    source = tables(subscriptions=subscriptions, plan_prices=PRICES)
    actual = sorted_rows(revenue.contracted_mrr_daily(spark, source))
    assert [(day.day, *rest) for day, *rest in actual] == [
        (17, "Basic", 1, 10),
        (18, "Basic", 2, 20),
        (19, "Basic", 1, 10),
        (20, "Basic", 1, 10),
        (20, "pro", 1, None),
    ]


def test_rolling_arpu(spark, tables):
    subscriptions = [
        make_subscription(key, user_id=user_id)
        for key, user_id in enumerate([7, 7, 8, None])
    ]
    payments = charges(
        (0, MAY, 100), (1, "2025-05-30", 50), (2, "2025-05-30", 30, REFUND), (3, APR, 9)
    )
    result_df = revenue.rolling_arpu(
        spark, tables(subscriptions=subscriptions, payments=payments)
    )
    expected_metrics = [(100, 1, 100.0)] * 29 + [(120, 2, 60.0)] + [(20, 2, 10.0)] * 21
    assert sorted_rows(result_df) == [
        (MAY + timedelta(n), *row) for n, row in enumerate(expected_metrics)
    ]


def test_revenue_drilldown(spark, tables):
    source = tables(
        users=[make_user(1, marketing_channel="Ads")],
        subscriptions=[
            make_subscription(1, user_id=1),
            make_subscription(2, user_id=2),
        ],
        payments=charges((1, "2025-01-31", 10), (1, FEB, 30), (2, FEB, 99)),
    )
    actual = sorted_rows(revenue.revenue_drilldown(spark, source))
    assert len(actual) == 8 * 2 + 8
    assert actual[:2] == [
        (0, JAN, "Basic", None, "Ads", 10, 1, 1),
        (0, FEB, "Basic", None, "Ads", 30, 1, 1),
    ]
    assert actual[16] == (8, None, "Basic", None, "Ads", 40, 2, 1)
    assert actual[-1] == (15, None, None, None, None, 40, 2, 1)


def test_revenue_by_country_at_payment(spark, tables):
    extracts = [
        ("US", "2025-01-10 23:59"),
        ("FR", "2025-01-20 02:00"),
        (None, "2025-01-20 02:00"),
    ]
    source = tables(
        users=[make_user(1, country="KR")],
        subscriptions=[make_subscription(1, user_id=1)],
        user_extracts=[
            make_user_extract(key, user_id=1, country=country, extracted_at=timestamp)
            for key, (country, timestamp) in enumerate(extracts)
        ],
        payments=charges(*((1, date(2025, 1, day), day) for day in (9, 10, 19, 20))),
    )
    assert sorted_rows(revenue.revenue_by_country_at_payment(spark, source)) == [
        (None, JAN, 20, 1),
        ("KR", JAN, 9, 1),
        ("US", JAN, 29, 1),
    ]


def test_failed_payment_recovery(spark, tables):
    payments = charges(
        (1, "2025-01-05", 1, FAILED),
        (1, "2025-01-06", 2, FAILED),
        (1, "2025-01-20", 4, FAILED),
        (1, "2025-01-20", 8, REFUND),
        (1, "2025-01-20", 16, FAILED),
    )
    source = tables(subscriptions=[make_subscription(1)], payments=payments)
    result_df = revenue.failed_payment_recovery(spark, source)
    assert sorted_rows(result_df) == [(JAN, "Basic", 4, 2, 17, 7.0)]


def test_missed_renewals(spark, tables):
    subscriptions = [
        running(1, 1, "2025-01-31"),
        running(2, 1, "2025-03-10", "2025-04-10"),
        running(3, 1, "2025-05-18", plan_type="Team"),
        running(4, 1, "2025-05-19"),
    ]
    payments = charges((1, "2025-03-31", 0, FAILED), (1, JUN, 10))
    source = tables(subscriptions=subscriptions, payments=payments, plan_prices=PRICES)
    assert sorted_rows(billing.missed_renewals(spark, source)) == [
        (1, date(2025, 5, 31), "Basic", 10),
        (3, date(2025, 6, 18), "Team", None),
    ]


def test_calendar_churn_rate(spark, tables):
    end_dates = ["2025-03-31", "2025-04-01", "2025-05-31", "2025-06-01"]
    source = tables(
        subscriptions=[
            running(n, 1, "2025-03-31", end) for n, end in enumerate(end_dates)
        ]
    )
    assert sorted_rows(churn.calendar_churn_rate(spark, source)) == [
        (APR, "Basic", 3, 1, 33.33),
        (MAY, "Basic", 2, 1, 50.0),
    ]


@pytest.fixture(scope="module")
def observed_until_march(tables) -> str:
    """Subscriptions observed for 60, 60, 30 and 29 days; the first two churn on days 30 and 31."""
    return tables(
        subscriptions=[
            running(1, 1, "2025-01-01", "2025-01-31", created_at="2025-03-02 23:00"),
            running(2, 1, "2025-01-01", "2025-02-01"),
            running(3, 1, "2025-01-31"),
            running(4, 1, "2025-02-01", "2025-02-02"),
        ]
    )


def test_churn30_observation_ends(spark, observed_until_march):
    assert sorted_rows(churn.churn30_observation_ends(spark, observed_until_march)) == [
        ("max_created_at", JAN, date(2025, 3, 2), 3, 1, 33.33),
        ("max_start_date", JAN, FEB, 2, 1, 50.0),
        ("run_day", JAN, date(2025, 6, 20), 3, 1, 33.33),
        ("run_day", FEB, date(2025, 6, 20), 1, 1, 100.0),
    ]


def test_churn_by_horizon(spark, observed_until_march):
    churn_30d, churn_60d = sorted_rows(
        churn.churn_by_horizon(spark, observed_until_march)
    )
    assert churn_30d == pytest.approx(
        (30, "Basic", None, 3, 1, 1 / 3, 0.06149, 0.79235), abs=1e-5
    )
    assert churn_60d == pytest.approx(
        (60, "Basic", None, 2, 2, 1, 0.34237, 1), abs=1e-5
    )


def test_cohort_retention_matrix(spark, observed_until_march):
    assert sorted_rows(churn.cohort_retention_matrix(spark, observed_until_march)) == [
        (JAN, 30, 3, 2, 66.67),
        (JAN, 60, 2, 0, 0.0),
    ]


@pytest.fixture(scope="module")
def four_users(tables) -> str:
    """User 1 renews, user 2 pays once on each of two plans, and user 3 has a failed payment."""
    return tables(
        users=[
            make_user(key, signup_date="2025-03-31", country="KR")
            for key in (1, 2, 3, 4)
        ],
        subscriptions=[
            running(1, 1, "2025-06-10", "2025-06-21"),
            running(2, 2, "2025-04-01", "2025-06-20"),
            running(3, 2, "2025-04-01", plan_type="Pro"),
            running(4, 3, "2025-04-01", "2025-03-01"),
        ],
        payments=charges(
            (1, FEB, 8),
            (1, "2025-06-21", 52),
            (2, "2025-05-31", 100),
            (3, JUN, 40, REFUND),
            (4, APR, 7, FAILED),
        ),
    )


def test_cohort_ltv_curve(spark, four_users):
    assert sorted_rows(customers.cohort_ltv_curve(spark, four_users)) == [
        (MAR, None, 0, 4, 8, 8, 2.0),
        (MAR, None, 1, 4, 0, 8, 2.0),
        (MAR, None, 2, 4, 100, 108, 27.0),
    ]


def test_ltv_estimate(spark, four_users):
    assert sorted_rows(customers.ltv_estimate(spark, four_users)) == [
        ("Basic", None, 3, 2, 90, 108, 45.0, 54.0),
        ("Pro", None, 1, 0, 80, -40, None, None),
    ]


def test_conversion_funnel(spark, four_users):
    result_df = customers.conversion_funnel(spark, four_users)
    assert sorted_rows(result_df) == [(MAR, None, 4, 3, 2, 1, 50.0)]


def test_user_summary(spark, four_users):
    assert sorted_rows(customers.user_summary(spark, four_users)) == [
        (1, 1, 1, "Basic", 2, 0, 0, 60, FEB, date(2025, 6, 21)),
        (2, 2, 1, "Pro", 2, 1, 0, 60, date(2025, 5, 31), JUN),
        (3, 1, 1, "Basic", 0, 0, 1, 0, None, None),
        (4, 0, 0, None, 0, 0, 0, 0, None, None),
    ]


def test_top_users_by_country(spark, four_users):
    assert sorted_rows(customers.top_users_by_country(spark, four_users)) == [
        ("KR", 1, 1, 60, 0.5),
        ("KR", 2, 2, 60, 0.5),
    ]


def test_daily_revenue_alerts(spark, tables):
    start = date(2025, 5, 20)
    amounts = [*[56] * 28, 28, 27]
    payments = charges(
        *((1, start + timedelta(n), amount) for n, amount in enumerate(amounts))
    )
    source = tables(subscriptions=[make_subscription(1)], payments=payments)
    assert sorted_rows(quality.daily_revenue_alerts(spark, source))[27:] == [
        (date(2025, 6, 16), 56, None, None),
        (date(2025, 6, 17), 28, 56.0, None),
        (date(2025, 6, 18), 27, 55.0, "drop"),
        (date(2025, 6, 19), 0, 1511 / 28, "empty"),
    ]


def test_duplicate_charges(spark, tables):
    payments = charges(
        (9, JAN, 5, REFUND), *[(9, JAN, 5)] * 3, *[(9, JAN, 0), (None, JAN, 5)] * 2
    )
    result_df = quality.duplicate_charges(spark, tables(payments=payments))
    assert sorted_rows(result_df) == [(9, JAN, 5, 3, 2, 10)]


def test_plan_mix_projection(spark, tables):
    subscriptions = [
        running(1, 1, "2025-04-30"),
        running(2, 2, "2025-04-01", "2025-05-31"),
        running(3, 3, "2025-05-31", plan_type="Pro"),
    ]
    result_df = forecasts.plan_mix_projection(
        spark, tables(subscriptions=subscriptions), months=2
    )
    assert sorted_rows(result_df) == [
        *[(1, None, 1.5), (1, "Basic", 0.5), (1, "Pro", 1.0)],
        *[(2, None, 1.75), (2, "Basic", 0.25), (2, "Pro", 1.0)],
    ]
