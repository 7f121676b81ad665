from datetime import date, timedelta

import numpy as np
import pytest

from subtally.plans import churn, forecasts
from subtally.sources import Warehouse
from tests.support import (
    assert_results_equal,
    make_payment,
    price,
    read_tables,
    collect_rows,
    run_duckdb_sql,
    make_subscription,
    make_user,
)

QUARTER_CUT_OFF = date(2025, 3, 20)
MONTH_CUT_OFF = date(2025, 5, 21)

PAID_CTE = """WITH paid AS (
    SELECT user_id, plan_type, payment_date, if(refund_flag, -amount, amount) AS net
    FROM payments p JOIN subscriptions USING (subscription_id) WHERE p.status = 'success'
)"""
CHURNED_SQL = """
    SELECT subscription_id, coalesce(cancelled_at <= '2025-06-18', false)::INT AS churned
    FROM subscriptions
    WHERE start_date <= '2025-03-20' AND (cancelled_at IS NULL OR cancelled_at > '2025-03-20')"""
USER_REVENUE_SQL = f"""{PAID_CTE}
    SELECT user_id,
        sum(if(payment_date BETWEEN '2025-03-21' AND '2025-06-18', net, 0))::BIGINT actual_revenue
    FROM users LEFT JOIN paid USING (user_id) WHERE signup_date <= '2025-03-20' GROUP BY ALL"""
PLAN_REVENUE_SQL = f"""{PAID_CTE}, wanted AS (
        SELECT DATE '2025-05-22' + unnest(range(28))::INT AS payment_date, plan_type
        FROM (SELECT DISTINCT plan_type FROM paid WHERE payment_date <= '2025-05-21')
    )
    SELECT payment_date AS date, plan_type, coalesce(sum(net), 0)::BIGINT AS actual_revenue
    FROM wanted LEFT JOIN paid USING (payment_date, plan_type) GROUP BY ALL"""
PAYERS_SQL = f"""{PAID_CTE}
    SELECT user_id, greatest(DATE '2025-06-20' - max(payment_date), 0)::INT AS recency_days,
        count(*) AS paid_count, sum(net)::BIGINT AS net_revenue
    FROM paid SEMI JOIN users USING (user_id) GROUP BY ALL"""


def perturb_after_cutoff(source: str, cut_off: date) -> dict[str, list[dict]]:
    """Return the source tables with subscription statuses and post-cutoff data altered."""
    data = read_tables(source, "users", "subscriptions", "payments", "plan_prices")
    data["users"] = [row for row in data["users"] if row["signup_date"] <= cut_off]
    for row in data["subscriptions"]:
        row["status"] = "paused"
        if row["start_date"] > cut_off:
            row.update(start_date=row["start_date"] + timedelta(9), user_id=None)
        if row["cancelled_at"] is None:
            row["cancelled_at"] = cut_off + timedelta(1)
        elif row["cancelled_at"] > cut_off:
            row["cancelled_at"] = None
    for row in data["payments"]:
        if row["payment_date"] > cut_off:
            row.update(
                amount=7, status="failed" if row["status"] == "success" else "success"
            )
    return data


@pytest.mark.parametrize(("data", "least_area"), [("medium", 0.60), ("large", 0.65)])
def test_churn_scores_meet_min_auc_and_are_calibrated(
    spark, root, request, data, least_area
):
    scores = forecasts.churn_risk_scores(spark, request.getfixturevalue(data), root)
    scores = scores.toArrow().to_pandas()
    churned, retained = (
        np.sort(scores.risk[scores.churned == label]) for label in (1, 0)
    )
    ranks = (
        np.searchsorted(retained, churned, "left")
        + np.searchsorted(retained, churned, "right")
    ) / 2
    auc = ranks.mean() / len(retained)
    assert auc >= least_area
    assert scores.risk.mean() == pytest.approx(scores.churned.mean(), rel=0.3)
    metrics = Warehouse(spark, root).table("churn_risk_scores_quality").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=1e-3)


@pytest.mark.parametrize("data", ["medium", "large"])
def test_user_value_forecast_error_is_within_tolerance(spark, root, request, data):
    predictions = forecasts.user_value_forecast(
        spark, request.getfixturevalue(data), root
    )
    predictions = predictions.toArrow().to_pandas()
    total_abs_error = (
        (predictions.predicted_revenue - predictions.actual_revenue).abs().sum()
    )
    relative_error = total_abs_error / predictions.actual_revenue.abs().sum()
    assert relative_error <= 0.45
    metrics = Warehouse(spark, root).table("user_value_forecast_quality").first()
    assert metrics.relative_error == pytest.approx(relative_error)


def test_daily_revenue_forecast_error_is_within_tolerance(spark, large, root):
    predictions = (
        forecasts.daily_revenue_forecast(spark, large, root).toArrow().to_pandas()
    )
    daily_totals = predictions.groupby("date")[
        ["actual_revenue", "forecast_revenue"]
    ].sum()
    total_abs_error = (
        (daily_totals.forecast_revenue - daily_totals.actual_revenue).abs().sum()
    )
    assert (
        len(daily_totals) == 28
        and total_abs_error <= 0.15 * daily_totals.actual_revenue.sum()
    )
    metrics_df = Warehouse(spark, root).table("daily_revenue_forecast_quality")
    assert metrics_df.count() == predictions.plan_type.nunique()


@pytest.mark.parametrize(
    ("job", "cut_off", "facts"),
    [
        (forecasts.churn_risk_scores, QUARTER_CUT_OFF, CHURNED_SQL),
        (forecasts.user_value_forecast, QUARTER_CUT_OFF, USER_REVENUE_SQL),
        (forecasts.daily_revenue_forecast, MONTH_CUT_OFF, PLAN_REVENUE_SQL),
    ],
    ids=["churn", "user_value", "daily_revenue"],
)
def test_labels_match_sql_and_do_not_leak_into_predictions(
    spark, awkward, tables, job, cut_off, facts
):
    result_df = job(spark, awkward)
    *_, label_col, prediction_col = result_df.columns
    assert_results_equal(result_df.drop(prediction_col), run_duckdb_sql(facts, awkward))
    assert np.isfinite(
        np.array(collect_rows(result_df, prediction_col), dtype=float)
    ).all()
    perturbed_df = job(spark, tables(**perturb_after_cutoff(awkward, cut_off)))
    assert_results_equal(perturbed_df.drop(label_col), result_df.drop(label_col))


@pytest.mark.parametrize("data", ["small", "medium", "large"])
def test_user_segments_have_low_within_cluster_variance(spark, request, data):
    source = request.getfixturevalue(data)
    result_df = forecasts.user_segments(spark, source)
    assert_results_equal(result_df.drop("segment"), run_duckdb_sql(PAYERS_SQL, source))
    users = result_df.toArrow().to_pandas()
    feature_cols = ["recency_days", "paid_count", "net_revenue"]
    features = np.log1p(users[feature_cols].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    inertia = (
        ((features - features.groupby(users.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert inertia <= 0.3 * (features**2).to_numpy().sum()
    assert set(users.segment) == set(range(5))
    assert users.groupby(feature_cols).segment.nunique().max() == 1


def test_identical_users_form_one_segment(spark, tables):
    source = tables(
        users=map(make_user, range(3)),
        subscriptions=[make_subscription(key, user_id=key) for key in range(3)],
        payments=[make_payment(key, subscription_id=key) for key in range(3)],
    )
    assert collect_rows(forecasts.user_segments(spark, source), "segment") == [(0,)] * 3


def test_churn_scores_distinguish_rare_plans(spark, tables):
    plans = [f"plan {i % 70}" for i in range(700)] + ["fickle", "loyal"]
    rows = [
        make_subscription(key, plan_type=plan, start_date="2024-06-01")
        for key, plan in enumerate(plans)
    ]
    churned_fields = {
        "plan_type": "fickle",
        "start_date": "2022-06-01",
        "cancelled_at": "2022-09-01",
    }
    rows += [make_subscription(key, **churned_fields) for key in range(1000, 1005)]
    scores_df = forecasts.churn_risk_scores(spark, tables(subscriptions=rows))
    risk_by_id = dict(collect_rows(scores_df, "subscription_id", "risk"))
    assert risk_by_id[700] > 2 * risk_by_id[701]


def test_user_value_forecast_trains_on_full_history(spark, tables):
    def predict_revenue(status: str) -> float:
        old_subscription = make_subscription(
            1, user_id=1, start_date="2022-01-10", cancelled_at="2023-01-05"
        )
        payment_dates = [date(2022, month, 10) for month in range(1, 13)]
        source = tables(
            users=[make_user(2)],
            subscriptions=[old_subscription, make_subscription(2, user_id=2)],
            payments=[
                make_payment(
                    day.month,
                    subscription_id=1,
                    amount=90_000,
                    payment_date=day,
                    status=status,
                )
                for day in payment_dates
            ],
            plan_prices=[price("Basic", monthly_price=90_000)],
        )
        return forecasts.user_value_forecast(spark, source).first().predicted_revenue

    assert predict_revenue("pending") < predict_revenue("success") / 2


LIFETIMES_SQL = """
    SELECT plan_type, marketing_channel, country, coalesce(cancelled_at <= last, false) AS is_event,
        least(cancelled_at, last) - start_date AS days
    FROM (SELECT *, (max(created_at) OVER ())::DATE AS last FROM subscriptions)
    LEFT JOIN users USING (user_id)
    WHERE days >= 0"""


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_hazard_ratios_match_row_level_newton_raphson(spark, request, data):
    source = request.getfixturevalue(data)
    actual = collect_rows(churn.churn_hazard_ratios(spark, source))
    rows = run_duckdb_sql(LIFETIMES_SQL, source).to_pylist()
    covariates = np.array(
        [[row[factor] == value for factor, value, *_ in actual] for row in rows], float
    )
    durations, is_event = (
        np.array([row[name] for row in rows]) for name in ("days", "is_event")
    )
    assert (covariates.sum(axis=1) == 3).all()
    assert [row[2:4] for row in actual] == list(
        zip(covariates.sum(axis=0), is_event @ covariates)
    )

    betas = np.zeros(len(actual))
    for _ in range(12):
        gradient = is_event @ covariates - betas
        neg_hessian = np.eye(len(actual))
        for event_time, event_count in zip(
            *np.unique(durations[is_event], return_counts=True)
        ):
            at_risk = covariates[durations >= event_time]
            weights = np.exp(at_risk @ betas) / np.exp(at_risk @ betas).sum()
            mean = weights @ at_risk
            gradient -= event_count * mean
            neg_hessian += event_count * (
                (at_risk.T * weights) @ at_risk - np.outer(mean, mean)
            )
        betas += np.linalg.solve(neg_hessian, gradient)
    assert [row[4] for row in actual] == pytest.approx(np.exp(betas), rel=1e-7)
