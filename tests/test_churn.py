"""Test churn metrics against worked examples."""

from datetime import date, timedelta

import pytest

from subtally.functions.ratios import percent, rounded_ratio
from subtally.operators.rows import create_literal_df
from subtally.plans import churn
from tests.support import collect_rows, sorted_rows, make_subscription


def test_incomplete_observation_windows_are_excluded_per_subscription(spark, tables):
    mature_cohorts = [("04-28", 162, 4), ("05-10", 1192, 31), ("06-26", 1089, 31)]
    immature_cohorts = [("06-27", 141, 0), ("07-01", 1018, 0)]
    rows = []
    for day, size, churned_count in mature_cohorts + immature_cohorts:
        start = date.fromisoformat(f"2026-{day}")
        for end in [start + timedelta(30)] * churned_count + [None] * (
            size - churned_count
        ):
            rows.append(
                make_subscription(len(rows), start_date=start, cancelled_at=end)
            )
    rows[0]["created_at"] = "2026-07-26 09:00"
    assert sorted_rows(churn.churn30_comparison(spark, tables(subscriptions=rows))) == [
        (date(2026, 4, 1), 162, 4, 2.47, 162, 4, 2.47),
        (date(2026, 5, 1), 1192, 31, 2.6, 1192, 31, 2.6),
        (date(2026, 6, 1), 1230, 31, 2.52, 1089, 31, 2.85),
        (date(2026, 7, 1), 1018, 0, 0.0, 0, 0, None),
    ]


@pytest.mark.parametrize(
    "job",
    [
        churn.churn30_at_risk,
        churn.churn_by_horizon,
        churn.cohort_retention_matrix,
        churn.survival_curve,
    ],
)
def test_result_is_empty_without_created_at(spark, tables, job):
    assert job(
        spark, tables(subscriptions=[make_subscription(1, cancelled_at="2025-02-15")])
    ).isEmpty()


def test_survival_counts_same_day_censored_as_at_risk_and_can_reach_zero(spark, tables):
    rows = [
        make_subscription(1, start_date="2025-01-01", cancelled_at="2025-01-11"),
        make_subscription(2, start_date="2025-01-21", created_at="2025-01-31 08:00"),
        make_subscription(3, start_date="2025-01-21", cancelled_at="2025-02-01"),
        make_subscription(4, start_date="2025-01-01", cancelled_at="2025-01-31"),
    ]
    assert sorted_rows(churn.survival_curve(spark, tables(subscriptions=rows))) == [
        ("Basic", 10, 4, 1, 0.75),
        ("Basic", 30, 1, 1, 0.0),
    ]


def test_ratios_round_half_away_from_zero_exactly(spark):
    cases_df = create_literal_df(
        spark, [(201, 20_000), (-21, 20), (1, 3), (5, 0)], "part", "whole"
    )
    result_df = cases_df.select(
        percent("part", "whole"), rounded_ratio("part", "whole", digits=1)
    )
    assert collect_rows(result_df) == [
        (1.01, 0.0),
        (-105.0, -1.1),
        (33.33, 0.3),
        (None, None),
    ]
