"""Churn and retention jobs. See ``operators.churn`` for the right-censoring correction."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtally.days import previous_month_end, get_source_end_date, today
from subtally.models import hazards
from subtally.operators import churn, recurring, sketches
from subtally.plans.tables import read
from subtally.sources import Location


def churn30_naive(spark: SparkSession, source: Location) -> DataFrame:
    """Compute 30-day churn per start month over all subscriptions (too low for recent cohorts)."""
    return churn.compute_naive_churn(*read(spark, source, "subscriptions"))


def churn30_at_risk(
    spark: SparkSession, source: Location, observed_until: date | None = None
) -> DataFrame:
    """Compute 30-day churn per start month over the subscriptions observed for a full 30 days.

    By default, observation ends on the day of the latest insert.
    """
    return churn.compute_at_risk_churn(
        *read(spark, source, "subscriptions"), observed_until=observed_until
    )


def churn30_comparison(
    spark: SparkSession, source: Location, observed_until: date | None = None
) -> DataFrame:
    """Compare 30-day churn with and without the right-censoring correction."""
    (subscriptions,) = read(spark, source, "subscriptions")
    return churn.compare_churn_rates(subscriptions, observed_until=observed_until)


def churn30_observation_ends(
    spark: SparkSession, source: Location, run_day: date | None = None
) -> DataFrame:
    """Compute corrected 30-day churn as of the latest insert, the latest start and the run day."""
    return churn.compute_churn_by_observation_end(
        *read(spark, source, "subscriptions"), run_day or today()
    )


def churn_by_horizon(spark: SparkSession, source: Location) -> DataFrame:
    """Compute corrected churn at 30 to 365 days per plan and channel, with confidence intervals."""
    return churn.compute_churn_by_horizon(
        *read(spark, source, "subscriptions", "users")
    )


def calendar_churn_rate(
    spark: SparkSession, source: Location, run_day: date | None = None
) -> DataFrame:
    """Compute the share of opening subscriptions cancelled in each complete month, per plan."""
    run_day = run_day or today()
    return churn.compute_calendar_churn(
        *read(spark, source, "subscriptions"), previous_month_end(run_day)
    )


def cohort_retention_matrix(
    spark: SparkSession, source: Location, step_days: int = 30
) -> DataFrame:
    """Build the retention matrix: the share of each start-month cohort retained at every step."""
    return churn.build_retention_matrix(
        *read(spark, source, "subscriptions"), step_days
    )


def survival_curve(spark: SparkSession, source: Location) -> DataFrame:
    """Estimate survival probability by plan and tenure in days, censoring active subscriptions."""
    return churn.estimate_survival_curve(*read(spark, source, "subscriptions"))


def churn_hazard_ratios(spark: SparkSession, source: Location) -> DataFrame:
    """Estimate adjusted cancellation hazard ratios for each plan, channel and country."""
    return hazards.estimate_hazard_ratios(
        *read(spark, source, "subscriptions", "users")
    )


def involuntary_churn(
    spark: SparkSession, source: Location, run_day: date | None = None
) -> DataFrame:
    """Compute the share of cancellations after a failed charge, which better retries could cut."""
    run_day = run_day or today()
    return churn.compute_involuntary_churn(
        *read(spark, source, "subscriptions", "payments"), run_day
    )


def winback_rate(
    spark: SparkSession,
    source: Location,
    run_day: date | None = None,
    within_days: int = 90,
) -> DataFrame:
    """Compute how many churned users resubscribed within ``within_days`` days, per month."""
    (subscriptions,) = read(spark, source, "subscriptions")
    return recurring.compute_winbacks(
        subscriptions, get_source_end_date(run_day or today()), within_days
    )


def approx_tenure_quantiles(
    spark: SparkSession, source: Location, run_day: date | None = None
) -> DataFrame:
    """Estimate tenure percentiles per plan, since the long tail makes the mean misleading."""
    return sketches.estimate_tenure_quantiles(
        *read(spark, source, "fact_subscriptions", run_day=run_day)
    )
