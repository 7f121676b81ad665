"""Churn and retention metrics, corrected for right-censoring.

A subscription that started ten days ago cannot have churned on day 30. Including it biases the
churn rate of recent cohorts towards 0%. The corrected metrics count a subscription only once it is
*at risk*: observed for the full horizon. They exclude individual subscriptions rather than whole
cohorts, so a partially observed month keeps its older subscriptions.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    least,
    lit,
    product,
    struct,
    when,
)

from subtally.functions.dates import (
    DateLike,
    days_between,
    month_from_number,
    month_number,
    month_start,
)
from subtally.functions.payments import is_failed, is_paid
from subtally.functions.ratios import floor_div, percent, wilson_interval
from subtally.functions.subscriptions import cancelled_within
from subtally.operators.rows import explode_range, latest, total, sum_columns
from subtally.operators.skew import join_dimension
from subtally.operators.star import with_user_attributes

HORIZONS = (30, 60, 90, 180, 365)


def observation_end(subscriptions: DataFrame) -> Column:
    """Return the latest ``created_at`` date as a scalar subquery, or null if there is none.

    Using the latest start date would end observation too early in a period with no new starts,
    and using the run day would treat days without data as days without churn.
    """
    return subscriptions.agg(F.max("created_at").cast("date")).scalar()


def compute_naive_churn(subscriptions: DataFrame, days: int = 30) -> DataFrame:
    """Compute churn within ``days`` per start month, over all subscriptions regardless of age."""
    return _compute_cohort_churn(subscriptions, days, size="cohort_size")


def compute_at_risk_churn(
    subscriptions: DataFrame, days: int = 30, observed_until: DateLike | None = None
) -> DataFrame:
    """Compute churn within ``days`` per start month, over subscriptions observed for that long."""
    at_risk = subscriptions.filter(
        _days_observed(subscriptions, observed_until) >= days
    )
    return _compute_cohort_churn(at_risk, days, size="at_risk")


def compare_churn_rates(
    subscriptions: DataFrame, days: int = 30, observed_until: DateLike | None = None
) -> DataFrame:
    """Compare naive and corrected churn per cohort. A null rate means it is not yet known."""
    flagged = subscriptions.select(
        _cohort_month(),
        cancelled_within(days).alias("churned"),
        (_days_observed(subscriptions, observed_until) >= days).alias("at_risk"),
    )
    metrics = []
    for name, condition in (("before", lit(True)), ("after", col("at_risk"))):
        size = count_if(condition)
        churned = count_if(condition & col("churned"))
        metrics += [
            size.alias(f"size_{name}"),
            churned.alias(f"churned_{name}"),
            percent(churned, size).alias(f"rate_{name}_pct"),
        ]
    return flagged.groupBy("cohort_month").agg(*metrics)


def compute_churn_by_observation_end(
    subscriptions: DataFrame, run_day: date, days: int = 30
) -> DataFrame:
    """Compute corrected churn under three definitions of the observation end date."""
    churned_col = f"churned_{days}d"
    daily_counts = subscriptions.groupBy("start_date").agg(
        count("*").alias("at_risk"),
        count_if(cancelled_within(days)).alias(churned_col),
        F.max("created_at").cast("date").alias("last_insert"),
    )
    global_window = Window.partitionBy()
    end_rules = {
        "max_created_at": F.max("last_insert").over(global_window),
        "max_start_date": F.max("start_date").over(global_window),
        "run_day": lit(run_day),
    }
    return (
        daily_counts.withColumns(end_rules)
        .unpivot(
            ["start_date", "at_risk", churned_col],
            list(end_rules),
            "end_rule",
            "observed_until",
        )
        .filter(days_between("start_date", "observed_until") >= days)
        .groupBy("end_rule", _cohort_month(), "observed_until")
        .agg(*sum_columns("at_risk", churned_col))
        .withColumn("churn_rate_pct", percent(churned_col, "at_risk"))
    )


def compute_churn_by_horizon(
    subscriptions: DataFrame, users: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute corrected churn per horizon, plan and channel, with a 95% confidence interval."""
    enriched = with_user_attributes(
        subscriptions, users, "marketing_channel", how="left"
    )
    enriched = enriched.withColumn("days_observed", _days_observed(subscriptions))

    def count_for_horizon(days: int) -> Column:
        at_risk = col("days_observed") >= days
        return struct(
            lit(days).alias("horizon_days"),
            count_if(at_risk).alias("at_risk"),
            count_if(at_risk & cancelled_within(days)).alias("churned"),
        )

    ci_low, ci_high = wilson_interval(col("churned"), col("at_risk"))
    return (
        enriched.groupBy("plan_type", "marketing_channel")
        .agg(array(*map(count_for_horizon, horizons)).alias("horizons"))
        .select("plan_type", "marketing_channel", inline("horizons"))
        .filter(col("at_risk") > 0)
        .select("horizon_days", "plan_type", "marketing_channel", "at_risk", "churned")
        .withColumn("churn_rate", col("churned") / col("at_risk"))
        .withColumns({"ci_low": ci_low, "ci_high": ci_high})
    )


def compute_calendar_churn(subscriptions: DataFrame, last_month: date) -> DataFrame:
    """Compute the share of opening subscriptions cancelled in each calendar month, per plan."""
    spans = subscriptions.groupBy(
        "plan_type",
        (month_number("start_date") + 1).alias("first_opened"),
        month_number("cancelled_at").alias("cancelled_in"),
    ).count()
    last_opening_month = least("cancelled_in", month_number(last_month))
    cancelled = when(col("number") == col("cancelled_in"), col("count"))
    return (
        spans.withColumn(
            "number", explode_range(col("first_opened"), last_opening_month)
        )
        .groupBy(month_from_number("number").alias("month"), "plan_type")
        .agg(F.sum("count").alias("opening"), total(cancelled).alias("cancelled"))
        .withColumn("churn_rate_pct", percent("cancelled", "opening"))
    )


def build_retention_matrix(subscriptions: DataFrame, step_days: int = 30) -> DataFrame:
    """Compute retention for each start-month cohort at intervals of ``step_days``.

    Subscriptions are pre-aggregated by the number of steps observed and retained, so only a small
    set of counts is exploded by age.
    """
    durations = subscriptions.select(
        _cohort_month(),
        floor_div(_days_observed(subscriptions), step_days).alias("steps_observed"),
        floor_div(days_between("start_date", "cancelled_at") - 1, step_days).alias(
            "steps_stayed"
        ),
    )
    is_retained = col("steps_stayed").isNull() | (col("step") <= col("steps_stayed"))
    return (
        durations.groupBy(*durations.columns)
        .count()
        .withColumn("step", explode_range(lit(1), col("steps_observed")))
        .groupBy(
            "cohort_month", (col("step") * step_days).cast("int").alias("age_days")
        )
        .agg(
            F.sum("count").alias("at_risk"),
            total(when(is_retained, col("count"))).alias("retained"),
        )
        .withColumn("retention_pct", percent("retained", "at_risk"))
    )


def estimate_survival_curve(subscriptions: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival probability per plan and duration in days.

    Subscriptions still running at the end of observation are right-censored on that date.
    """
    observed = subscriptions.withColumn("end", observation_end(subscriptions)).dropna(
        subset="end"
    )
    duration = days_between("start_date", least("cancelled_at", "end"))
    exits = (
        observed.groupBy("plan_type", duration.alias("duration_days"))
        .agg(
            count("*").alias("exits"),
            count_if(col("cancelled_at") <= col("end")).alias("events"),
        )
        .filter(col("duration_days") >= 0)
    )
    plan_window = Window.partitionBy("plan_type")
    at_risk = F.sum("exits").over(plan_window.orderBy(desc("duration_days")))
    survival = product(1 - col("events") / col("at_risk")).over(
        plan_window.orderBy("duration_days")
    )
    return (
        exits.select("plan_type", "duration_days", at_risk.alias("at_risk"), "events")
        .filter(col("events") > 0)
        .withColumn("survival", survival)
    )


def compute_involuntary_churn(
    subscriptions: DataFrame, payments: DataFrame, run_day: date
) -> DataFrame:
    """Count cancellations to date per month and plan, and those whose last charge had failed."""
    cancelled = subscriptions.filter(col("cancelled_at") <= run_day)
    cancelled = cancelled.select("subscription_id", "plan_type", "cancelled_at")
    attempts = payments.filter(is_paid() | is_failed())
    last_attempts = (
        join_dimension(
            attempts,
            cancelled.drop("plan_type"),
            "subscription_id",
            spread_by="payment_id",
        )
        .filter(col("payment_date") <= col("cancelled_at"))
        .select(
            "subscription_id", "payment_date", "payment_id", is_failed().alias("failed")
        )
        .transform(latest, ["subscription_id"], order=["payment_date", "payment_id"])
    )
    return (
        cancelled.join(last_attempts, "subscription_id", "left")
        .groupBy(month_start("cancelled_at").alias("month"), "plan_type")
        .agg(
            count("*").alias("cancelled"),
            count_if("failed").alias("after_failed_charge"),
        )
        .withColumn("involuntary_pct", percent("after_failed_charge", "cancelled"))
    )


def _cohort_month() -> Column:
    return month_start("start_date").alias("cohort_month")


def _days_observed(
    subscriptions: DataFrame, observed_until: DateLike | None = None
) -> Column:
    end_date = (
        observation_end(subscriptions) if observed_until is None else observed_until
    )
    return days_between("start_date", end_date)


def _compute_cohort_churn(subscriptions: DataFrame, days: int, size: str) -> DataFrame:
    churned_col = f"churned_{days}d"
    return (
        subscriptions.groupBy(_cohort_month())
        .agg(
            count("*").alias(size), count_if(cancelled_within(days)).alias(churned_col)
        )
        .withColumn("churn_rate_pct", percent(churned_col, size))
    )
