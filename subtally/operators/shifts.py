"""Contribution analysis: decompose the change in a metric along one dimension at a time.

A day's revenue is compared with the mean of the preceding days, and a monthly cohort's churn rate
with that of the previous cohort. Each result row is one ``segment`` of one ``dimension``, with its
contribution to the metric ``before`` and ``after``. Each dimension's contributions sum to the
mart's value, which is the single row of the 'overall' dimension. The 'cause' dimension splits the
metric by mechanism instead of by customer, and includes data quality issues.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    max_by,
    row_number,
    sqrt,
    stack,
    struct,
    try_divide,
    when,
)

from subtally.days import next_month_end, previous_month_end
from subtally.functions.dates import month_start
from subtally.functions.payments import is_failed, is_paid, is_refunded, net_amount
from subtally.functions.subscriptions import CANCELLED
from subtally.operators.quality import detect_revenue_anomalies
from subtally.operators.rows import total, sum_columns
from subtally.operators.skew import sum_by_key
from subtally.operators.star import with_user_attributes

BASELINE_DAYS = 28

SEGMENT_COLUMNS = ("plan_type", "country", "marketing_channel")

# Causes that indicate bad data rather than a change in the business.
DATA_QUALITY_ISSUES = (
    "repeated_charges",
    "unrecognised_status",
    "unknown_subscription",
    "cancelled_before_start",
    "cancelled_after_data_end",
    "cancel_date_missing",
)


def find_largest_revenue_shift(daily_revenue: DataFrame, last_day: date) -> date | None:
    """Return the date whose revenue deviates most from its baseline, or None if no date has one."""
    with_baseline = detect_revenue_anomalies(
        daily_revenue, last_day, BASELINE_DAYS
    ).dropna(subset="baseline")
    deviation = F.abs(col("revenue") - col("baseline"))
    return with_baseline.agg(max_by("date", struct(deviation, "date"))).first()[0]


def find_largest_churn_shift(monthly_churn: DataFrame, last_day: date) -> date | None:
    """Return the cohort month whose churn rate differs most from the previous month's.

    The difference is measured in standard errors, so that noise in a small cohort does not
    dominate. Returns None if there are no two consecutive months.
    """
    cohorts = (
        monthly_churn.filter(col("month") <= last_day)
        .groupBy("month")
        .agg(
            F.sum("new_subscriptions").alias("size"),
            F.sum("churned_subscriptions").alias("lost"),
        )
        .withColumn(
            "last", lag(struct("month", "size", "lost")).over(Window.orderBy("month"))
        )
        .filter(add_months("last.month", 1) == col("month"))
    )
    size, churned, previous_size, previous_churned = map(
        col, ("size", "lost", "last.size", "last.lost")
    )
    pooled_rate = (churned + previous_churned) / (size + previous_size)
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / size + 1 / previous_size)
    )
    z_score = try_divide(
        F.abs(churned / size - previous_churned / previous_size), standard_error
    )
    return cohorts.agg(max_by("month", struct(z_score, "month"))).first()[0]


def decompose_revenue_shift(
    payments: DataFrame, subscriptions: DataFrame, users: DataFrame, day: date
) -> DataFrame:
    """Break down a day's revenue and its baseline by segment and cause.

    The causes reconcile the total amount billed with the revenue in the mart.
    """
    amount = col("amount")
    charges = sum_by_key(
        payments.filter(
            col("payment_date").between(day - timedelta(BASELINE_DAYS), day)
        ),
        "subscription_id",
        "payment_date",
        "amount",
        size=lit(1),
        billed=amount,
        failed=when(is_failed(), amount).otherwise(0),
        paid=when(is_paid(), amount).otherwise(0),
        net=when(is_paid(), net_amount()).otherwise(0),
        collected=when(is_paid() & ~is_refunded() & (amount > 0), 1).otherwise(0),
    ).withColumn("repeated", amount * greatest(col("collected") - 1, lit(0)))
    amount_columns = ("billed", "failed", "paid", "net", "repeated")
    enriched_subscriptions = with_user_attributes(
        subscriptions, users, "country", "marketing_channel", how="left"
    )
    segment_totals = (
        charges.groupBy(
            "subscription_id", (col("payment_date") == day).alias("is_after")
        )
        .agg(*sum_columns("size", *amount_columns))
        .join(enriched_subscriptions, "subscription_id", "left")
        .groupBy(
            "is_after", *SEGMENT_COLUMNS, month_start("start_date").alias("start_month")
        )
        .agg(*sum_columns("size", *amount_columns))
        .withColumn("weight", when(col("is_after"), 1.0).otherwise(1 / BASELINE_DAYS))
    )
    billed, failed, paid, net, repeated = map(col, amount_columns)
    has_subscription = col("start_month").isNotNull()
    causes = {
        "amount_billed": billed - repeated,
        "repeated_charges": repeated,
        "failed_charges": -failed,
        "unrecognised_status": paid + failed - billed,
        "refunds": net - paid,
        "unknown_subscription": when(has_subscription, 0).otherwise(-net),
    }
    segment_columns = (*SEGMENT_COLUMNS, "start_month")
    return _aggregate_by_dimension(
        segment_totals,
        "daily_revenue",
        day,
        when(has_subscription, net),
        segment_columns,
        causes,
    )


def decompose_churn_shift(
    subscriptions: DataFrame, users: DataFrame, month: date, last_day: date
) -> DataFrame:
    """Break down the churn rates of a monthly cohort and the previous one, in percent.

    The earlier cohort had one more month to cancel in. Its churn in that month is attributed to
    'longer_observed'; only 'like_for_like' indicates a change in subscriber behaviour. The latter
    includes undated cancellations, which the mart misses and 'cancel_date_missing' subtracts.
    """
    month = month.replace(day=1)
    start_month = month_start("start_date")
    cancelled_at = col("cancelled_at")
    previous_month = previous_month_end(month).replace(day=1)
    cohorts = subscriptions.filter(
        col("start_date").between(previous_month, next_month_end(previous_month))
    )
    conditions = {
        "cancelled_before_start": cancelled_at < col("start_date"),
        "cancelled_after_data_end": cancelled_at > last_day,
        "longer_observed": (start_month < month)
        & (cancelled_at > add_months(lit(last_day), -1)),
        "like_for_like": cancelled_at.isNotNull(),
    }
    cause = coalesce(*(when(condition, name) for name, condition in conditions.items()))
    segment_totals = (
        with_user_attributes(cohorts, users, "country", "marketing_channel", how="left")
        .groupBy(
            (start_month == month).alias("is_after"),
            *SEGMENT_COLUMNS,
            cause.alias("cause")
        )
        .agg(
            count("*").alias("size"),
            count(cancelled_at).alias("lost"),
            count_if(cancelled_at.isNull() & (col("status") == CANCELLED)).alias(
                "undated"
            ),
        )
        .withColumn("weight", 100 / F.sum("size").over(Window.partitionBy("is_after")))
    )
    churned = col("lost")
    causes = {
        name: when(col("cause") == name, churned).otherwise(0) for name in conditions
    }
    causes["like_for_like"] += col("undated")
    causes["cancel_date_missing"] = -col("undated")
    return _aggregate_by_dimension(
        segment_totals, "churn_rate_pct", month, churned, SEGMENT_COLUMNS, causes
    )


def add_segment_contributions(breakdown: DataFrame) -> DataFrame:
    """Add each segment's ``change``, ``share_of_shift`` and ``position`` by absolute change.

    ``volume_effect`` is the part of the change explained by the number of charges or the segment's
    share of the cohort; ``rate_effect`` is the remainder, due to revenue per charge or churn rate.

    ``excess_change`` is the change beyond moving in proportion to the overall metric. It is near 0
    for a segment that is merely large, and far from 0 for one that behaved differently.
    """
    dimension_window = Window.partitionBy("metric", "dimension")
    change = col("after") - col("before")
    total_change = F.sum(change).over(dimension_window)
    total_change = when(F.abs(total_change) > 1e-6, total_change).otherwise(0)
    expected_change = col("before") * try_divide(
        total_change, F.sum("before").over(dimension_window)
    )
    rank_window = dimension_window.orderBy(F.abs(F.round(change, 6)).desc(), "segment")
    is_quality_issue = (col("dimension") == "cause") & col("segment").isin(
        *DATA_QUALITY_ISSUES
    )
    volume_effect = coalesce(col("before") * (col("growth") - 1), change)
    contributions = breakdown.withColumns(
        {
            "change": change,
            "volume_effect": volume_effect,
            "rate_effect": change - volume_effect,
            "share_of_shift": try_divide(change, total_change),
            "excess_change": change - expected_change,
            "is_data_fault": is_quality_issue,
            "position": row_number().over(rank_window),
        }
    )
    return contributions.drop("growth").orderBy("metric", "dimension", "position")


def _aggregate_by_dimension(
    segment_totals: DataFrame,
    metric: str,
    period: date,
    metric_value: Column,
    segment_columns: tuple[str, ...],
    causes: Mapping[str, Column],
) -> DataFrame:
    """Sum ``metric_value`` along each dimension, scaled by the before or after period's ``weight``.

    ``growth`` is the factor by which a segment's ``size`` changed; null for a new segment.
    """
    stack_rows = [
        (lit("overall"), lit("all"), metric_value),
        *(
            (lit(name), col(name).cast("string"), metric_value)
            for name in segment_columns
        ),
        *((lit("cause"), lit(name), value) for name, value in causes.items()),
    ]
    stacked = stack(
        lit(len(stack_rows)), *(column for row in stack_rows for column in row)
    )

    def weighted_sum(in_period: Column, column: str) -> Column:
        weight = coalesce(F.max(when(in_period, col("weight"))), lit(0.0))
        return total(when(in_period, col(column))) * weight

    is_before = ~col("is_after")
    is_after = col("is_after")
    return (
        segment_totals.select(
            "is_after", "weight", "size", stacked.alias("dimension", "segment", "value")
        )
        .dropna(subset="value")
        .groupBy("dimension", "segment")
        .agg(
            weighted_sum(is_before, "value").alias("before"),
            weighted_sum(is_after, "value").alias("after"),
            try_divide(
                weighted_sum(is_after, "size"), weighted_sum(is_before, "size")
            ).alias("growth"),
        )
        .select(lit(metric).alias("metric"), lit(period).alias("period"), "*")
    )
