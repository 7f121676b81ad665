"""The eight analyst reports. Five query a mart and three query the fact tables."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc,
    lit,
    min_by,
    rank,
    stack,
    when,
)

from subtally.functions.dates import EPOCH
from subtally.functions.payments import is_refunded
from subtally.functions.ratios import percent, rounded_ratio
from subtally.operators.rows import sum_columns
from subtally.operators.skew import HotKeys, repartition_by_row_count, sum_by_key
from subtally.operators.star import filter_paid_payments, with_plan_type

# Payment types in the first vs. renewal revenue report.
FIRST_PAYMENT = "First Payment"
RENEWAL_PAYMENT = "Renewal Payment"


def recent_daily_revenue(
    daily_revenue: DataFrame, run_date: date, lookback_days: int = 7
) -> DataFrame:
    """Return daily totals across plans since ``lookback_days`` before the run date, newest first."""
    return (
        daily_revenue.filter(col("date") >= run_date - timedelta(lookback_days))
        .groupBy("date")
        .agg(
            F.sum("daily_revenue").alias("total_revenue"),
            F.sum("paying_subscriptions").alias("total_subs"),
        )
        .orderBy(desc("date"))
    )


def revenue_by_plan(daily_revenue: DataFrame) -> DataFrame:
    """Return all-time revenue per plan, highest first. ``avg_arpu`` weights each day equally."""
    return (
        daily_revenue.groupBy("plan_type")
        .agg(
            F.sum("daily_revenue").alias("total_revenue"), avg("arpu").alias("avg_arpu")
        )
        .orderBy(desc("total_revenue"), "plan_type")
    )


def monthly_churn_report(monthly_churn: DataFrame) -> DataFrame:
    """Rank the churn mart by month descending, then by plan in code point order."""
    return _rank_by_month_desc(monthly_churn, then=asc("plan_type"))


def country_revenue_report(country_revenue: DataFrame) -> DataFrame:
    """Rank the country mart by month, then revenue, both descending. Ties share a rank."""
    return _rank_by_month_desc(country_revenue, then=desc("revenue"))


def channel_efficiency(user_cohorts: DataFrame) -> DataFrame:
    """Return signups per month and channel, with the share from the last 30 days."""
    return (
        user_cohorts.drop("d90_active")
        .withColumn("d30_retention_pct", percent("d30_active", "total_users", digits=1))
        .orderBy(desc("signup_month"), desc("total_users"), "marketing_channel")
    )


def avg_subscription_days(subscriptions: DataFrame) -> DataFrame:
    """Compute the mean subscription duration per plan, using duration to date for active ones."""
    return subscriptions.groupBy("plan_type").agg(
        rounded_ratio(F.sum("subscription_days"), count("*"), digits=1).alias(
            "avg_days"
        ),
        count("*").alias("total_subs"),
    )


def refund_rate_by_plan(
    payments: DataFrame, subscriptions: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Compute each plan's refund rate over all charge attempts, including failed ones.

    If ``hot`` is not provided, the payments are sampled to detect hot subscription keys.
    """
    key = "subscription_id"
    attempts = payments.select(key, "payment_id", "refund_flag")
    hot = hot or HotKeys.for_sums(attempts, key)
    counts = {"total_payments": lit(1), "refunded_count": is_refunded().cast("int")}
    partial_counts = sum_by_key(
        hot.spread(attempts, by="payment_id"), key, hot=hot, **counts
    )
    return (
        with_plan_type(partial_counts, subscriptions, hot)
        .groupBy("plan_type")
        .agg(*sum_columns("total_payments", "refunded_count"))
        .withColumn("refund_rate_pct", percent("refunded_count", "total_payments"))
    )


def first_vs_renewal_revenue(
    payments: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Split revenue between each subscription's first paid date and all its later dates.

    Renewals are the total minus first payments, so payments are shuffled once with no self-join.
    Only the few hot subscriptions are salted and need a second aggregation to find their first date.
    If ``hot`` is not provided, the payments are sampled to detect them.
    """
    key = "subscription_id"
    metric_columns = ("first_revenue", "first_count", "revenue", "payment_count")
    paid = filter_paid_payments(payments)
    hot = hot or HotKeys.find(paid, key)

    def aggregate_first_and_total(
        revenue_column: str, count_column: str
    ) -> list[Column]:
        return [
            min_by(revenue_column, "payment_date").alias("first_revenue"),
            min_by(count_column, "payment_date").alias("first_count"),
            *sum_columns("revenue", "payment_count"),
        ]

    salted_keys = hot.salted(key)
    salted_payments = hot.spread(paid, by="payment_id").repartition(*salted_keys)
    partial_aggregates = (
        repartition_by_row_count(salted_payments, hot.row_count, *salted_keys)
        .groupBy(*salted_keys, "payment_date")
        .agg(F.sum("net_amount").alias("revenue"), count("*").alias("payment_count"))
        .groupBy(*salted_keys)
        .agg(
            F.min("payment_date").alias("payment_date"),
            *aggregate_first_and_total("revenue", "payment_count")
        )
    )
    # Unsalted subscriptions are already fully aggregated, so sum them as a single group.
    hot_key = when(hot.is_hot, col(key)).alias(key)
    hot_date = (
        when(hot.is_hot, col("payment_date")).otherwise(EPOCH).alias("payment_date")
    )
    totals = (
        partial_aggregates.groupBy(hot_key, hot_date)
        .agg(*sum_columns(*metric_columns))
        .groupBy(key)
        .agg(*aggregate_first_and_total("first_revenue", "first_count"))
        .agg(*sum_columns(*metric_columns))
    )
    first_revenue, first_count, total_revenue, total_count = map(col, metric_columns)
    first_payment_row = (lit(FIRST_PAYMENT), first_revenue, first_count)
    renewal_row = (
        lit(RENEWAL_PAYMENT),
        total_revenue - first_revenue,
        total_count - first_count,
    )
    unpivoted = stack(lit(2), *first_payment_row, *renewal_row).alias(
        "payment_type", "revenue", "payment_count"
    )
    return totals.select(unpivoted).filter(col("payment_count") > 0)


def _rank_by_month_desc(mart: DataFrame, then: Column) -> DataFrame:
    """Sort a monthly mart and add each row's rank as ``position``.

    A mart has one row per month and plan or country, so an unpartitioned window is safe.
    """
    position = rank().over(Window.orderBy(desc("month"), then))
    return mart.withColumn("position", position).orderBy("position")
