"""Revenue, conversion and lifetime value (LTV) metrics for users and cohorts.

Payments are pre-aggregated per subscription, and subscriptions per user, before each join. Every
join is then one-to-one, with the preceding grouping key as its join key.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from subtally.functions.dates import days_between, month_number, month_start
from subtally.functions.payments import is_failed, is_paid, is_refunded
from subtally.functions.ratios import percent
from subtally.operators.rows import explode_range, total, sum_columns, union_all
from subtally.operators.star import aggregate_paid_by_month, with_user_attributes


def paying_users(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return ``paid_count``, ``net_revenue`` and ``last_paid_date`` per user id that ever paid."""
    return (
        payments.filter(is_paid())
        .groupBy("subscription_id")
        .agg(
            count("*").alias("paid_count"),
            F.sum("net_amount").alias("net_revenue"),
            F.max("payment_date").alias("last_paid_date"),
        )
        .join(
            subscriptions.select("subscription_id", "user_id").dropna(),
            "subscription_id",
        )
        .groupBy("user_id")
        .agg(
            *sum_columns("paid_count", "net_revenue"),
            F.max("last_paid_date").alias("last_paid_date"),
        )
    )


def build_user_summary(
    users: DataFrame, subscriptions: DataFrame, payments: DataFrame
) -> DataFrame:
    """Summarise subscriptions, latest plan and lifetime payments per user, subscriber or not."""
    paid_date = when(is_paid(), col("payment_date"))
    per_subscription = payments.groupBy("subscription_id").agg(
        count_if(is_paid()).alias("paid_count"),
        count_if(is_paid() & is_refunded()).alias("refunded_count"),
        count_if(is_failed()).alias("failed_count"),
        F.sum(when(is_paid(), col("net_amount"))).alias("net_revenue"),
        F.min(paid_date).alias("first_paid_date"),
        F.max(paid_date).alias("last_paid_date"),
    )
    additive_cols = ("paid_count", "refunded_count", "failed_count", "net_revenue")
    latest_subscription = F.max(struct("start_date", "subscription_id", "plan_type"))
    per_user = (
        subscriptions.join(per_subscription, "subscription_id", "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("subscription_count"),
            count("cancelled_at").alias("churned_count"),
            latest_subscription["plan_type"].alias("latest_plan"),
            *sum_columns(*additive_cols),
            F.min("first_paid_date").alias("first_paid_date"),
            F.max("last_paid_date").alias("last_paid_date"),
        )
    )
    summary = users.select("user_id").join(per_user, "user_id", "left")
    return summary.fillna(0, ["subscription_count", "churned_count", *additive_cols])


def get_top_users_by_country(
    users: DataFrame, subscriptions: DataFrame, payments: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return each country's top users by revenue, with their share of the country's total.

    Country totals are aggregated separately so that the ranking stays a plain top-k window, which
    lets Spark keep only the top rows of each task before the shuffle.
    """
    revenue = (
        paying_users(payments, subscriptions)
        .join(users, "user_id")
        .select("country", "user_id", col("net_revenue").alias("revenue"))
    )
    country_totals = revenue.groupBy(col("country").alias("of_country")).agg(
        F.sum("revenue").alias("country_revenue")
    )
    rank_window = Window.partitionBy("country").orderBy(desc("revenue"), "user_id")
    return (
        revenue.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_k)
        .join(country_totals, col("country").eqNullSafe(col("of_country")))
        .withColumn("revenue_share", try_divide("revenue", "country_revenue"))
        .select("country", "position", "user_id", "revenue", "revenue_share")
    )


def build_conversion_funnel(
    users: DataFrame, subscriptions: DataFrame, payments: DataFrame
) -> DataFrame:
    """Count the users who subscribed, paid and renewed, per signup month and channel."""
    paid = (
        payments.filter(is_paid())
        .groupBy("subscription_id")
        .agg((F.min("payment_date") < F.max("payment_date")).alias("paid_again"))
    )
    # Furthest funnel step reached: 1 = subscribed, 2 = paid, 3 = renewed.
    step = coalesce(col("paid_again").cast("int") + 2, lit(1))
    user_steps = (
        subscriptions.join(paid, "subscription_id", "left")
        .groupBy("user_id")
        .agg(F.max(step).alias("step"))
    )
    funnel_steps = enumerate(("subscribed", "paid", "renewed"), start=1)
    return (
        users.join(user_steps, "user_id", "left")
        .groupBy(_signup_month(), "marketing_channel")
        .agg(
            count("*").alias("signed_up"),
            *(
                count_if(col("step") >= number).alias(name)
                for number, name in funnel_steps
            ),
        )
        .withColumn("paid_pct", percent("paid", "signed_up"))
    )


def build_cohort_ltv_curve(
    users: DataFrame, subscriptions: DataFrame, payments: DataFrame, last_day: date
) -> DataFrame:
    """Compute cumulative revenue per signed-up user by signup month, channel and age in months."""
    cohort_keys = ("signup_month", "marketing_channel")
    enriched = with_user_attributes(
        subscriptions, users, _signup_month(), "marketing_channel"
    )
    age = greatest(month_number("month") - month_number("signup_month"), lit(0))
    revenue = (
        aggregate_paid_by_month(payments.filter(col("payment_date") <= last_day))
        .join(enriched, "subscription_id")
        .groupBy(*cohort_keys, "month")
        .agg(*sum_columns("revenue"))
        .select(*cohort_keys, age.alias("age_months"), "revenue")
    )
    max_age = month_number(last_day) - month_number("signup_month")
    age_spine = (
        users.groupBy(_signup_month(), "marketing_channel")
        .agg(count("*").alias("cohort_users"))
        .withColumn("age_months", explode_range(lit(0), max_age))
    )
    cumulative_window = Window.partitionBy(*cohort_keys).orderBy("age_months")
    return (
        union_all([age_spine, revenue])
        .groupBy(*cohort_keys, "age_months")
        .agg(*sum_columns("cohort_users", "revenue"))
        .filter(col("cohort_users") > 0)
        .withColumn("cumulative_revenue", F.sum("revenue").over(cumulative_window))
        .withColumn("ltv_per_user", col("cumulative_revenue") / col("cohort_users"))
    )


def estimate_ltv(
    users: DataFrame, subscriptions: DataFrame, payments: DataFrame, run_day: date
) -> DataFrame:
    """Estimate subscription lifetime and LTV per plan and channel.

    Assuming a constant churn rate, expected lifetime is the exposure days per cancellation and
    LTV is the revenue per cancellation. Both are null for groups with no cancellations.
    """
    revenue = (
        payments.filter(is_paid() & (col("payment_date") <= run_day))
        .groupBy("subscription_id")
        .agg(F.sum("net_amount").alias("revenue"))
    )
    started = subscriptions.filter(col("start_date") <= run_day)
    exposure = days_between("start_date", least("cancelled_at", lit(run_day)))
    return (
        with_user_attributes(started, users, "marketing_channel", how="left")
        .join(revenue, "subscription_id", "left")
        .groupBy("plan_type", "marketing_channel")
        .agg(
            count("*").alias("total_subs"),
            count_if(col("cancelled_at") <= run_day).alias("churned"),
            F.sum(greatest(exposure, lit(0))).alias("exposure_days"),
            total("revenue").alias("revenue"),
        )
        .withColumn("expected_days", try_divide("exposure_days", "churned"))
        .withColumn("ltv", try_divide("revenue", "churned"))
    )


def _signup_month() -> Column:
    return month_start("signup_date").alias("signup_month")
