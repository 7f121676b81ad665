"""The star schema: two dimensions, two fact tables, and their common joins and aggregations."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from subtally.functions.dates import month_start
from subtally.functions.payments import is_paid, net_amount
from subtally.functions.subscriptions import has_cancel_date, duration_days
from subtally.operators.rows import create_literal_df
from subtally.operators.skew import (
    HotKeys,
    deduplicate_rows,
    join_dimension,
    sum_by_key,
)
from subtally.sources.schemas import SchemaError

# Attribute columns of the user dimension.
USER_ATTRIBUTES = ("email", "country", "marketing_channel", "signup_date")

# The standard price list: plans and their monthly prices.
STANDARD_PRICES = {"Free": 0, "Basic": 29000, "Pro": 79000, "Enterprise": 149000}


def dim_users(users: DataFrame) -> DataFrame:
    """Build the deduplicated user dimension. Conflicting rows for the same user are all kept."""
    return deduplicate_rows(users.select("user_id", *USER_ATTRIBUTES))


def build_standard_plans(spark: SparkSession) -> DataFrame:
    """Build plan dimension rows from the standard price list."""
    return create_literal_df(
        spark, STANDARD_PRICES.items(), "plan_type", "monthly_price"
    )


def find_missing_plans(plans: DataFrame) -> DataFrame:
    """Return the standard plans missing from ``plans``. Existing plans keep their own prices."""
    return build_standard_plans(plans.sparkSession).join(
        plans, "plan_type", "left_anti"
    )


def fact_subscriptions(subscriptions: DataFrame, run_day: date) -> DataFrame:
    """Build the subscription fact table, adding a churn flag and the duration in days so far."""
    return _append_columns(
        subscriptions,
        is_churned=has_cancel_date().cast("int"),
        subscription_days=duration_days(run_day),
    )


def fact_payments(payments: DataFrame) -> DataFrame:
    """Build the fact table of all payments, regardless of status, with amounts net of refunds."""
    return _append_columns(payments, net_amount=net_amount())


def enrich_payments(
    payments: DataFrame, subscriptions: DataFrame, users: DataFrame, plans: DataFrame
) -> DataFrame:
    """Add subscription, user and list price columns to every payment; null where unmatched."""
    enriched_subscriptions = with_user_attributes(
        subscriptions, users, "country", "marketing_channel", how="left"
    )
    subscription_details = with_price(enriched_subscriptions, plans).select(
        "subscription_id",
        "user_id",
        "plan_type",
        "is_churned",
        "subscription_days",
        "country",
        "marketing_channel",
        "monthly_price",
    )
    amounts = payments.select("payment_id", "subscription_id", "net_amount")
    joined = join_dimension(
        amounts,
        subscription_details,
        "subscription_id",
        spread_by="payment_id",
        how="left",
    )
    return joined.select(*amounts.columns, *subscription_details.columns[1:])


def filter_paid_payments(payments: DataFrame) -> DataFrame:
    """Return the paid payments that have a non-null ``subscription_id``."""
    return payments.filter(is_paid() & col("subscription_id").isNotNull())


def aggregate_paid_by_day(payments: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Compute ``revenue`` and ``payment_count`` of paid payments per subscription and ``date``.

    Each subscription has one row per period regardless of its payment count, so joins on it are
    free of skew and a period's row count equals its distinct subscriptions. If given, the ``hot``
    subscriptions keep one row per salt instead, which ``with_plan_type`` can join.
    """
    return _aggregate_paid_by_period(payments, col("payment_date").alias("date"), hot)


def aggregate_paid_by_month(payments: DataFrame) -> DataFrame:
    """Compute ``revenue`` and ``payment_count`` of paid payments per subscription and ``month``."""
    return _aggregate_paid_by_period(
        payments, month_start("payment_date").alias("month")
    )


def with_plan_type(
    df: DataFrame, subscriptions: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add ``plan_type`` to a DataFrame with few rows per subscription, dropping unmatched rows.

    Rows salted by ``hot`` are also joined on the salt, which avoids reshuffling them.
    """
    join_key = "subscription_id"
    plans = subscriptions.select("subscription_id", "plan_type")
    return (
        df.join(hot.replicate(plans), hot.salted(join_key))
        if hot
        else df.join(plans, join_key)
    )


def with_user_attributes(
    subscriptions: DataFrame,
    users: DataFrame,
    *attributes: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Add user attributes to each subscription, handling skew from users with many subscriptions."""
    user_attributes = users.select("user_id", *attributes)
    return join_dimension(
        subscriptions,
        user_attributes,
        "user_id",
        spread_by="subscription_id",
        how=how,
        bounded=True,
    )


def with_price(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Add the plan's ``monthly_price`` to each subscription; null for an unlisted plan."""
    return join_dimension(
        subscriptions, plans, "plan_type", spread_by="subscription_id", how="left"
    )


def _aggregate_paid_by_period(
    payments: DataFrame, period: Column, hot: HotKeys | None = None
) -> DataFrame:
    metrics = {"revenue": col("net_amount"), "payment_count": lit(1)}
    paid_payments = filter_paid_payments(
        hot.spread(payments, by="payment_id") if hot else payments
    )
    return sum_by_key(paid_payments, "subscription_id", period, hot=hot, **metrics)


def _append_columns(df: DataFrame, **derived_columns: Column) -> DataFrame:
    """Append derived columns, keeping all raw columns. Raise ``SchemaError`` on a name conflict."""
    if conflicts := [name for name in df.columns if name.lower() in derived_columns]:
        raise SchemaError(
            f"the raw table already has a column named {', '.join(conflicts)}"
        )
    return df.withColumns(derived_columns)
