"""Data quality checks for the source tables and the marts built from them."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from subtally.functions.dates import month_start
from subtally.functions.payments import (
    FAILED,
    SUCCESS,
    is_failed,
    is_paid,
    is_refunded,
    net_amount,
)
from subtally.functions.subscriptions import ACTIVE, CANCELLED, has_cancel_date
from subtally.operators.billing import MESSAGE_ORDER, messages_to_payments
from subtally.operators.rows import (
    filter_by_batch_keys,
    explode_range,
    latest,
    create_literal_df,
    sum_columns,
    union_all,
)
from subtally.operators.skew import join_dimension
from subtally.operators.star import (
    STANDARD_PRICES,
    dim_users,
    aggregate_paid_by_month,
    with_user_attributes,
)


class DataQualityError(RuntimeError):
    """Raised when a table violates a required data quality rule."""


def assert_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``DataQualityError`` with an example row if ``violations`` is not empty."""
    if example := violations.head():
        raise DataQualityError(f"{message}, for example {example.asDict()}")


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that have more than one row, with the row count as ``versions``."""
    return df.groupBy(key).agg(count("*").alias("versions")).filter(col("versions") > 1)


def find_duplicate_user_keys(users: DataFrame) -> DataFrame:
    """Find users who would have duplicate dimension rows, which would multiply their revenue."""
    return find_duplicate_keys(dim_users(users), "user_id")


def find_duplicate_charges(payments: DataFrame) -> DataFrame:
    """Find paid, unrefunded charges with the same subscription, date and amount."""
    is_collected = is_paid() & ~is_refunded() & (col("amount") > 0)
    return (
        payments.filter(is_collected & col("subscription_id").isNotNull())
        .groupBy("subscription_id", "payment_date", "amount")
        .agg(count("*").alias("charges"), F.min("payment_id").alias("first_payment_id"))
        .filter(col("charges") > 1)
        .withColumn("excess_amount", col("amount") * (col("charges") - 1))
    )


def subscription_rules() -> dict[str, Column]:
    """Return the violation condition for each subscription rule."""
    return {
        "user_missing": isnull("user_id"),
        "user_unknown": isnotnull("user_id") & isnull("is_known"),
        "plan_invalid": _is_not_in("plan_type", *STANDARD_PRICES),
        "subscription_status_invalid": _is_not_in("status", ACTIVE, CANCELLED),
        "cancel_state_mismatch": _is_not_in("status", CANCELLED) == has_cancel_date(),
        "cancelled_before_start": col("cancelled_at") < col("start_date"),
    }


def payment_rules() -> dict[str, Column]:
    """Return the violation condition for each rule on payments joined to subscription dates."""
    return {
        "subscription_missing": isnull("subscription_id"),
        "subscription_unknown": isnotnull("subscription_id") & isnull("is_known"),
        "payment_status_invalid": _is_not_in("status", SUCCESS, FAILED),
        "refund_without_success": is_refunded() & _is_not_in("status", SUCCESS),
        "paid_before_start": col("payment_date") < col("start_date"),
        "paid_after_cancel": col("payment_date") > col("cancelled_at"),
    }


def rule_findings(
    users: DataFrame, subscriptions: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return the ``rule`` and row ``id`` of each violation, checking each table in one pass."""
    is_known = lit(True).alias("is_known")
    user_subscriptions = with_user_attributes(
        subscriptions, users, is_known, how="left"
    )
    subscription_dates = subscriptions.select(
        "subscription_id", "start_date", "cancelled_at", is_known
    )
    enriched_payments = join_dimension(
        payments,
        subscription_dates,
        "subscription_id",
        spread_by="payment_id",
        how="left",
    )
    return _find_violations(
        user_subscriptions, "subscription_id", subscription_rules()
    ).unionByName(_find_violations(enriched_payments, "payment_id", payment_rules()))


def summarise_violations(findings: DataFrame) -> DataFrame:
    """Return the violation count and smallest violating id per rule, including rules that pass."""
    rules = [(rule,) for rule in subscription_rules() | payment_rules()]
    return (
        union_all([findings, create_literal_df(findings.sparkSession, rules, "rule")])
        .groupBy("rule")
        .agg(count("id").alias("violations"), F.min("id").alias("first_id"))
    )


def reconcile_revenue(
    payments: DataFrame,
    subscriptions: DataFrame,
    users: DataFrame,
    daily_revenue: DataFrame,
    country_revenue: DataFrame,
) -> DataFrame:
    """Return monthly revenue in the payment fact and both marts, and the revenue each join drops.

    Dropped revenue is summed from the facts rather than derived by subtraction, so that
    ``is_unbalanced`` is an independent check on the marts.
    """
    user_subscriptions = with_user_attributes(
        subscriptions, users, lit(True).alias("is_known"), how="left"
    )
    user_subscriptions = user_subscriptions.select(
        "subscription_id", isnotnull("is_known").alias("has_user")
    )
    null_key_revenue = payments.filter(is_paid() & isnull("subscription_id")).select(
        month_start("payment_date").alias("month"), col("net_amount").alias("revenue")
    )
    subscription_revenue = aggregate_paid_by_month(payments).join(
        user_subscriptions, "subscription_id", "left"
    )
    revenue = col("revenue")
    has_user = col("has_user")
    facts = union_all([subscription_revenue, null_key_revenue]).select(
        "month",
        revenue.alias("fact_revenue"),
        when(has_user.isNull(), revenue).alias("lost_no_subscription"),
        when(~has_user, revenue).alias("lost_no_user"),
    )
    daily_mart = daily_revenue.select(
        month_start("date").alias("month"),
        col("daily_revenue").alias("daily_mart_revenue"),
    )
    country_mart = country_revenue.select(
        "month", col("revenue").alias("country_mart_revenue")
    )
    return (
        union_all([facts, daily_mart, country_mart])
        .groupBy("month")
        .agg(
            *sum_columns("fact_revenue", "daily_mart_revenue", "country_mart_revenue"),
            *sum_columns("lost_no_subscription", "lost_no_user"),
        )
    )


def is_unbalanced() -> Column:
    """Flag ``reconcile_revenue`` months with a discrepancy that unmatched keys do not explain."""
    fact_revenue = col("fact_revenue")
    daily_mart_revenue = col("daily_mart_revenue")
    return (fact_revenue != daily_mart_revenue + col("lost_no_subscription")) | (
        daily_mart_revenue != col("country_mart_revenue") + col("lost_no_user")
    )


def detect_revenue_anomalies(
    daily_revenue: DataFrame, end_date: date, lookback_days: int = 28
) -> DataFrame:
    """Return the revenue, baseline and alert for every date up to ``end_date``.

    The baseline is the mean of the preceding ``lookback_days``. The alert is 'empty' for a date
    without payments and 'drop' for one below half the baseline. The unpartitioned windows process
    only one row per date.
    """
    date_window = Window.orderBy("date")
    gap_end = coalesce(date_sub(lead("date").over(date_window), 1), lit(end_date))
    daily_totals = (
        daily_revenue.filter(col("date") <= end_date)
        .groupBy("date")
        .agg(F.sum("daily_revenue").alias("paid"))
        .select(col("date").alias("paid_on"), "paid", gap_end.alias("quiet_until"))
    )
    is_empty = col("date") > col("paid_on")
    trailing_window = date_window.rowsBetween(-lookback_days, -1)
    trailing_revenue = when(
        count("*").over(trailing_window) == lookback_days,
        F.sum("revenue").over(trailing_window),
    )
    return (
        daily_totals.withColumn(
            "date", explode_range(col("paid_on"), col("quiet_until"))
        )
        .withColumn("revenue", when(is_empty, 0).otherwise(col("paid")))
        .withColumn("baseline", trailing_revenue / lookback_days)
        .select(
            "date",
            "revenue",
            "baseline",
            when(is_empty, "empty")
            .when(col("revenue") < col("baseline") / 2, "drop")
            .alias("alert"),
        )
    )


def find_provider_mismatches(
    payments: DataFrame,
    messages: DataFrame,
    end_date: date,
    feed_start: date | None = None,
) -> DataFrame:
    """Find charges up to ``end_date`` where the payment and the latest provider message differ.

    A message is expected for every payment from ``feed_start`` on, by default the date of the first
    message. Older payments are checked only if a message references them, such as a late refund.
    """

    def prepare_for_comparison(
        df: DataFrame, alias: str, is_recognised: Column
    ) -> DataFrame:
        outcome = struct("status", is_refunded().alias("refunded")).alias("outcome")
        revenue = when(is_paid(), net_amount()).when(is_recognised, 0).alias("revenue")
        details = struct("payment_date", "amount", outcome, revenue)
        return df.select("payment_id", details.alias(alias))

    first_message_date = messages.agg(F.min("occurred_at").cast("date")).scalar()
    is_in_feed_period = col("payment_date") >= (feed_start or first_message_date)
    latest_reported = latest(
        messages_to_payments(messages), ["payment_id"], MESSAGE_ORDER
    )
    reported_ids = messages.select("payment_id").distinct()
    older_payments = filter_by_batch_keys(
        payments.filter(~is_in_feed_period), reported_ids, "payment_id"
    )
    booked = col("booked")
    reported = col("reported")
    finding = (
        when(reported.isNull(), "not_reported")
        .when(reported["revenue"].isNull(), "unrecognised_outcome")
        .when(booked.isNull(), "not_booked")
        .when(booked["amount"] != reported["amount"], "amount_differs")
        .when(booked["outcome"] != reported["outcome"], "outcome_differs")
    )
    return (
        prepare_for_comparison(
            payments.filter(is_in_feed_period).union(older_payments),
            "booked",
            is_recognised=lit(True),
        )
        .join(
            prepare_for_comparison(
                latest_reported, "reported", is_recognised=is_failed()
            ),
            "payment_id",
            "full",
        )
        .select(
            "payment_id",
            coalesce("booked.payment_date", "reported.payment_date").alias(
                "payment_date"
            ),
            finding.alias("finding"),
            booked["revenue"].alias("booked_revenue"),
            reported["revenue"].alias("reported_revenue"),
        )
        .filter(isnotnull("finding") & (col("payment_date") <= end_date))
    )


def _is_not_in(column: str, *allowed: str) -> Column:
    return ~col(column).isin(*allowed).eqNullSafe(True)


def _find_violations(df: DataFrame, key: str, rules: Mapping[str, Column]) -> DataFrame:
    violated_rules = [when(is_violated, rule) for rule, is_violated in rules.items()]
    return (
        df.filter(coalesce(*violated_rules).isNotNull())
        .select(explode(array(*violated_rules)).alias("rule"), col(key).alias("id"))
        .dropna(subset="rule")
    )
