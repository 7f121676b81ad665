"""Billing cycle transformations: due charges, cancellations and payment provider outcomes.

A subscription renews on the day of the month on which it started. A month that lacks this day is
skipped, so a subscription started on the 31st is billed seven times a year.
"""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_or,
    broadcast,
    coalesce,
    col,
    dayofmonth,
    expr,
    floor,
    getbit,
    greatest,
    isnull,
    least,
    lit,
    month,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
    year,
)

from subtally.functions.dates import month_number
from subtally.functions.payments import has_known_outcome, outcome_to_payment_columns
from subtally.functions.subscriptions import (
    CANCELLED,
    is_active,
    is_cancellable,
    is_running,
)
from subtally.operators.rows import compute_bucket_offsets, explode_range, latest
from subtally.operators.star import with_price

# Order by event time so the latest message takes precedence regardless of arrival order.
MESSAGE_ORDER = ("occurred_at", "event_id")

# Sampling hashes are ranked in 2**SAMPLE_BUCKET_BITS buckets, which bounds the broadcast size.
SAMPLE_BUCKET_BITS = 14

SUBSCRIPTION_COLUMNS = ("subscription_id", "plan_type", "start_date")


def renewals_due(subscriptions: DataFrame, day: date) -> DataFrame:
    """Return active subscriptions due for renewal on ``day``, excluding those that start on it."""
    return subscriptions.filter(_renews_on(day)).select(*SUBSCRIPTION_COLUMNS)


def find_churn_candidates(
    subscriptions: DataFrame, day: date, min_days: int = 30
) -> DataFrame:
    """Return active, uncancelled subscriptions that are at least ``min_days`` old on ``day``."""
    has_min_tenure = col("start_date") <= day - timedelta(min_days)
    return subscriptions.filter(is_cancellable() & has_min_tenure).select(
        *SUBSCRIPTION_COLUMNS
    )


def sample_subscriptions(
    subscriptions: DataFrame, fraction: float, seed: int
) -> DataFrame:
    """Randomly sample an exact ``fraction`` of subscriptions, rounded down but at least one row.

    Rows with the lowest hash of seed and subscription id are selected, so the sample does not
    depend on row order or partitioning. Hashes are ranked per bucket, and buckets that fall
    entirely outside the sample are pruned before the shuffle.
    """
    hashed = subscriptions.withColumn("lot", xxhash64(lit(seed), "subscription_id"))
    hashed = hashed.withColumn("bucket", shiftright("lot", 64 - SAMPLE_BUCKET_BITS))
    sample_size = greatest(floor(col("rows_in_all") * Decimal(str(fraction))), lit(1))
    bucket_quotas = (
        compute_bucket_offsets(hashed, "bucket")
        .select("bucket", (sample_size - col("rows_before")).alias("places"))
        .filter(col("places") > 0)
    )
    rank = row_number().over(
        Window.partitionBy("bucket").orderBy("lot", "subscription_id")
    )
    return (
        hashed.join(broadcast(bucket_quotas), "bucket")
        .withColumn("place", rank)
        .filter(col("place") <= col("places"))
        .select(*subscriptions.columns)
    )


def get_cancellation_dates(requests: DataFrame, day: date) -> DataFrame:
    """Return each subscription's earliest requested ``cancel_date`` on or before ``day``."""
    return (
        requests.filter(
            (col("cancel_date") <= day) & col("subscription_id").isNotNull()
        )
        .groupBy("subscription_id")
        .agg(F.min("cancel_date").alias("cancel_date"))
    )


def newly_cancelled(
    subscriptions: DataFrame, requests: DataFrame, day: date
) -> DataFrame:
    """Apply cancellation requests to active subscriptions and return only the updated rows."""
    return (
        subscriptions.filter(is_cancellable())
        .join(get_cancellation_dates(requests, day), "subscription_id")
        .withColumns({"status": lit(CANCELLED), "cancelled_at": col("cancel_date")})
        .select(*subscriptions.columns)
    )


def get_due_charges(subscriptions: DataFrame, day: date) -> DataFrame:
    """Return charges due on ``day``, with ``kind`` 'first' on the start date, else 'renewal'."""
    is_first_charge = col("start_date") == day
    return subscriptions.filter(is_first_charge | _renews_on(day)).select(
        "subscription_id",
        "plan_type",
        when(is_first_charge, "first").otherwise("renewal").alias("kind"),
        lit(day).alias("payment_date"),
    )


def get_renewals_between(
    subscriptions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the renewal charges due for active subscriptions in an inclusive date range."""
    start_month = month_number("start_date")
    due_date = col("payment_date")
    first_offset = greatest(month_number(first_day) - start_month, lit(1))
    return (
        subscriptions.filter(is_active())
        .withColumn(
            "nth", explode_range(first_offset, month_number(last_day) - start_month)
        )
        .withColumn("payment_date", add_months("start_date", "nth"))
        .filter(
            due_date.between(first_day, last_day)
            & (dayofmonth(due_date) == dayofmonth("start_date"))
        )
        .select("subscription_id", "plan_type", "payment_date")
    )


def price_charges(
    charges: DataFrame, plans: DataFrame, messages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split charges into priced and unpriced, according to whether their plan has a price.

    Priced charges have an ``amount`` in place of the plan, and take ``status`` and ``refund_flag``
    from the latest provider message. The status is null if there is no message yet.
    """
    join_keys = ["subscription_id", "payment_date"]
    outcomes = messages.withColumnRenamed("charge_date", "payment_date")
    outcomes = latest(
        outcomes.select(*join_keys, *MESSAGE_ORDER, "outcome"), join_keys, MESSAGE_ORDER
    )
    enriched = with_price(charges, plans)
    price = col("monthly_price")
    passthrough_cols = charges.drop("plan_type").columns
    priced = (
        enriched.filter(price.isNotNull())
        .join(outcomes, join_keys, "left")
        .select(
            *passthrough_cols,
            price.cast("long").alias("amount"),
            *outcome_to_payment_columns(),
        )
    )
    return priced, enriched.filter(price.isNull()).select(*charges.columns)


def find_missed_renewals(
    subscriptions: DataFrame, payments: DataFrame, plans: DataFrame, last_day: date
) -> DataFrame:
    """Return renewals up to ``last_day`` with no charge attempt on the exact due date.

    Months with an attempt are encoded as a bitmask per subscription, year and day of month, which
    makes the join much smaller than joining individual renewals.
    """
    join_keys = ["subscription_id", "year", "day"]
    attempts = payments.groupBy(
        "subscription_id",
        year("payment_date").alias("year"),
        dayofmonth("payment_date").alias("day"),
    ).agg(bit_or(expr("shiftleft(1, month(payment_date))")).alias("months_tried"))

    years = explode_range(
        year("start_date"), year(least("cancelled_at", lit(last_day)))
    )
    month_offset = (
        (col("year") - year("start_date")) * 12 + col("month") - month("start_date")
    )
    due_date = col("due_date")
    return (
        with_price(subscriptions, plans)
        .withColumns({"year": years, "day": dayofmonth("start_date")})
        .join(attempts, join_keys, "left")
        .withColumn("month", explode_range(lit(1), lit(12)))
        .filter(
            (month_offset > 0)
            & (getbit(coalesce("months_tried", lit(0)), "month") == 0)
        )
        .withColumn("due_date", add_months("start_date", month_offset))
        .filter(
            (dayofmonth(due_date) == col("day"))
            & (due_date <= last_day)
            & is_running(due_date)
        )
        .select("subscription_id", "due_date", "plan_type", "monthly_price")
    )


def messages_to_payments(messages: DataFrame) -> DataFrame:
    """Map provider messages to the payments schema, keeping their event id and event time."""
    return messages.select(
        *MESSAGE_ORDER,
        "payment_id",
        "subscription_id",
        "amount",
        col("charge_date").alias("payment_date"),
        *outcome_to_payment_columns(),
    )


def get_latest_outcomes(messages: DataFrame) -> DataFrame:
    """Return each payment's latest message with a known outcome, in the payments schema."""
    return latest(
        messages_to_payments(messages.filter(has_known_outcome())),
        ["payment_id"],
        MESSAGE_ORDER,
    )


def build_payment_upserts(payments: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the payment rows to upsert from ``get_latest_outcomes``, each with its ``action``.

    Existing payments are 'updated' in status and refund flag only, and omitted if unchanged. New
    payments are 'inserted', with the message's event time as ``created_at``.
    """
    source = outcomes.drop("event_id").withColumnRenamed("occurred_at", "created_at")
    value_cols = source.drop("payment_id").columns
    incoming = col("news")
    is_new = isnull("is_stored")
    update_cols = ("status", "refund_flag")
    merged_values = {
        name: when(is_new, incoming[name]).otherwise(col(name)) for name in value_cols
    }
    return (
        source.select("payment_id", struct(*value_cols).alias("news"))
        .join(payments.withColumn("is_stored", lit(True)), "payment_id", "left")
        .filter(
            struct(*update_cols)
            != struct(*(incoming[name].alias(name) for name in update_cols))
        )
        .withColumns(merged_values | {name: incoming[name] for name in update_cols})
        .select(
            *payments.columns,
            when(is_new, "inserted").otherwise("updated").alias("action"),
        )
    )


def _renews_on(day: date) -> Column:
    return (
        is_active() & (col("start_date") < day) & (dayofmonth("start_date") == day.day)
    )
