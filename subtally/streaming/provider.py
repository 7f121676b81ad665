"""Streaming tables built from payment provider messages, which may be late or duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct

from subtally.functions.dates import hour_start
from subtally.functions.payments import FAILED, REFUNDED, SUCCESS, has_known_outcome
from subtally.functions.ratios import percent
from subtally.operators.billing import MESSAGE_ORDER, messages_to_payments
from subtally.operators.rows import (
    filter_by_batch_keys,
    latest,
    sum_columns,
    union_all,
    unseen,
)
from subtally.operators.skew import join_dimension
from subtally.operators.star import fact_payments
from subtally.session import cached
from subtally.sources import FileSource, Transaction, Warehouse, id_ranges_of, months_of
from subtally.streaming.runner import run_stream

LIVE_PAYMENTS_TABLE = "live_fact_payments"
HOURLY_OUTCOMES_TABLE = "hourly_outcomes"
FAILURE_STREAKS_TABLE = "failure_streaks"

# Minimum number of consecutive failures for a subscription to be reported.
MIN_STREAK_LENGTH = 2


def stream_fact_payments(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each payment from its latest message, so that late refunds appear immediately."""
    messages = FileSource(spark, source).stream("charge_results", files_per_batch)
    payments = fact_payments(messages_to_payments(messages.filter(has_known_outcome())))
    facts = run_stream(
        payments,
        _process_payment_batch,
        Warehouse(spark, warehouse),
        LIVE_PAYMENTS_TABLE,
        every,
    )
    return facts.select("payment_id", *facts.drop("payment_id", "occurred_at").columns)


def stream_hourly_outcomes(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count successes, failures and refunds per hour of event time, to detect provider outages."""
    messages = FileSource(spark, source).stream("charge_results", files_per_batch)
    outcomes = messages.select(
        "event_id", hour_start("occurred_at").alias("hour_start"), "outcome"
    )
    return run_stream(
        outcomes,
        _process_outcome_batch,
        Warehouse(spark, warehouse),
        HOURLY_OUTCOMES_TABLE,
        every,
    )


def stream_failure_streaks(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """List the subscriptions whose latest charges all failed, for payment reminders."""
    attempts = (
        FileSource(spark, source)
        .stream("charge_results", files_per_batch)
        .filter(
            col("subscription_id").isNotNull() & col("outcome").isin(SUCCESS, FAILED)
        )
        .select("subscription_id", *MESSAGE_ORDER, "outcome")
    )
    return run_stream(
        attempts,
        _process_attempt_batch,
        Warehouse(spark, warehouse),
        FAILURE_STREAKS_TABLE,
        every,
    )


def _process_payment_batch(changes: Transaction, batch: DataFrame) -> None:
    """Upsert payments: append new ones and rewrite only the ID-range partitions with updates."""
    key = "payment_id"
    event_order = struct(*MESSAGE_ORDER)
    partitions = id_ranges_of(batch, key)
    latest_payments = latest(batch, [key], MESSAGE_ORDER)
    if LIVE_PAYMENTS_TABLE not in changes:
        changes.append(LIVE_PAYMENTS_TABLE, latest_payments, partitions)
        return
    existing_payments = filter_by_batch_keys(
        changes.table(LIVE_PAYMENTS_TABLE, partitions),
        batch.select(key).distinct(),
        key,
    )
    with cached(
        latest_payments.join(
            existing_payments.select(key, event_order.alias("known")), key, "left"
        )
    ) as joined:
        updates = joined.filter(event_order > col("known")).drop("known")
        stale_partitions = id_ranges_of(updates, key)
        unchanged = changes.table(LIVE_PAYMENTS_TABLE, stale_partitions).join(
            updates, key, "left_anti"
        )
        changes.replace_parts(
            LIVE_PAYMENTS_TABLE, unchanged.unionByName(updates), stale_partitions
        )
        inserts = joined.filter(isnull("known")).drop("known")
        changes.append(LIVE_PAYMENTS_TABLE, inserts, id_ranges_of(inserts, key))


def _process_outcome_batch(changes: Transaction, batch: DataFrame) -> None:
    partitions = id_ranges_of(batch, "event_id")
    counted_messages = changes.table_or_empty("counted_messages", batch, partitions)
    new_messages = changes.append(
        "counted_messages",
        unseen(batch.distinct(), counted_messages, "event_id"),
        partitions,
    )
    outcome_conditions = {
        "succeeded": col("outcome") == SUCCESS,
        "failed": col("outcome") == FAILED,
        "refunded": col("outcome") == REFUNDED,
        "unrecognised": ~has_known_outcome(),
    }
    increments = new_messages.select(
        "hour_start",
        *(
            outcome_conditions[name].cast("long").alias(name)
            for name in outcome_conditions
        )
    )
    hourly_outcomes = (
        union_all(
            [changes.table_or_empty(HOURLY_OUTCOMES_TABLE, increments), increments]
        )
        .groupBy("hour_start")
        .agg(*sum_columns(*outcome_conditions))
        .withColumn("failure_pct", percent("failed", col("succeeded") + col("failed")))
    )
    changes.replace(HOURLY_OUTCOMES_TABLE, hourly_outcomes)


def _process_attempt_batch(changes: Transaction, batch: DataFrame) -> None:
    """Track every failure since each subscription's last success, and log the successes.

    Failures are stored individually rather than as a count because a late success may fall
    between any two of them. A late failure may precede a logged success, so the log is read back
    to the batch's earliest failure.
    """
    batch_successes, batch_failures = (
        batch.filter(col("outcome") == outcome).drop("outcome")
        for outcome in (SUCCESS, FAILED)
    )
    logged_successes = changes.table_or_empty("successes", batch_successes)
    logged_successes = logged_successes.filter(
        col("occurred_at") >= batch_failures.agg(F.min("occurred_at")).scalar()
    )
    changes.side_by_side(
        lambda: _update_streaks(
            changes,
            batch,
            batch_failures,
            logged_successes.unionByName(batch_successes),
        ),
        lambda: changes.append(
            "successes", batch_successes, months_of(batch_successes, "occurred_at")
        ),
    )


def _update_streaks(
    changes: Transaction,
    batch: DataFrame,
    batch_failures: DataFrame,
    successes: DataFrame,
) -> None:
    partitions = id_ranges_of(batch, "subscription_id")
    event_order = struct(*MESSAGE_ORDER)
    latest_successes = successes.groupBy("subscription_id").agg(
        F.max(event_order).alias("cut")
    )
    failures = (
        changes.table_or_empty("open_failures", batch_failures, partitions)
        .unionByName(batch_failures)
        .distinct()
    )
    failures = join_dimension(
        failures, latest_successes, "subscription_id", spread_by="event_id", how="left"
    )
    open_failures = failures.filter(isnull("cut") | (event_order > col("cut"))).drop(
        "cut"
    )
    streaks = (
        changes.replace_parts("open_failures", open_failures, partitions)
        .groupBy("subscription_id")
        .agg(
            count("*").alias("failures"),
            F.min("occurred_at").alias("first_failed_at"),
            F.max("occurred_at").alias("last_failed_at"),
        )
    )
    changes.replace_parts(
        FAILURE_STREAKS_TABLE,
        streaks.filter(col("failures") >= MIN_STREAK_LENGTH),
        partitions,
    )
