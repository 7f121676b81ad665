"""Match new subscriptions to their first payment, regardless of arrival order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from subtally.functions.dates import days_between
from subtally.functions.payments import is_paid
from subtally.operators.rows import (
    filter_by_batch_keys,
    get_earliest_records,
    union_all,
)
from subtally.operators.skew import join_dimension
from subtally.session import cached
from subtally.sources import FileSource, Parts, Transaction, Warehouse, id_ranges_of
from subtally.streaming.runner import run_stream

MATCHES_TABLE = "first_payment_matches"
PENDING_PAYMENTS_TABLE = "payments_awaiting_subscription"

START_COLUMNS = ("subscription_id", "plan_type", "start_date")
PAYMENT_COLUMNS = ("subscription_id", "payment_date", "payment_id", "amount")
MATCH_COLUMNS = ("subscription_id", "payment_id", "amount", "days_to_pay")


def stream_first_payment_match(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    within_days: int = 7,
) -> DataFrame:
    """Match each subscription to its first paid payment within ``within_days`` of its start.

    The payment columns are null for subscriptions without a match.
    """
    files = FileSource(spark, source)
    subscriptions = files.stream("subscriptions", files_per_batch).select(
        *START_COLUMNS
    )
    paid_payments = (
        files.stream("payments", files_per_batch)
        .filter(is_paid())
        .select(*PAYMENT_COLUMNS)
    )
    events = union_all([subscriptions, paid_payments]).filter(
        isnotnull("subscription_id")
    )
    process_batch = partial(_process_batch, within_days=within_days)
    return run_stream(
        events, process_batch, Warehouse(spark, warehouse), MATCHES_TABLE, every
    )


def _process_batch(changes: Transaction, batch: DataFrame, within_days: int) -> None:
    """Update the matches and pending payments from one micro-batch.

    Payments are buffered only until their subscription arrives, deduplicated to the first per
    subscription and date. The subscription lookup is limited to the keys in the batch's payments.
    Most payments are renewals that cannot affect a match, so they are filtered out before
    selecting the partitions to rewrite.
    """
    new_subscriptions = batch.dropna(subset="start_date").select(*START_COLUMNS)
    payments = batch.dropna(subset="payment_id").select(*PAYMENT_COLUMNS)

    def union_with_existing(df: DataFrame, table: str, partitions: Parts) -> DataFrame:
        return (
            changes.table_or_empty(table, df, partitions).select(*df.columns).union(df)
        )

    payer_ids = payments.select("subscription_id").distinct()
    existing_matches = changes.table_or_empty(
        MATCHES_TABLE, new_subscriptions, id_ranges_of(payments, "subscription_id")
    )
    subscriptions = filter_by_batch_keys(
        existing_matches.select(*START_COLUMNS), payer_ids, "subscription_id"
    ).union(new_subscriptions)
    with cached(
        _find_candidate_payments(payments, subscriptions, within_days)
    ) as candidates:
        partitions = id_ranges_of(
            union_all([new_subscriptions, candidates]), "subscription_id"
        )
        if PENDING_PAYMENTS_TABLE in changes:
            candidates = candidates.union(
                _find_candidate_payments(
                    changes.table(PENDING_PAYMENTS_TABLE, partitions),
                    new_subscriptions,
                    within_days,
                )
            )
        pending_payments = candidates.filter(isnull("days_to_pay")).select(
            *PAYMENT_COLUMNS
        )
        pending_payments = get_earliest_records(
            pending_payments, ["subscription_id", "payment_date"], order=["payment_id"]
        )
        eligible_payments = union_with_existing(
            candidates.select(*MATCH_COLUMNS), MATCHES_TABLE, partitions
        ).dropna()
        first_payments = get_earliest_records(
            eligible_payments, ["subscription_id"], order=["days_to_pay", "payment_id"]
        )
        matches = union_with_existing(
            new_subscriptions, MATCHES_TABLE, partitions
        ).join(first_payments, "subscription_id", "left")
        changes.side_by_side(
            lambda: changes.replace_parts(MATCHES_TABLE, matches, partitions),
            lambda: changes.replace_parts(
                PENDING_PAYMENTS_TABLE, pending_payments, partitions
            ),
        )


def _find_candidate_payments(
    payments: DataFrame, subscriptions: DataFrame, within_days: int
) -> DataFrame:
    """Return candidate payments with ``days_to_pay``, null if the start date is not yet known."""
    days_to_pay = days_between("start_date", "payment_date")
    return (
        join_dimension(
            payments,
            subscriptions,
            "subscription_id",
            spread_by="payment_id",
            how="left",
        )
        .filter(days_to_pay.isNull() | days_to_pay.between(0, within_days))
        .select(*PAYMENT_COLUMNS, days_to_pay.alias("days_to_pay"))
    )
