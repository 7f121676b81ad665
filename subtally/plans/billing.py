"""Billing jobs. Jobs that modify tables work on copies, see ``books.OperationalTables``.

Each job commits its tables atomically and is idempotent for the same input.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from subtally.days import next_month_end, get_source_end_date, today
from subtally.functions.dates import utc_now
from subtally.functions.payments import has_known_outcome
from subtally.operators import billing, signups
from subtally.operators.rows import assign_surrogate_keys, union_all, unseen
from subtally.plans.books import OperationalTables
from subtally.plans.tables import read
from subtally.sources import Location, Snapshot, Transaction, Warehouse, open_source
from subtally.sources.parts import id_ranges_of, months_with
from subtally.sources.schemas import SCHEMAS

log = logging.getLogger(__name__)

# Metadata keys listing the days booked with generated ids and with provider ids, respectively.
CLOSED_DAYS = "closed_days"
POSTED_DAYS = "posted_days"

CHARGE_COLUMNS = (
    "subscription_id",
    "payment_id",
    "kind",
    "amount",
    "payment_date",
    "status",
    "refund_flag",
)
VERDICT_COLUMNS = (
    "signup_id",
    "verdict",
    "user_id",
    "subscription_id",
    "start_date",
    "status",
)


class DuplicateBookingError(RuntimeError):
    """Raised when a job would book charges that another job already booked with different ids."""


def renewals_due(
    spark: SparkSession, source: Location, run_day: date | None = None
) -> DataFrame:
    """Return the subscriptions due for renewal on the run day."""
    return billing.renewals_due(
        *read(spark, source, "subscriptions"), run_day or today()
    )


def churn_candidates(
    spark: SparkSession, source: Location, run_day: date | None = None
) -> DataFrame:
    """Return the active subscriptions past their first 30 days, which are eligible to cancel."""
    return billing.find_churn_candidates(
        *read(spark, source, "subscriptions"), run_day or today()
    )


def churn_sample(
    spark: SparkSession,
    source: Location,
    run_day: date | None = None,
    fraction: float = 0.03,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible, exact-size random sample of churn candidates, e.g. for a test group."""
    return billing.sample_subscriptions(
        churn_candidates(spark, source, run_day), fraction, seed
    )


def missed_renewals(
    spark: SparkSession, source: Location, run_day: date | None = None
) -> DataFrame:
    """Replay the renewal rule over all history and return the renewals that were never charged."""
    tables = read(spark, source, "subscriptions", "payments", "plan_prices")
    return billing.find_missed_renewals(
        *tables, get_source_end_date(run_day or today())
    )


def normalise_payment_status(spark: SparkSession, source: Location) -> DataFrame:
    """Convert provider messages to deduplicated payment rows, with refunds as flagged successes."""
    (messages,) = read(spark, source, "charge_results")
    return billing.messages_to_payments(messages).drop("occurred_at").distinct()


def renewal_payments(
    spark: SparkSession,
    source: Location,
    warehouse: str | None = None,
    run_day: date | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Write the priced renewals for a date range and quarantine those without a price.

    By default, the range runs from the day after the source's end date to the end of next month.
    """
    run_day = run_day or today()
    subscriptions, *pricing_tables = read(
        spark, source, "subscriptions", "plan_prices", "charge_results"
    )
    first_day = first_day or get_source_end_date(run_day) + timedelta(1)
    renewals = billing.get_renewals_between(
        subscriptions, first_day, last_day or next_month_end(run_day)
    )
    priced, unpriced = billing.price_charges(renewals, *pricing_tables)
    with Warehouse(spark, warehouse).transaction() as txn:
        txn.side_by_side(
            lambda: txn.replace("renewal_payments", priced),
            lambda: txn.replace("unpriced_renewals", unpriced),
        )
    return txn.table("renewal_payments")


def apply_cancellations(
    spark: SparkSession,
    source: Location,
    warehouse: str | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Apply the cancellation requests that are due and return all subscriptions."""
    with Warehouse(spark, warehouse).transaction() as txn:
        _cancel_subscriptions(
            OperationalTables(txn, open_source(spark, source), "subscriptions"),
            run_day or today(),
        )
    return txn.table("subscriptions")


def billing_day_run(
    spark: SparkSession,
    source: Location,
    warehouse: str | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Close a business day: apply cancellations, then charge new and renewing subscriptions.

    Returns the day's charges, which are also appended to the payments. Charges without a price are
    quarantined in ``unpriced_charges``. A day is closed at most once, and cannot be closed if
    ``post_charge_results`` has already booked its charges.
    """
    day = run_day or today()
    with Warehouse(spark, warehouse).transaction() as txn:
        if not is_day_closed(txn, day):
            close_day(
                OperationalTables(
                    txn, open_source(spark, source), "subscriptions", "payments"
                ),
                day,
            )
    charges = txn.table("charges", months_with([day], "payment_date"))
    return charges.filter(col("payment_date") == day)


def register_signups(
    spark: SparkSession, source: Location, warehouse: str | None = None
) -> DataFrame:
    """Create users and active subscriptions with new surrogate keys from valid signup forms.

    Returns each form's verdict and keys. Invalid forms are quarantined in ``rejected_signups``.
    """
    source = open_source(spark, source)
    forms = source.table("signups")
    with Warehouse(spark, warehouse).transaction() as txn:
        tables = OperationalTables(txn, source, "users", "subscriptions")
        register_new_signups(
            tables, forms, tables.table("users"), tables.table("subscriptions")
        )
    signup_ids = forms.select("signup_id").distinct()
    return (
        txn.table("handled_signups")
        .join(signup_ids, "signup_id")
        .select(*VERDICT_COLUMNS)
    )


def post_charge_results(
    spark: SparkSession, source: Location, warehouse: str | None = None
) -> DataFrame:
    """Upsert the provider's latest outcomes into the payments: new charges, refunds, corrections.

    Returns all payments with the ``action`` taken. Messages with an unknown outcome are quarantined
    in ``unrecognised_messages``. If new charges fall on a day that ``billing_day_run`` has already
    booked with generated ids, raises ``DuplicateBookingError`` and commits nothing.
    """
    source = open_source(spark, source)
    messages = source.table("charge_results")
    partitions = id_ranges_of(messages, "payment_id")
    with Warehouse(spark, warehouse).transaction() as txn:
        tables = OperationalTables(txn, source, "payments")

        def upsert_payments() -> None:
            outcomes = billing.get_latest_outcomes(messages)
            upserts = billing.build_payment_upserts(
                tables.table("payments", partitions), outcomes
            )
            upserts = txn.replace("last_posted", upserts)
            inserted_days = (
                upserts.filter(col("action") == "inserted")
                .select("payment_date")
                .distinct()
            )
            _claim_booking_method(
                txn, POSTED_DAYS, [day for (day,) in inserted_days.collect()]
            )
            tables.upsert("payments", upserts.drop("action"))

        def quarantine_messages() -> None:
            unrecognised = messages.filter(~has_known_outcome()).distinct()
            existing = txn.table_or_empty("unrecognised_messages", unrecognised)
            txn.append(
                "unrecognised_messages", unseen(unrecognised, existing, "event_id")
            )

        txn.side_by_side(upsert_payments, quarantine_messages)
    actions = txn.table("last_posted").select("payment_id", "action")
    affected = txn.table("payments", partitions).join(actions, "payment_id", "left")
    merged = union_all([affected, txn.table_outside("payments", partitions)])
    return merged.fillna("unchanged", "action")


def is_day_closed(snapshot: Snapshot, day: date) -> bool:
    return day.isoformat() in snapshot.notes.get(CLOSED_DAYS, [])


def close_day(tables: OperationalTables, day: date) -> None:
    """Apply a day's cancellations and charges. ``tables`` must hold subscriptions and payments."""
    _claim_booking_method(tables.changes, CLOSED_DAYS, [day])
    charges, _ = tables.changes.side_by_side(
        lambda: _cancel_and_charge(tables, day), lambda: tables.adopt("payments")
    )
    tables.insert("payments", charges.drop("kind").withColumn("created_at", utc_now()))


def register_new_signups(
    tables: OperationalTables,
    forms: DataFrame,
    users: DataFrame,
    subscriptions: DataFrame,
) -> None:
    """Process new signup forms, assigning keys above those in ``users`` and ``subscriptions``."""
    txn, forms = tables.changes, forms.distinct()
    new_forms = unseen(forms, txn.table_or_empty("handled_signups", forms), "signup_id")
    processed = txn.append(
        "handled_signups", signups.process_signup_forms(new_forms, users, subscriptions)
    )

    def insert(name: str, key: str) -> None:
        tables.insert(name, processed.dropna(subset=key).select(*SCHEMAS[name].names))

    txn.side_by_side(
        lambda: insert("users", "user_id"),
        lambda: insert("subscriptions", "subscription_id"),
        lambda: txn.append("rejected_signups", signups.rejected(processed)),
    )


def _claim_booking_method(txn: Transaction, method: str, days: list[date]) -> None:
    """Record the booking method for ``days``, raising if any was booked by the other method."""
    (other_method,) = {CLOSED_DAYS, POSTED_DAYS} - {method}
    claimed = {day.isoformat() for day in days}
    if conflicts := claimed.intersection(txn.notes.get(other_method, [])):
        raise DuplicateBookingError(
            f"the charges of {', '.join(sorted(conflicts))} would be booked twice"
        )
    txn.notes[method] = sorted(claimed.union(txn.notes.get(method, [])))


def _cancel_subscriptions(tables: OperationalTables, day: date) -> None:
    requests = tables.source.table("cancellations")
    subscriptions = tables.table(
        "subscriptions", id_ranges_of(requests, "subscription_id")
    )
    cancelled = billing.newly_cancelled(subscriptions, requests, day)
    cancelled = tables.changes.append("applied_cancellations", cancelled)
    tables.changes.side_by_side(
        lambda: tables.upsert("subscriptions", cancelled),
        lambda: log.info("cancelled %d subscriptions", cancelled.count()),
    )


def _cancel_and_charge(tables: OperationalTables, day: date) -> DataFrame:
    _cancel_subscriptions(tables, day)
    due_charges = billing.get_due_charges(tables.table("subscriptions"), day)
    plans, messages = map(tables.source.table, ("plan_prices", "charge_results"))
    priced, unpriced = billing.price_charges(due_charges, plans, messages)
    # Avoid ids the provider already uses: a collision would match another charge's messages.
    used_ids = (
        tables.table("payments")
        .select("payment_id")
        .union(messages.select("payment_id"))
    )
    charges = assign_surrogate_keys(
        priced, "payment_id", used_ids, unique_by="subscription_id"
    )
    month_partition = months_with([day], "payment_date")
    stored_charges, _ = tables.changes.side_by_side(
        lambda: tables.changes.append(
            "charges", charges.select(*CHARGE_COLUMNS), month_partition
        ),
        lambda: tables.changes.append("unpriced_charges", unpriced, month_partition),
    )
    return stored_charges
