"""Incremental refresh of the revenue marts with new and late payments between nightly runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from subtally.functions.dates import is_in_dates, month_number
from subtally.operators import marts, star
from subtally.operators.rows import filter_by_batch_keys, total, unseen
from subtally.plans.tables import MARTS, Tables
from subtally.session import cached, fits_broadcast
from subtally.sources import Location, Parts, StoredSource, Transaction, Warehouse
from subtally.sources.parts import months_of, months_with, get_partitions_for_copy

DAILY = "mart_mrr_daily"
BY_COUNTRY = "mart_revenue_by_country"


def incremental_mrr_refresh(
    spark: SparkSession,
    source: Location,
    warehouse: str | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Merge new and late-arriving source payments into the payment fact table and revenue marts."""
    tables = Tables(spark, source, run_day)
    return merge_new_payments(Warehouse(spark, warehouse), tables["payments"], tables)


def merge_new_payments(
    warehouse: Warehouse, payments: DataFrame, source: Tables
) -> DataFrame:
    """Append the payments missing from ``fact_payments`` and restate their dates in the daily mart.

    Both tables are partitioned by month. Only partitions with new payments are written, and within
    them only the dates with a new paid payment are recomputed. If a nightly run has also built the
    other facts and marts, they are updated with the source's new subscriptions and users in the
    same commit, so that the published tables always reconcile.

    Returns the daily mart with each row's ``previous_revenue`` and its ``added_payments``.
    """
    with warehouse.transaction() as txn:
        if txn.holds_readers:
            raise RuntimeError(
                "the marts are older than the facts; finish the nightly run first"
            )
        facts = star.fact_payments(payments)
        subscriptions = source["subscriptions"]
        if not any(name in txn for name in ("fact_payments", DAILY, BY_COUNTRY)):
            return _run_initial_load(txn, facts, subscriptions)
        new_payments = affected_payments = _append_new_payments(txn, facts)
        has_star_schema = all(
            name in txn for name in ("dim_users", "fact_subscriptions", BY_COUNTRY)
        )
        if has_star_schema:
            affected_payments = new_payments.unionByName(
                _append_new_customers(txn, source)
            )
            subscriptions = txn.table("fact_subscriptions")

        paid_dates = (
            star.filter_paid_payments(affected_payments)
            .select("payment_date")
            .distinct()
        )
        days = [day for (day,) in paid_dates.collect()]
        month_payments = txn.table("fact_payments", months_with(days, "payment_date"))
        day_payments = month_payments.filter(is_in_dates("payment_date", days))
        restated = marts.daily_revenue(day_payments, subscriptions)
        partitions = months_with(days, "date")
        unchanged = txn.table_or_empty(DAILY, restated, partitions).filter(
            ~is_in_dates("date", days)
        )
        txn.replace_parts(DAILY, unchanged.unionByName(restated), partitions)
        if has_star_schema:
            users = txn.table("dim_users")
            country_revenue = marts.country_revenue(
                month_payments, subscriptions, users
            )
            txn.replace_parts(BY_COUNTRY, country_revenue, months_with(days, "month"))
    previous_mart = txn.base.table_or_empty(DAILY, restated)
    return marts.restate_daily_revenue(
        previous_mart, txn.table(DAILY), new_payments, subscriptions
    )


def _run_initial_load(
    txn: Transaction, facts: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Create the fact table and the daily mart. All dates are new, so no date lookup is needed."""
    fact_partitions = get_partitions_for_copy(facts, month_number("payment_date"))
    new_payments = txn.append("fact_payments", facts, fact_partitions)
    hot_keys = marts.find_hot_subscriptions(new_payments, subscriptions)
    mart_partitions = Parts(
        month_number("date"), fact_partitions.numbers, scattered=True
    )
    daily_mart = txn.replace(
        DAILY,
        marts.daily_revenue(new_payments, subscriptions, hot_keys),
        mart_partitions,
    )
    return marts.restate_daily_revenue(
        daily_mart.limit(0), daily_mart, new_payments, subscriptions, hot_keys
    )


def _append_new_payments(txn: Transaction, facts: DataFrame) -> DataFrame:
    name = "fact_payments"
    if name not in txn:
        return txn.append(
            name, facts, get_partitions_for_copy(facts, month_number("payment_date"))
        )
    key = "payment_id"
    # Get the batch's month partitions, row count and id range in a single scan.
    daily_stats = facts.groupBy("payment_date").agg(
        count("*").alias("rows"), F.min(key).alias("low"), F.max(key).alias("high")
    )
    with cached(daily_stats):
        partitions = months_of(daily_stats, "payment_date")
        batch_size, min_id, max_id = daily_stats.agg(
            total("rows"), F.min("low"), F.max("high")
        ).first()
    existing = txn.table(name, partitions)
    row_count = (
        0 if fits_broadcast(facts.select(key)) else batch_size + existing.count()
    )
    new_payments = unseen(
        facts, existing, key, row_count=row_count, span=(min_id, max_id)
    )
    return txn.append(name, new_payments, partitions)


def _append_new_customers(txn: Transaction, source: Tables) -> DataFrame:
    """Append new users and subscriptions, and return their previously orphaned payments."""

    def append_new_rows(
        name: str, key: str, target_table: str, df: DataFrame
    ) -> DataFrame:
        new_keys = txn.append(
            target_table, unseen(df, txn.table(target_table), key)
        ).select(key)
        if f"raw_{name}" in txn:
            txn.append(f"raw_{name}", filter_by_batch_keys(source[name], new_keys, key))
        return new_keys

    new_user_ids = append_new_rows(
        "users", "user_id", "dim_users", star.dim_users(source["users"])
    )
    key = "subscription_id"
    fact_table = "fact_subscriptions"
    new_subscription_ids = append_new_rows(
        "subscriptions", key, fact_table, source[fact_table]
    )
    if new_user_ids.isEmpty() and new_subscription_ids.isEmpty():
        return txn.table("fact_payments", months_with([], "payment_date"))

    stored_tables = Tables(txn.warehouse.spark, StoredSource(txn), source.run_day)
    for name in MARTS.keys() - {DAILY, BY_COUNTRY}:
        txn.replace(name, MARTS[name](stored_tables))
    new_user_subscription_ids = filter_by_batch_keys(
        txn.table(fact_table), new_user_ids, "user_id"
    ).select(key)
    return filter_by_batch_keys(
        txn.table("fact_payments"),
        new_subscription_ids.union(new_user_subscription_ids),
        key,
    )
