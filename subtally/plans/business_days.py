"""End-to-end pipeline over a date range: signups, billing and a warehouse build for each day."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from subtally.days import get_source_end_date, today
from subtally.operators.rows import sum_columns, union_all
from subtally.operators.skew import sum_by_key
from subtally.operators.star import with_plan_type
from subtally.plans import billing, nightly, stages
from subtally.plans.books import OperationalTables
from subtally.sources import (
    Location,
    Snapshot,
    Source,
    StoredSource,
    Warehouse,
    open_source,
)
from subtally.sources.schemas import OPERATIONAL_TABLES

DAILY_METRICS_TABLE = "business_day_figures"

# Metadata key listing the days whose metrics have been written.
REPORTED_DAYS_KEY = "reported_days"


def business_days_to_marts(
    spark: SparkSession,
    source: Location,
    warehouse: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """For each day, register signups, apply cancellations and charges, and publish the warehouse.

    By default, the range runs from the day after the source's end date to today. Returns each
    plan's subscriptions, churn, payments and revenue as published after each day. A rerun or
    restart skips the steps that have already completed.
    """
    source = open_source(spark, source)
    target = Warehouse(spark, warehouse)
    last_day = last_day or today()
    first_day = first_day or get_source_end_date(last_day) + timedelta(1)
    if first_day > last_day:
        raise ValueError(f"the first day, {first_day}, lies after the last")
    for day in (
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ):
        reported_days = target.snapshot().notes.get(REPORTED_DAYS_KEY, [])
        if day.isoformat() in reported_days:
            continue
        _process_business_day(source, target, day)
        snapshot = nightly.run(StoredSource(target.snapshot(), books=True), target, day)
        with target.transaction() as txn:
            txn.append(
                DAILY_METRICS_TABLE,
                _compute_plan_metrics(snapshot).select(lit(day).alias("day"), "*"),
            )
            txn.notes[REPORTED_DAYS_KEY] = [*reported_days, day.isoformat()]
    return target.table(DAILY_METRICS_TABLE).filter(
        col("day").between(first_day, last_day)
    )


def _process_business_day(source: Source, warehouse: Warehouse, day: date) -> None:
    with warehouse.transaction() as txn:
        tables = OperationalTables(txn, source, *OPERATIONAL_TABLES)
        users, subscriptions, payments = map(tables.table, OPERATIONAL_TABLES)
        feeds = map(source.table, ("cancellations", "charge_results"))
        forms = source.table("signups").filter(col("submitted_at").cast("date") == day)
        # Reserve every referenced id so that new keys cannot match orphaned foreign keys.
        user_ids = union_all(df.select("user_id") for df in (users, subscriptions))
        subscription_ids = union_all(
            df.select("subscription_id") for df in (subscriptions, payments, *feeds)
        )
        billing.register_new_signups(tables, forms, user_ids, subscription_ids)
        if not billing.is_day_closed(txn, day):
            billing.close_day(tables, day)
        stages.seed_plan_dimension(txn, source)


def _compute_plan_metrics(snapshot: Snapshot) -> DataFrame:
    payment_counts = sum_by_key(
        snapshot.table("fact_payments"), "subscription_id", count=lit(1)
    )
    metric_aliases = {
        "new_subscriptions": "total_subs",
        "churned_subscriptions": "churned",
        "count": "payment_count",
        "daily_revenue": "revenue",
    }
    metric_dfs = [
        snapshot.table("mart_churn_monthly"),
        with_plan_type(payment_counts, snapshot.table("fact_subscriptions")),
        snapshot.table("mart_mrr_daily"),
    ]
    return (
        union_all(metric_dfs)
        .groupBy("plan_type")
        .agg(*sum_columns(*metric_aliases))
        .withColumnsRenamed(metric_aliases)
    )
