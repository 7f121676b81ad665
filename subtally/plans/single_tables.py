"""Jobs that each rebuild one dimension, fact or mart and return the stored table.

If the source is a warehouse, they read its latest snapshot, including unpublished tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtally.days import today
from subtally.operators import star
from subtally.plans import stages
from subtally.plans.tables import MARTS, Tables
from subtally.sources import Location, Source, Warehouse, open_source


def dim_users(
    spark: SparkSession, source: Location, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the user dimension with deduplicated user attributes."""
    users = _open_latest_source(spark, source).table("users")
    return Warehouse(spark, warehouse).replace("dim_users", star.dim_users(users))


def dim_plans(
    spark: SparkSession, source: Location, warehouse: str | None = None
) -> DataFrame:
    """Insert missing standard plans into the plan dimension, preserving manually set prices."""
    with Warehouse(spark, warehouse).transaction() as txn:
        return stages.merge_plans(txn, _open_latest_source(spark, source))


def fact_subscriptions(
    spark: SparkSession,
    source: Location,
    warehouse: str | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Overwrite the subscription fact table, adding each subscription's churn flag and duration."""
    run_day = run_day or today()
    fact_df = star.fact_subscriptions(
        _open_latest_source(spark, source).whole_table("subscriptions"), run_day
    )
    return Warehouse(spark, warehouse).replace("fact_subscriptions", fact_df)


def fact_payments(
    spark: SparkSession, source: Location, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the payment fact table, adding each payment's amount net of refunds."""
    with Warehouse(spark, warehouse).transaction() as txn:
        return stages.replace_payment_fact(txn, _open_latest_source(spark, source))


def mart_mrr_daily(
    spark: SparkSession, source: Location, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the mart of revenue, paying subscriptions and average payment per day and plan."""
    return _replace_mart("mart_mrr_daily", spark, source, warehouse)


def mart_churn_monthly(
    spark: SparkSession, source: Location, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the mart of new and churned subscriptions per start month and plan."""
    return _replace_mart("mart_churn_monthly", spark, source, warehouse)


def mart_revenue_by_country(
    spark: SparkSession, source: Location, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the mart of revenue and paying subscriptions per country and month."""
    return _replace_mart("mart_revenue_by_country", spark, source, warehouse)


def mart_user_cohort(
    spark: SparkSession,
    source: Location,
    warehouse: str | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Overwrite the mart of total and recent users per signup month and marketing channel."""
    return _replace_mart("mart_user_cohort", spark, source, warehouse, run_day)


def _open_latest_source(spark: SparkSession, source: Location) -> Source:
    return open_source(spark, source, published_only=False)


def _replace_mart(
    name: str,
    spark: SparkSession,
    source: Location,
    warehouse: str | None,
    run_day: date | None = None,
) -> DataFrame:
    tables = Tables(spark, _open_latest_source(spark, source), run_day)
    return Warehouse(spark, warehouse).replace(name, MARTS[name](tables))
