"""Jobs for collected and recurring revenue metrics not covered by the marts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtally.days import previous_month_end, today
from subtally.operators import pricing, recurring, revenue, sketches
from subtally.plans.tables import read
from subtally.sources import Location, Warehouse


def contracted_mrr_daily(
    spark: SparkSession, source: Location, run_day: date | None = None
) -> DataFrame:
    """Return active subscriptions and their MRR at list price, per day and plan."""
    run_day = run_day or today()
    return recurring.compute_contracted_mrr(
        *read(spark, source, "subscriptions", "plan_prices"), run_day
    )


def mrr_movements(
    spark: SparkSession, source: Location, run_day: date | None = None
) -> DataFrame:
    """Return opening MRR, movements by type and closing MRR for each complete month."""
    tables = read(spark, source, "subscriptions", "plan_prices")
    return recurring.compute_mrr_movements(
        *tables, previous_month_end(run_day or today())
    )


def net_revenue_retention(
    spark: SparkSession, source: Location, run_day: date | None = None, months: int = 12
) -> DataFrame:
    """Return net and gross revenue retention against the same users' MRR ``months`` earlier."""
    tables = read(spark, source, "subscriptions", "plan_prices")
    return recurring.compute_revenue_retention(
        *tables, previous_month_end(run_day or today()), months
    )


def recognised_revenue(
    spark: SparkSession, source: Location, run_day: date | None = None
) -> DataFrame:
    """Prorate collected revenue over its service period, per complete month and plan."""
    run_day = run_day or today()
    return revenue.compute_recognised_revenue(
        *read(spark, source, "mart_mrr_daily"), previous_month_end(run_day)
    )


def rolling_arpu(
    spark: SparkSession, source: Location, run_day: date | None = None, days: int = 30
) -> DataFrame:
    """Return revenue per distinct paying user over a trailing window, for each date."""
    tables = read(spark, source, "fact_payments", "subscriptions")
    return revenue.compute_rolling_arpu(*tables, run_day or today(), days)


def revenue_drilldown(spark: SparkSession, source: Location) -> DataFrame:
    """Build a cube of revenue and paying subscriptions by month, plan, country and channel."""
    return revenue.build_revenue_cube(
        *read(spark, source, "fact_payments", "subscriptions", "users")
    )


def revenue_by_country_at_payment(spark: SparkSession, source: Location) -> DataFrame:
    """Return monthly revenue by user country at payment time, unaffected by later relocations."""
    tables = read(
        spark, source, "fact_payments", "subscriptions", "users", "user_extracts"
    )
    return revenue.aggregate_by_country_at_payment(*tables)


def price_realisation(spark: SparkSession, source: Location) -> DataFrame:
    """Return discounts and overcharges per month and plan, against the charge-date list price."""
    tables = read(spark, source, "payments", "subscriptions", "plan_price_history")
    return pricing.compute_price_realisation(*tables)


def failed_payment_recovery(
    spark: SparkSession, source: Location, within_days: int = 14
) -> DataFrame:
    """Return the recovery rate and time to recovery of failed charges, per month and plan."""
    return revenue.compute_failure_recovery(
        *read(spark, source, "payments", "subscriptions"), within_days
    )


def approx_paying_subscriptions(
    spark: SparkSession, source: Location, warehouse: str | None = None
) -> DataFrame:
    """Store daily sketches and estimate distinct paying subscriptions by week, month and overall."""
    daily_sketches = sketches.daily_payer_sketches(
        *read(spark, source, "fact_payments", "subscriptions")
    )
    stored_sketches = Warehouse(spark, warehouse).replace(
        "daily_payer_sketches", daily_sketches
    )
    return sketches.paying_subscriptions(stored_sketches)


def approx_heavy_subscriptions(
    spark: SparkSession, source: Location, share: float = 0.01
) -> DataFrame:
    """Find heavy-hitter subscriptions whose share of a month's charges skews the averages."""
    return sketches.find_heavy_hitter_subscriptions(
        *read(spark, source, "payments"), share
    )
