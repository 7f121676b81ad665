"""Jobs that run the analyst reports, individually or as a batch."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subtally.days import today
from subtally.operators import reports
from subtally.operators.profiles import control_totals
from subtally.operators.skew import HotKeys
from subtally.plans.layers import publish
from subtally.plans.tables import read
from subtally.sources import Location, Snapshot, StoredSource, Warehouse, open_source

# The column summed to produce each report's control total.
CONTROL_COLUMNS = {
    "recent_daily_revenue": "total_revenue",
    "revenue_by_plan": "total_revenue",
    "monthly_churn_report": "churned_subscriptions",
    "country_revenue_report": "revenue",
    "channel_efficiency": "total_users",
    "avg_subscription_days": "total_subs",
    "refund_rate_by_plan": "refunded_count",
    "first_vs_renewal_revenue": "revenue",
}


def recent_daily_revenue(
    spark: SparkSession, source: Location, run_day: date | None = None, days: int = 7
) -> DataFrame:
    """Return daily revenue and paying subscriptions for the most recent days, newest first."""
    run_day = run_day or today()
    return reports.recent_daily_revenue(
        *read(spark, source, "mart_mrr_daily"), run_day, days
    )


def revenue_by_plan(spark: SparkSession, source: Location) -> DataFrame:
    """Return all-time revenue and the mean of daily average payments per plan, largest first."""
    return reports.revenue_by_plan(*read(spark, source, "mart_mrr_daily"))


def monthly_churn_report(spark: SparkSession, source: Location) -> DataFrame:
    """Return monthly churn, ordered by start month descending and then by plan name."""
    return reports.monthly_churn_report(*read(spark, source, "mart_churn_monthly"))


def country_revenue_report(spark: SparkSession, source: Location) -> DataFrame:
    """Return monthly revenue per country for a map, ordered by month and revenue descending."""
    return reports.country_revenue_report(
        *read(spark, source, "mart_revenue_by_country")
    )


def channel_efficiency(
    spark: SparkSession, source: Location, run_day: date | None = None
) -> DataFrame:
    """Return users acquired and the recent signup share per marketing channel and signup month."""
    return reports.channel_efficiency(
        *read(spark, source, "mart_user_cohort", run_day=run_day)
    )


def avg_subscription_days(
    spark: SparkSession, source: Location, run_day: date | None = None
) -> DataFrame:
    """Return the average subscription duration per plan, used to estimate lifetime value."""
    (subscriptions,) = read(spark, source, "fact_subscriptions", run_day=run_day)
    return reports.avg_subscription_days(subscriptions)


def refund_rate_by_plan(
    spark: SparkSession, source: Location, *, hot: HotKeys | None = None
) -> DataFrame:
    """Return the share of each plan's charge attempts that were refunded."""
    facts = read(spark, source, "fact_payments", "fact_subscriptions")
    return reports.refund_rate_by_plan(*facts, hot)


def first_vs_renewal_revenue(
    spark: SparkSession, source: Location, *, hot: HotKeys | None = None
) -> DataFrame:
    """Split revenue into first payments and renewals."""
    return reports.first_vs_renewal_revenue(*read(spark, source, "fact_payments"), hot)


def run_analyst_reports(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Overwrite all eight reports from a single published warehouse snapshot.

    If the source is not a warehouse, its tables are first published to one in a scratch
    directory. Returns the row count and control total of each report written.
    """
    run_day = run_day or today()
    report_source = open_source(spark, source)
    if not isinstance(report_source, StoredSource):
        report_source = StoredSource(publish(spark, report_source, None, run_day))
    # Two reports group payments by subscription, so sample the hot keys once for both.
    hot_keys = HotKeys.find(
        *read(spark, report_source, "fact_payments"), "subscription_id"
    )
    jobs = [
        partial(recent_daily_revenue, spark, report_source, run_day),
        partial(revenue_by_plan, spark, report_source),
        partial(monthly_churn_report, spark, report_source),
        partial(country_revenue_report, spark, report_source),
        partial(channel_efficiency, spark, report_source, run_day),
        partial(avg_subscription_days, spark, report_source, run_day),
        partial(refund_rate_by_plan, spark, report_source, hot=hot_keys),
        partial(first_vs_renewal_revenue, spark, report_source, hot=hot_keys),
    ]
    with Warehouse(spark, output, parallel_writes=len(jobs)).transaction() as txn:

        def write_report(job: partial) -> None:
            txn.replace(job.func.__name__, job())

        txn.side_by_side(*(partial(write_report, job) for job in jobs))
    totals = {name: F.sum(column) for name, column in CONTROL_COLUMNS.items()}
    return control_totals(txn.table, totals, label="report")


def read_report(output: Snapshot, name: str) -> DataFrame:
    """Read a stored report, restoring its row order from the file name and row index."""
    return output.table(name).orderBy("_metadata.file_name", "_metadata.row_index")
