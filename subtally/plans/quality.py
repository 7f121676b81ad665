"""Data quality jobs for the warehouse's input data and published metrics."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from subtally.days import get_source_end_date, today
from subtally.operators import profiles, quality, shifts
from subtally.operators.rows import union_all
from subtally.plans.tables import Tables, read
from subtally.session import side_by_side
from subtally.sources import Location, Warehouse
from subtally.sources.schemas import EVENT_DATE_COLUMNS, OPERATIONAL_TABLES


def duplicate_user_keys(spark: SparkSession, source: Location) -> DataFrame:
    """Find users that would be double-counted in a dimension built by appending extracts."""
    return quality.find_duplicate_user_keys(*read(spark, source, "user_extracts"))


def duplicate_charges(spark: SparkSession, source: Location) -> DataFrame:
    """Find charges with the same subscription, amount and date, e.g. from a billing rerun."""
    return quality.find_duplicate_charges(*read(spark, source, "payments"))


def source_rule_audit(
    spark: SparkSession, source: Location, warehouse: str | None = None
) -> DataFrame:
    """Check referential integrity, values and date ordering in the operational tables.

    Returns the violations per rule. Every offending id is stored in ``rule_findings``.
    """
    findings = quality.rule_findings(*read(spark, source, *OPERATIONAL_TABLES))
    return quality.summarise_violations(
        Warehouse(spark, warehouse).replace("rule_findings", findings)
    )


def revenue_reconciliation(
    spark: SparkSession, source: Location, warehouse: str | None = None
) -> DataFrame:
    """Reconcile the payment fact table with both revenue marts, month by month.

    Fails unless missing subscriptions and users explain every difference. The results are stored
    either way, so that a failure can be investigated.
    """
    base_tables = ("fact_payments", "subscriptions", "users")
    tables = read(
        spark, source, *base_tables, "mart_mrr_daily", "mart_revenue_by_country"
    )
    report = quality.reconcile_revenue(*tables)
    report = Warehouse(spark, warehouse).replace("revenue_reconciliation", report)
    quality.assert_no_violations(
        report.filter(quality.is_unbalanced()), "marts and facts do not add up"
    )
    return report


def provider_reconciliation(
    spark: SparkSession,
    source: Location,
    run_day: date | None = None,
    feed_start: date | None = None,
) -> DataFrame:
    """Find mismatches between recorded payments and the provider feed, with the amount affected."""
    tables = read(spark, source, "payments", "charge_results")
    return quality.find_provider_mismatches(
        *tables, get_source_end_date(run_day or today()), feed_start
    )


def late_arrival_profile(spark: SparkSession, source: Location) -> DataFrame:
    """Profile each table's arrival lag, which shows how long a day's metrics keep changing."""
    tables = Tables(spark, source)
    return union_all(
        profiles.arrivals(tables[name], name, date_col)
        for name, date_col in EVENT_DATE_COLUMNS.items()
    )


def daily_revenue_alerts(
    spark: SparkSession, source: Location, run_day: date | None = None
) -> DataFrame:
    """Flag empty days and sudden drops in the daily revenue mart, which a row count would miss."""
    run_day = run_day or today()
    return quality.detect_revenue_anomalies(
        *read(spark, source, "mart_mrr_daily"), run_day - timedelta(1)
    )


def explain_metric_shift(
    spark: SparkSession,
    source: Location,
    run_day: date | None = None,
    revenue_day: date | None = None,
    churn_month: date | None = None,
) -> DataFrame:
    """Attribute a daily revenue shift and a cohort churn shift to segments, causes and data issues.

    If the day or month is omitted, the largest shift in the corresponding mart is used. See
    ``operators.shifts`` for a description of the output.
    """
    run_day = run_day or today()
    tables = Tables(spark, source, run_day)
    last_day = get_source_end_date(run_day)
    users, subscriptions, payments = (tables[name] for name in OPERATIONAL_TABLES)

    def explain_revenue_shift() -> DataFrame:
        day = revenue_day or shifts.find_largest_revenue_shift(
            tables["mart_mrr_daily"], last_day
        )
        return shifts.decompose_revenue_shift(
            payments, subscriptions, users, day or last_day
        )

    def explain_churn_shift() -> DataFrame:
        month = churn_month or shifts.find_largest_churn_shift(
            tables["mart_churn_monthly"], last_day
        )
        return shifts.decompose_churn_shift(
            subscriptions, users, month or last_day, last_day
        )

    return shifts.add_segment_contributions(
        union_all(side_by_side(spark, [explain_revenue_shift, explain_churn_shift]))
    )
