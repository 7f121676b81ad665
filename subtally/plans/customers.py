"""Customer analytics jobs: user profiles, conversion and lifetime value."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtally.days import previous_month_end, today
from subtally.operators import customers, identity
from subtally.operators.rows import union_all
from subtally.plans.tables import read
from subtally.sources import Location

ACCOUNT_TABLES = ("users", "subscriptions", "fact_payments")


def user_summary(spark: SparkSession, source: Location) -> DataFrame:
    """Build one row per user with subscriptions, latest plan and lifetime payments, for support."""
    return customers.build_user_summary(*read(spark, source, *ACCOUNT_TABLES))


def top_users_by_country(
    spark: SparkSession, source: Location, top_n: int = 10
) -> DataFrame:
    """Return each country's top users by revenue, with their share of the country's total."""
    return customers.get_top_users_by_country(
        *read(spark, source, *ACCOUNT_TABLES), top_n
    )


def conversion_funnel(spark: SparkSession, source: Location) -> DataFrame:
    """Count the users who subscribe, pay and renew, by signup month and channel."""
    return customers.build_conversion_funnel(*read(spark, source, *ACCOUNT_TABLES))


def cohort_ltv_curve(
    spark: SparkSession, source: Location, run_day: date | None = None
) -> DataFrame:
    """Compute realised LTV: cumulative revenue per user by signup month, channel and cohort age."""
    tables = read(spark, source, *ACCOUNT_TABLES)
    return customers.build_cohort_ltv_curve(
        *tables, previous_month_end(run_day or today())
    )


def ltv_estimate(
    spark: SparkSession, source: Location, run_day: date | None = None
) -> DataFrame:
    """Estimate a subscription's expected lifetime and lifetime value, per plan and channel."""
    return customers.estimate_ltv(
        *read(spark, source, *ACCOUNT_TABLES), run_day or today()
    )


def linked_accounts(spark: SparkSession, source: Location) -> DataFrame:
    """Group accounts that ever shared an email, so re-registrations do not count as new users."""
    tables = read(spark, source, "users", "user_extracts")
    return identity.group_linked_accounts(
        union_all(df.select("user_id", "email") for df in tables)
    )
