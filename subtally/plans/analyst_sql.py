"""Run ad hoc analyst SQL against a published warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtally.days import today
from subtally.plans import nightly, serving
from subtally.sources import Location, StoredSource, Warehouse, open_source

# Rows are pre-aggregated before each join, so no subscription, user or plan can overload a task.
# Payments are partitioned by month, so map-side aggregation would hold nearly one group per row.
# The rebalance hint first co-locates each subscription's payments and splits skewed partitions.
PLANS_BY_COUNTRY_SQL = """
WITH per_subscription AS (
    SELECT subscription_id, count(*) AS payment_count,
        sum(net_amount) FILTER (WHERE status = 'success') AS revenue
    FROM (SELECT /*+ REBALANCE(subscription_id) */ * FROM fact_payments)
    GROUP BY ALL
), per_owner AS (
    SELECT user_id, plan_type, count(*) AS total_subs, sum(is_churned) AS churned,
        sum(subscription_days) AS days, sum(p.payment_count) AS payments, sum(p.revenue) AS revenue
    FROM fact_subscriptions LEFT JOIN per_subscription p USING (subscription_id)
    GROUP BY ALL
), per_country AS (
    SELECT plan_type, country, sum(total_subs) AS total_subs, sum(churned) AS churned,
        sum(days) AS subscription_days, coalesce(sum(payments), 0) AS payment_count,
        coalesce(sum(revenue), 0) AS revenue
    FROM per_owner LEFT JOIN dim_users USING (user_id)
    GROUP BY ALL
)
SELECT * FROM per_country LEFT JOIN dim_plans USING (plan_type)
"""


def run_sql(spark: SparkSession, warehouse: str, statement: str) -> DataFrame:
    """Run a query against the dimensions, facts and marts of the warehouse at the given path.

    The query runs in an isolated session, where all tables resolve to the latest published snapshot.
    """
    session = spark.newSession()
    serving.serve_snapshot(Warehouse(session, warehouse).published())
    return session.sql(statement)


def warehouse_sql_access(
    spark: SparkSession,
    source: Location,
    warehouse: str | None = None,
    run_day: date | None = None,
    statement: str | None = None,
) -> DataFrame:
    """Run any SQL query on a warehouse; by default, subscriptions and revenue by plan and country.

    A warehouse source is queried directly. For raw source tables, a warehouse is published first.
    """
    source = open_source(spark, source)
    if isinstance(source, StoredSource):
        snapshot = source.snapshot
    else:
        snapshot = nightly.run(source, Warehouse(spark, warehouse), run_day or today())
    return run_sql(spark, snapshot.warehouse.root, statement or PLANS_BY_COUNTRY_SQL)
