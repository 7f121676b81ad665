"""Pipeline stages that transform source tables into published marts."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from subtally.functions.dates import month_number
from subtally.operators import marts, star
from subtally.plans.tables import MARTS, Tables
from subtally.session import cached
from subtally.sources import Snapshot, Source, StoredSource, Transaction
from subtally.sources.parts import months_of, get_partitions_for_copy
from subtally.sources.schemas import OPERATIONAL_TABLES

log = logging.getLogger(__name__)

CHECKED_MART = "mart_mrr_daily"

# Like the payments, these marts are partitioned by the month of a column, so that a refresh can
# restate individual months.
REVENUE_PERIOD_COLUMNS = {"mart_mrr_daily": "date", "mart_revenue_by_country": "month"}

# Staging table for both revenue marts, and the metadata key for the version that wrote it.
REVENUE_AGGREGATES_TABLE = "revenue_figures"
AGGREGATES_VERSION_KEY = "revenue_figures_version"


def copy_raw_tables(txn: Transaction, source: Source) -> None:
    """Overwrite the raw copies of the operational tables."""

    def copy_table(name: str) -> None:
        raw_df = txn.replace(f"raw_{name}", source.whole_table(name))
        if log.isEnabledFor(logging.INFO):
            log.info("copied %d rows of %s", raw_df.count(), name)

    txn.side_by_side(*(partial(copy_table, name) for name in OPERATIONAL_TABLES))
    _pin_published_version(txn)


def seed_plan_dimension(txn: Transaction, source: Source) -> None:
    """Seed a missing plan dimension from the source's price list, if it has one."""
    if "dim_plans" not in txn and "plan_prices" in source:
        txn.replace("dim_plans", source.table("plan_prices"))


def merge_plans(txn: Transaction, source: Source) -> DataFrame:
    """Insert missing standard plans into the plan dimension, leaving existing rows unchanged."""
    seed_plan_dimension(txn, source)
    standard_plans = star.build_standard_plans(txn.warehouse.spark)
    txn.append(
        "dim_plans",
        star.find_missing_plans(txn.table_or_empty("dim_plans", standard_plans)),
    )
    return txn.table("dim_plans")


def replace_payment_fact(txn: Transaction, source: Source) -> DataFrame:
    """Overwrite the payment fact table, partitioned by month so later batches can prune reads."""
    fact_df = star.fact_payments(source.whole_table("payments"))
    partitions = get_partitions_for_copy(fact_df, month_number("payment_date"))
    return txn.replace("fact_payments", fact_df, partitions)


def build_star_schema(txn: Transaction, source: Source, run_day: date) -> None:
    """Overwrite the user dimension and both fact tables, and insert any missing plans."""
    txn.side_by_side(
        lambda: replace_payment_fact(txn, source),
        lambda: txn.replace(
            "fact_subscriptions",
            star.fact_subscriptions(source.whole_table("subscriptions"), run_day),
        ),
        lambda: txn.replace("dim_users", star.dim_users(source.table("users"))),
        lambda: merge_plans(txn, source),
    )
    _pin_published_version(txn)


def build_revenue_aggregates(txn: Transaction, run_day: date) -> None:
    """Stage the revenue marts' aggregates, which are small but require joining all payments."""
    tables = Tables(txn.warehouse.spark, StoredSource(txn.base), run_day)
    txn.replace(REVENUE_AGGREGATES_TABLE, _compute_revenue_aggregates(tables))
    txn.notes[AGGREGATES_VERSION_KEY] = txn.version


def build_marts(txn: Transaction, run_day: date) -> None:
    """Rebuild the four marts from the stored star schema and publish the resulting version.

    The output of ``build_revenue_aggregates`` is reused only if it was written by the latest
    commit, since any later commit may have changed the star schema.
    """
    tables = Tables(txn.warehouse.spark, StoredSource(txn.base), run_day)
    is_fresh = txn.notes.pop(AGGREGATES_VERSION_KEY, None) == txn.base.version
    aggregates = (
        txn.table(REVENUE_AGGREGATES_TABLE)
        if is_fresh
        else _compute_revenue_aggregates(tables)
    )
    revenue_marts = dict(
        zip(REVENUE_PERIOD_COLUMNS, marts.build_revenue_marts(aggregates))
    )

    def build_mart(name: str) -> None:
        if name in revenue_marts:
            txn.replace(
                name,
                revenue_marts[name],
                months_of(revenue_marts[name], REVENUE_PERIOD_COLUMNS[name]),
            )
        else:
            txn.replace(name, MARTS[name](tables))

    with cached(aggregates):
        txn.side_by_side(*(partial(build_mart, name) for name in MARTS))
    txn.clear(REVENUE_AGGREGATES_TABLE)
    txn.release_readers()


def count_published_rows(snapshot: Snapshot) -> int:
    """Log and return the daily revenue mart's row count. Fails if the mart does not exist."""
    row_count = snapshot.table(CHECKED_MART).count()
    log.info("%s has %d rows", CHECKED_MART, row_count)
    return row_count


def _compute_revenue_aggregates(tables: Tables) -> DataFrame:
    return marts.revenue_figures(
        tables["fact_payments"], tables["fact_subscriptions"], tables["dim_users"]
    )


def _pin_published_version(txn: Transaction) -> None:
    """Pin readers to the previous run's tables until this run has built its marts."""
    if CHECKED_MART in txn:
        txn.hold_readers()
