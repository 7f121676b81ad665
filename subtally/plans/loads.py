"""Incremental load jobs that merge a batch into stored tables instead of rebuilding them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from subtally.operators import exports, history, quality
from subtally.plans.tables import read
from subtally.session import materialise
from subtally.sources import Location, Warehouse, id_ranges_of

log = logging.getLogger(__name__)


def load_payment_exports(
    spark: SparkSession, source: Location, warehouse: str | None = None
) -> DataFrame:
    """Load payments exported as JSON lines, restoring their dates and ids.

    Valid lines are written to ``exported_payments``, and invalid ones to ``rejected_lines`` with
    their payload and verdict. Returns every line's verdict, with its payment if it has one.
    """
    lines = exports.validate_export_lines(*read(spark, source, "payment_exports"))
    is_valid = col("verdict") == exports.OK
    # Parsing is expensive, so materialise the result once for both tables.
    lines = materialise(
        lines.withColumn("payload", when(~is_valid, col("payload"))), "lines"
    )
    accepted = lines.filter(is_valid).drop("payload", "verdict")
    rejected = lines.filter(~is_valid).drop(*exports.PAYMENT_FIELDS)
    with Warehouse(spark, warehouse).transaction() as txn:
        counts = txn.side_by_side(
            lambda: txn.replace("exported_payments", accepted).count(),
            lambda: txn.replace("rejected_lines", rejected).count(),
        )
    log.info("accepted %d lines and rejected %d", *counts)
    return lines.select("line_id", "verdict", *exports.PAYMENT_FIELDS)


def dim_users_history(
    spark: SparkSession, source: Location, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 user dimension: each user's attributes with their validity periods."""
    versions = history.versions(*read(spark, source, "user_extracts"))
    return Warehouse(spark, warehouse).replace("dim_users_history", versions)


def upsert_dim_users(
    spark: SparkSession, source: Location, warehouse: str | None = None
) -> DataFrame:
    """Upsert the source's extracts into the dimension that holds one current row per user."""
    return merge_extracts(
        Warehouse(spark, warehouse), *read(spark, source, "user_extracts")
    )


def merge_extracts(warehouse: Warehouse, extracts: DataFrame) -> DataFrame:
    """Merge a batch into ``dim_users_current`` and return all users with the ``action`` taken.

    Each stored row keeps its extraction timestamp, so a late or replayed extract never overwrites
    a newer one.
    """
    name = "dim_users_current"
    with warehouse.transaction() as txn:
        partitions = id_ranges_of(extracts, "user_id")
        existing = txn.table_or_empty(name, extracts, partitions)
        txn.replace_parts(
            name,
            history.get_latest_extracts(existing.unionByName(extracts)),
            partitions,
        )
        duplicates = quality.find_duplicate_keys(txn.table(name, partitions), "user_id")
        quality.assert_no_violations(
            duplicates, f"{name} would have several rows for a user"
        )
    return history.classify_merge_actions(
        txn.base.table_or_empty(name, extracts), txn.table(name)
    )
