"""Marts that are updated incrementally between nightly runs."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from subtally.days import today
from subtally.functions.dates import month_start
from subtally.operators import billing, marts, star
from subtally.operators.rows import sum_columns, union_all, unseen
from subtally.session import cached
from subtally.sources import (
    FileSource,
    Parts,
    Transaction,
    Warehouse,
    id_ranges_of,
    months_of,
)
from subtally.streaming.runner import run_stream

LIVE_REVENUE_TABLE = "live_mrr_daily"
LIVE_CHURN_TABLE = "live_churn_monthly"
REQUESTS = "cancellation_requests"
COUNTED = "counted_cancellations"


def stream_mrr_daily(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update revenue and exact paying subscription counts per day and plan as payments arrive."""
    files = FileSource(spark, source)
    payments = star.fact_payments(files.stream("payments", files_per_batch))
    payments = payments.select(
        "subscription_id", "payment_date", "status", "net_amount"
    )
    process_batch = partial(_process_payment_batch, files=files)
    mart = run_stream(
        payments, process_batch, Warehouse(spark, warehouse), LIVE_REVENUE_TABLE, every
    )
    return mart.select(*marts.DAILY_REVENUE_COLUMNS)


def stream_churn_monthly(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Update churn per start month and plan as cancellation requests arrive.

    On startup, the mart is recomputed from the current subscriptions and all requests received so
    far. A future-dated request is therefore counted once the job restarts with a run day on or
    after its cancellation date.
    """
    files = FileSource(spark, source)
    target = Warehouse(spark, warehouse)
    requests = files.stream("cancellations", files_per_batch)
    requests = requests.select("subscription_id", "cancel_date").dropna()
    subscriptions = files.table("subscriptions")
    as_of_date = run_day or today()

    def process_batch(changes: Transaction, batch: DataFrame) -> None:
        partitions = id_ranges_of(batch, "subscription_id")
        changes.side_by_side(
            lambda: _update_cancellation_counts(
                changes,
                _get_cancelled_subscriptions(subscriptions, batch, as_of_date),
                partitions,
            ),
            lambda: changes.append(REQUESTS, batch.distinct(), partitions),
        )

    with target.transaction() as changes:
        baseline_churn = marts.build_monthly_churn_mart(
            star.fact_subscriptions(subscriptions, as_of_date)
        )
        counts = [baseline_churn.withColumn("newly_cancelled", lit(0))]
        if REQUESTS in changes:
            stored_requests = changes.table(REQUESTS)
            partitions = id_ranges_of(stored_requests, "subscription_id")
            counts.append(
                changes.replace(
                    COUNTED,
                    _get_cancelled_subscriptions(
                        subscriptions, stored_requests, as_of_date
                    ),
                    partitions,
                )
            )
        _write_churn_mart(changes, *counts)
    return run_stream(requests, process_batch, target, LIVE_CHURN_TABLE, every)


def _process_payment_batch(
    changes: Transaction, batch: DataFrame, files: FileSource
) -> None:
    """Merge a micro-batch of payments into the daily revenue mart.

    Sums are additive across batches but distinct payer counts are not, so the payers already
    counted for each date are stored for deduplication.
    """
    payer_key = ("date", "subscription_id")
    with cached(
        star.with_plan_type(
            star.aggregate_paid_by_day(batch), files.table("subscriptions")
        )
    ) as daily_payments:
        partitions = months_of(daily_payments, "date")
        payers = daily_payments.select(*payer_key, "plan_type")
        counted_payers = changes.table_or_empty("counted_payers", payers, partitions)
        new_payers = changes.append(
            "counted_payers", unseen(payers, counted_payers, *payer_key), partitions
        )
        increments = union_all(
            [
                daily_payments.withColumnRenamed("revenue", "daily_revenue"),
                new_payers.withColumn("paying_subscriptions", lit(1)),
            ]
        )
        mart = (
            union_all(
                [changes.table_or_empty(LIVE_REVENUE_TABLE, increments), increments]
            )
            .groupBy("date", "plan_type")
            .agg(*sum_columns("paying_subscriptions", "daily_revenue", "payment_count"))
            .withColumn("arpu", col("daily_revenue") / col("payment_count"))
        )
        changes.replace(LIVE_REVENUE_TABLE, mart)


def _get_cancelled_subscriptions(
    subscriptions: DataFrame, requests: DataFrame, as_of_date: date
) -> DataFrame:
    """Return one churn mart increment row for each subscription cancelled by ``requests``."""
    return billing.newly_cancelled(subscriptions, requests, as_of_date).select(
        "subscription_id",
        month_start("start_date").alias("month"),
        "plan_type",
        lit(1).alias("newly_cancelled"),
        lit(1).alias("churned_subscriptions"),
    )


def _update_cancellation_counts(
    changes: Transaction, cancellations: DataFrame, partitions: Parts
) -> None:
    with cached(cancellations):
        new_cancellations = unseen(
            cancellations,
            changes.table_or_empty(COUNTED, cancellations, partitions),
            "subscription_id",
        )
        _write_churn_mart(
            changes,
            changes.table(LIVE_CHURN_TABLE),
            changes.append(COUNTED, new_cancellations, partitions),
        )


def _write_churn_mart(changes: Transaction, *counts: DataFrame) -> None:
    mart = (
        union_all(counts)
        .groupBy("month", "plan_type")
        .agg(
            *sum_columns(
                "new_subscriptions", "newly_cancelled", "churned_subscriptions"
            )
        )
        .withColumn("churn_rate_pct", marts.churn_rate())
    )
    changes.replace(LIVE_CHURN_TABLE, mart)
