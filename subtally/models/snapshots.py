"""Point-in-time subscription snapshots, used as training examples with known outcomes."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    explode,
    least,
    lit,
    map_filter,
    map_from_entries,
    map_values,
    sequence,
    struct,
)

from subtally.functions.dates import days_between
from subtally.functions.payments import is_failed


def build_snapshots(
    subscriptions: DataFrame,
    payments: DataFrame,
    cutoff: date,
    horizon_days: int,
    **metrics: Column,
) -> DataFrame:
    """Snapshot each subscription at ``cutoff`` and every ``horizon_days`` back to its start.

    Each row has the cumulative charge ``attempts`` and ``failures`` as of its snapshot ``day``.
    The ``recent`` and ``coming`` structs hold the payment ``metrics`` aggregated over the horizon
    before and after that day, and are null if the horizon has no payments.
    """

    def period_index(date_col: str) -> Column:
        return ceil(days_between(cutoff, date_col) / horizon_days).cast("int")

    def cumulative_sum(name: str) -> Column:
        past_records = map_values(
            map_filter("history", lambda index, _: index <= col("period"))
        )
        total = aggregate(
            past_records, lit(0).cast("long"), lambda acc, record: acc + record[name]
        )
        return coalesce(total, lit(0)).alias(name)

    metrics |= {"attempts": count("*"), "failures": count_if(is_failed())}
    history = (
        payments.groupBy(
            "subscription_id", period_index("payment_date").alias("period")
        )
        .agg(
            struct(*(metric.alias(name) for name, metric in metrics.items())).alias(
                "record"
            )
        )
        .groupBy("subscription_id")
        .agg(
            map_from_entries(collect_list(struct("period", "record"))).alias("history")
        )
    )
    periods = sequence(least(period_index("start_date") - 1, lit(0)), lit(0))
    return (
        subscriptions.join(history, "subscription_id", "left")
        .withColumn("period", explode(periods))
        .select(
            *subscriptions.columns,
            date_add(lit(cutoff), col("period") * horizon_days).alias("day"),
            cumulative_sum("attempts"),
            cumulative_sum("failures"),
            col("history")[col("period")].alias("recent"),
            col("history")[col("period") + 1].alias("coming"),
        )
    )


def smoothed_failure_rate() -> Column:
    """Return the charge failure rate, smoothed towards a 10% prior for short histories."""
    return (col("failures") + 0.5) / (col("attempts") + 5)
