"""Approximate aggregations using sketches, whose size does not grow with the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
)

from subtally.functions.dates import month_start
from subtally.operators.rows import sum_columns
from subtally.operators.star import aggregate_paid_by_day, with_plan_type

# 2**14 registers: at most about 16 KB per sketch, for a standard error below 1%.
HLL_PRECISION = 14

PERCENTILES = (25, 50, 75, 90, 99)
# A percentile's relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000

# With COUNTERS_PER_SHARE / share counters, the count error is under a fifth of the share.
COUNTERS_PER_SHARE = 15


def daily_payer_sketches(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Count paid payments and build a HyperLogLog sketch of the payers, per day and plan."""
    return (
        with_plan_type(aggregate_paid_by_day(payments), subscriptions)
        .groupBy("date", "plan_type")
        .agg(
            *sum_columns("payment_count"),
            hll_sketch_agg("subscription_id", HLL_PRECISION).alias("payers"),
        )
    )


def paying_subscriptions(sketches: DataFrame) -> DataFrame:
    """Estimate distinct payers per week, month and all time.

    Daily distinct counts are not additive, but their sketches can be merged.
    """
    period_starts = {
        "week": trunc("date", "week"),
        "month": month_start("date"),
        "all": lit(None).cast("date"),
    }
    return (
        sketches.withColumns(period_starts)
        .unpivot(
            ["plan_type", "payment_count", "payers"],
            list(period_starts),
            "grain",
            "period_start",
        )
        .groupBy("grain", "period_start", "plan_type")
        .agg(
            *sum_columns("payment_count"),
            hll_sketch_estimate(hll_union_agg("payers")).alias("paying_subscriptions"),
        )
    )


def estimate_tenure_quantiles(
    subscriptions: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate tenure percentiles for active and cancelled subscriptions, per plan."""
    quantiles = percentile_approx(
        "subscription_days", [p / 100 for p in percentiles], RANK_ACCURACY
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "lengths"))
    return (
        subscriptions.groupBy("plan_type", "is_churned")
        .agg(count("*").alias("total_subs"), quantiles.alias("lengths"))
        .select("*", by_percentile.alias("percentile", "subscription_days"))
        .select(
            "plan_type", "is_churned", "percentile", "total_subs", "subscription_days"
        )
    )


def find_heavy_hitter_subscriptions(
    payments: DataFrame, share: float = 0.01
) -> DataFrame:
    """Find subscriptions with more than ``share`` of a month's charge attempts.

    Only one frequent-items sketch per task and month is shuffled. The threshold is 25% below the
    share, so sketch error causes no false negatives; a few just under the share are returned too.
    """
    threshold = 0.75 * share
    max_items = int(1 / threshold) + 1
    num_counters = int(COUNTERS_PER_SHARE / share)
    top_k = call_function(
        "approx_top_k", col("subscription_id"), lit(max_items), lit(num_counters)
    )
    return (
        payments.dropna(subset="subscription_id")
        .groupBy(month_start("payment_date").alias("month"))
        .agg(count("*").alias("month_payments"), top_k.alias("top"))
        .select("*", inline("top").alias("subscription_id", "estimated_payments"))
        .filter(col("estimated_payments") > threshold * col("month_payments"))
        .select("month", "subscription_id", "month_payments", "estimated_payments")
    )
