"""The four marts, built from facts and dimensions. Their size grows only with the date range."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    rank,
    row_number,
    when,
)

from subtally.functions.dates import days_between, month_start
from subtally.functions.ratios import percent
from subtally.operators.rows import total, union_all
from subtally.operators.skew import (
    HotKeys,
    repartition_for_join,
    repartition_by_row_count,
)
from subtally.operators.star import (
    aggregate_paid_by_day,
    filter_paid_payments,
    with_user_attributes,
    with_plan_type,
)
from subtally.session import fits_broadcast

DAILY_REVENUE_COLUMNS = (
    "date",
    "plan_type",
    "paying_subscriptions",
    "daily_revenue",
    "arpu",
)

# Together with the period, these columns define the grain of ``revenue_figures``.
SEGMENT_COLUMNS = ("is_daily", "plan_type", "country")


def find_hot_subscriptions(payments: DataFrame, subscriptions: DataFrame) -> HotKeys:
    """Find keys to salt, reusable as ``hot`` in ``daily_revenue`` and ``restate_daily_revenue``."""
    return _find_hot_payers(payments, subscriptions, "plan_type")


def daily_revenue(
    payments: DataFrame, subscriptions: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Aggregate revenue and paying subscriptions per day and plan.

    ``arpu`` is the mean net amount of a payment, not the revenue per user.
    """
    hot = hot or find_hot_subscriptions(payments, subscriptions)
    partial_aggregates = _preaggregate_payments(
        col("payment_date"), "plan_type", payments, subscriptions, hot
    )
    return _to_daily_mart(_aggregate_revenue(partial_aggregates, hot, "plan_type"))


def restate_daily_revenue(
    previous_mart: DataFrame,
    updated_mart: DataFrame,
    added_payments: DataFrame,
    subscriptions: DataFrame,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return ``updated_mart`` with each row's previous revenue and count of added payments."""
    join_keys = ["date", "plan_type"]
    previous_revenue = previous_mart.select(
        *join_keys, col("daily_revenue").alias("previous_revenue")
    )
    added_counts = with_plan_type(
        aggregate_paid_by_day(added_payments, hot), subscriptions, hot
    ).groupBy(*join_keys)
    added_counts = added_counts.agg(F.sum("payment_count").alias("added_payments"))
    restated = updated_mart.join(previous_revenue, join_keys, "left").join(
        added_counts, join_keys, "left"
    )
    return restated.fillna(0, "added_payments")


def build_monthly_churn_mart(subscriptions: DataFrame) -> DataFrame:
    """Count subscriptions per start month and plan, and how many of them were ever cancelled.

    Recent cohorts understate churn as they had less time to cancel; ``operators.churn`` corrects it.
    """
    return (
        subscriptions.groupBy(month_start("start_date").alias("month"), "plan_type")
        .agg(
            count("*").alias("new_subscriptions"),
            F.sum("is_churned").alias("churned_subscriptions"),
        )
        .withColumn("churn_rate_pct", churn_rate())
    )


def churn_rate() -> Column:
    """Return the churn percentage for a row of the monthly churn mart."""
    return percent("churned_subscriptions", "new_subscriptions")


def country_revenue(
    payments: DataFrame, subscriptions: DataFrame, users: DataFrame
) -> DataFrame:
    """Aggregate revenue and paying subscriptions per subscriber country and month.

    Users are joined to subscriptions rather than to the much larger payments table. A user with
    duplicate dimension rows has their revenue counted once per row, but each of their
    subscriptions once per country; ``quality.find_duplicate_user_keys`` finds such users.
    """
    user_subscriptions = with_user_attributes(subscriptions, users, "country")
    hot = _find_hot_payers(payments, user_subscriptions, "country")
    partial_aggregates = _preaggregate_payments(
        month_start("payment_date"), "country", payments, user_subscriptions, hot
    )
    return _to_monthly_mart(_aggregate_revenue(partial_aggregates, hot, "country"))


def revenue_figures(
    payments: DataFrame, subscriptions: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute both revenue marts as one small DataFrame for ``build_revenue_marts`` to split.

    A subscription has a row for its plan and one for its country, so the payments are read,
    shuffled, sorted and joined only once for both marts.
    """
    user_subscriptions = with_user_attributes(subscriptions, users, "country")
    hot = _find_hot_payers(payments, user_subscriptions, "country")
    plans = subscriptions.select(
        "subscription_id", "plan_type", lit(True).alias("is_daily")
    )
    countries = user_subscriptions.select("subscription_id", "country")
    return _aggregate_revenue(
        _flag_first_payments(payments, plans, countries, hot), hot, *SEGMENT_COLUMNS
    )


def build_revenue_marts(metrics: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``revenue_figures`` output into the ``daily_revenue`` and ``country_revenue`` marts."""
    is_daily = col("is_daily").isNotNull()
    return _to_daily_mart(metrics.filter(is_daily)), _to_monthly_mart(
        metrics.filter(~is_daily)
    )


def build_user_cohorts_mart(users: DataFrame, run_date: date) -> DataFrame:
    """Count users per signup month and marketing channel.

    ``d30_active`` and ``d90_active`` do not measure activity. They count the distinct users who
    signed up at most 30 and 90 days before the run date, or after it.
    """
    days_since_signup = days_between("signup_date", run_date)
    # Only recent users need a distinct count; the rest are pre-aggregated before the shuffle.
    partial_counts = users.groupBy(
        month_start("signup_date").alias("signup_month"),
        "marketing_channel",
        when(days_since_signup <= 90, col("user_id")).alias("recent_user"),
    ).agg(count("*").alias("rows"), F.min(days_since_signup).alias("age"))
    return partial_counts.groupBy("signup_month", "marketing_channel").agg(
        F.sum("rows").alias("total_users"),
        count_if(col("age") <= 30).alias("d30_active"),
        count("recent_user").alias("d90_active"),
    )


def _to_daily_mart(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        col("period").alias("date"),
        "plan_type",
        col("payers").alias("paying_subscriptions"),
        col("revenue").alias("daily_revenue"),
        (col("revenue") / col("payment_count")).alias("arpu"),
    )


def _to_monthly_mart(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        "country",
        col("period").alias("month"),
        "revenue",
        col("payers").alias("active_subscriptions"),
    )


def _find_hot_payers(
    payments: DataFrame, subscriptions: DataFrame, segment_column: str
) -> HotKeys:
    """Find hot keys. Large payment tables are always sampled, as their row count sizes partitions."""
    key = "subscription_id"
    paid = filter_paid_payments(payments)
    if fits_broadcast(paid.select(key, "payment_date", "net_amount")):
        return HotKeys.for_join(paid, subscriptions.select(key, segment_column), key)
    return HotKeys.find(paid, key, bounded=True)


def _preaggregate_payments(
    period: Column,
    segment_column: str,
    payments: DataFrame,
    subscriptions: DataFrame,
    hot: HotKeys,
) -> DataFrame:
    """Sum paid payments per salted subscription key, period and segment.

    The payments are shuffled only once, because the aggregation reuses the join's partitioning.
    """
    key = "subscription_id"
    paid = hot.spread(filter_paid_payments(payments), by="payment_id")
    salted_keys = hot.salted(key)
    segments = subscriptions.select(key, segment_column)
    return (
        repartition_by_row_count(paid, hot.row_count, *salted_keys)
        .join(hot.replicate(segments), salted_keys)
        .groupBy(*salted_keys, period.alias("period"), segment_column)
        .agg(F.sum("net_amount").alias("revenue"), count("*").alias("payment_count"))
        .withColumn("payers", lit(1))
    )


def _flag_first_payments(
    payments: DataFrame, plans: DataFrame, countries: DataFrame, hot: HotKeys
) -> DataFrame:
    """Emit each paid payment once for its day and plan, and once for its month and country.

    Only a subscription's first payment in a period counts as a payer. Duplicate rows in
    ``plans`` or ``countries`` duplicate the revenue, but not the payer count.
    """
    key = "subscription_id"
    salted_keys = hot.salted(key)
    paid = hot.spread(filter_paid_payments(payments), by="payment_id")
    month_window = Window.partitionBy(*salted_keys, "month").orderBy("payment_date")
    ranked_payments = (
        repartition_for_join(paid, hot.row_count, *salted_keys)
        .withColumn("month", month_start("payment_date"))
        .withColumns(
            {
                "place": row_number().over(month_window),
                "first_of_day": rank().over(month_window),
            }
        )
    )
    segment_window = Window.partitionBy(*salted_keys, *SEGMENT_COLUMNS).orderBy(key)
    segments = union_all(
        repartition_for_join(hot.replicate(df), hot.row_count, *salted_keys)
        for df in (plans, countries)
    ).withColumn("is_repeat", row_number().over(segment_window) > 1)

    is_daily = col("is_daily")
    is_first = col("place") == when(is_daily, col("first_of_day")).otherwise(1)
    return ranked_payments.join(segments, salted_keys).select(
        key,
        when(is_daily, col("payment_date")).otherwise(col("month")).alias("period"),
        *SEGMENT_COLUMNS,
        col("net_amount").alias("revenue"),
        lit(1).alias("payment_count"),
        (is_first & ~col("is_repeat")).cast("int").alias("payers"),
    )


def _aggregate_revenue(
    partial_aggregates: DataFrame, hot: HotKeys, *segment_columns: str
) -> DataFrame:
    """Aggregate ``revenue``, ``payment_count`` and distinct ``payers`` per period and segment.

    Only the few hot subscriptions span multiple partitions and need deduplicating by id.
    """
    sums = [F.sum(name).alias(name) for name in ("revenue", "payment_count")]
    if hot.salts == 1:
        return partial_aggregates.groupBy("period", *segment_columns).agg(
            *sums, total("payers").alias("payers")
        )
    hot_payer = when(hot.is_hot, col("subscription_id")).alias("hot_payer")
    payer_count = when(isnull("hot_payer"), col("payers")).otherwise(1)
    return (
        partial_aggregates.groupBy("period", *segment_columns, hot_payer)
        .agg(*sums, F.sum("payers").alias("payers"))
        .groupBy("period", *segment_columns)
        .agg(*sums, total(payer_count).alias("payers"))
    )
