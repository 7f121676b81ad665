"""Revenue analyses that cannot be answered from the marts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    call_function,
    col,
    count,
    count_if,
    date_add,
    desc,
    greatest,
    grouping,
    grouping_id,
    lag,
    last,
    least,
    lit,
    stack,
    struct,
    to_date,
    when,
)

from subtally.functions.dates import days_between, month_start
from subtally.functions.payments import is_failed, is_paid
from subtally.operators.rows import explode_range, latest, total, sum_columns, union_all
from subtally.operators.skew import (
    SALT_COLUMN,
    HotKeys,
    repartition_by_row_count,
    join_dimension,
)
from subtally.operators.star import (
    aggregate_paid_by_day,
    aggregate_paid_by_month,
    with_user_attributes,
    with_plan_type,
)
from subtally.session import fits_broadcast

DRILLDOWN_DIMENSIONS = ("month", "plan_type", "country", "marketing_channel")


def compute_rolling_arpu(
    payments: DataFrame, subscriptions: DataFrame, run_day: date, days: int = 30
) -> DataFrame:
    """Compute revenue per distinct paying user over the trailing ``days`` for every date.

    Each payment date counts its user for the next ``days`` dates, excluding those still covered by
    their previous payment. These intervals never overlap, so summing them counts each user once
    without exploding every payment into all the windows that contain it.
    """
    subscription_users = subscriptions.select("subscription_id", "user_id").dropna()
    daily_user_revenue = (
        aggregate_paid_by_day(payments.filter(col("payment_date") <= run_day))
        .join(subscription_users, "subscription_id")
        .groupBy("user_id", "date")
        .agg(*sum_columns("revenue"))
    )
    previous_date = lag("date").over(Window.partitionBy("user_id").orderBy("date"))
    intervals = (
        daily_user_revenue.withColumn(
            "counts_from", greatest("date", date_add(previous_date, days))
        )
        .groupBy(col("date").alias("paid_on"), "counts_from")
        .agg(*sum_columns("revenue"), count("*").alias("users"))
    )
    last_date = least(date_add("paid_on", days - 1), lit(run_day))
    revenue = F.sum("revenue")
    paying_users = F.sum(when(col("date") >= col("counts_from"), col("users")))
    return (
        intervals.withColumn("date", explode_range(col("paid_on"), last_date))
        .groupBy("date")
        .agg(
            revenue.alias(f"revenue_{days}d"),
            paying_users.alias("paying_users"),
            (revenue / paying_users).alias("arpu"),
        )
    )


def build_revenue_cube(
    payments: DataFrame, subscriptions: DataFrame, users: DataFrame
) -> DataFrame:
    """Build a cube of revenue and exact paying subscriptions by month, plan, country and channel.

    ``level`` is the grouping ID, with a bit set for each rolled-up dimension. A subscription has
    one plan, country and channel, so its count is additive across those; across months it is
    counted only in its first paid month. The cube can therefore run on pre-aggregated rows.
    """
    enriched_subscriptions = with_user_attributes(
        subscriptions, users, "country", "marketing_channel"
    )
    first_month = F.min("month").over(Window.partitionBy("subscription_id"))
    segment_totals = (
        aggregate_paid_by_month(payments)
        .withColumn("is_first", col("month") == first_month)
        .join(enriched_subscriptions, "subscription_id")
        .groupBy(*DRILLDOWN_DIMENSIONS)
        .agg(
            *sum_columns("revenue", "payment_count"),
            count("*").alias("payers"),
            count_if("is_first").alias("first_time_payers"),
        )
    )
    payers = when(grouping("month") == 0, F.sum("payers")).otherwise(
        F.sum("first_time_payers")
    )
    metric_columns = ("revenue", "payment_count", "paying_subscriptions")
    return (
        segment_totals.cube(*DRILLDOWN_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("level"),
            *sum_columns("revenue", "payment_count"),
            payers.alias("paying_subscriptions"),
        )
        .select("level", *DRILLDOWN_DIMENSIONS, *metric_columns)
    )


def aggregate_by_country_at_payment(
    payments: DataFrame, subscriptions: DataFrame, users: DataFrame, extracts: DataFrame
) -> DataFrame:
    """Aggregate monthly revenue by the country in the user's latest extract as of the payment date.

    Before a user's first extract, the country in ``users`` applies. The as-of join avoids pairing
    rows: payments and countries are unioned into one timeline per user, and the country is
    forward-filled. Users with very many subscriptions are salted into several timelines.
    """
    hot = HotKeys.find(subscriptions, "user_id")
    subscription_users = subscriptions.select("subscription_id", "user_id").dropna()
    daily_payments = aggregate_paid_by_day(payments).join(
        subscription_users, "subscription_id"
    )

    # The struct distinguishes a null country from a row that carries no country information.
    country_struct = struct("country").alias("whereabouts")
    initial_countries = users.select(
        "user_id", country_struct, lit(True).alias("is_known")
    )
    country_updates = extracts.select(
        "user_id",
        to_date("extracted_at").alias("date"),
        "extracted_at",
        "extract_id",
        "country",
    )
    country_updates = latest(
        country_updates, ["user_id", "date"], order=["extracted_at", "extract_id"]
    )
    country_history = union_all(
        [initial_countries, country_updates.select("user_id", "date", country_struct)]
    )

    # Nulls sort first: the initial country precedes all dates, and extracts precede same-day payments.
    timeline_window = (
        Window.partitionBy("user_id", SALT_COLUMN)
        .orderBy("date", "subscription_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    events = union_all(
        [hot.spread(daily_payments, "subscription_id"), hot.replicate(country_history)]
    )
    if not all(map(fits_broadcast, sources := (payments, users, extracts))):
        row_count = union_all(df.select() for df in sources).count()
        events = repartition_by_row_count(events, row_count, "user_id", SALT_COLUMN)
    events_with_country = events.withColumns(
        {
            "country": last("whereabouts", ignorenulls=True).over(timeline_window)[
                "country"
            ],
            "is_known": F.max("is_known").over(timeline_window),
            "month": month_start("date"),
        }
    )
    return (
        events_with_country.filter(col("is_known") & col("subscription_id").isNotNull())
        .groupBy("user_id", SALT_COLUMN, "subscription_id", "country", "month")
        .agg(*sum_columns("revenue"))
        .groupBy("country", "month")
        .agg(*sum_columns("revenue"), count("*").alias("active_subscriptions"))
    )


def compute_failure_recovery(
    payments: DataFrame, subscriptions: DataFrame, within_days: int = 14
) -> DataFrame:
    """Count failed charges followed by a success within ``within_days``, per month and plan.

    Payments are ordered by date, then ID. The window that finds the next success runs over one row
    per subscription and day; individual failures are then joined to their day's row.
    """
    attempts = payments.filter(
        (is_paid() | is_failed()) & col("subscription_id").isNotNull()
    )
    day_keys = ["subscription_id", "payment_date"]
    daily_attempts = attempts.groupBy(*day_keys).agg(
        F.max(when(is_paid(), col("payment_id"))).alias("last_success_id"),
        bool_or(is_failed()).alias("has_failure"),
    )
    later_days_window = (
        Window.partitionBy("subscription_id")
        .orderBy(desc("payment_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    success_date = when(col("last_success_id").isNotNull(), col("payment_date"))
    daily_attempts = daily_attempts.withColumn(
        "next_success", F.min(success_date).over(later_days_window)
    )
    failure_days = with_plan_type(daily_attempts.filter("has_failure"), subscriptions)

    recovered_same_day = col("payment_id") < col("last_success_id")
    days_to_recover = when(recovered_same_day, 0).otherwise(
        days_between("payment_date", "next_success")
    )
    return (
        join_dimension(
            attempts.filter(is_failed()), failure_days, day_keys, spread_by="payment_id"
        )
        .withColumn("wait", when(days_to_recover <= within_days, days_to_recover))
        .groupBy(month_start("payment_date").alias("month"), "plan_type")
        .agg(
            count("*").alias("failures"),
            count("wait").alias("recovered"),
            total(when(col("wait").isNull(), col("amount"))).alias(
                "unrecovered_amount"
            ),
            avg("wait").alias("avg_days_to_recover"),
        )
    )


def compute_recognised_revenue(daily_revenue: DataFrame, last_month: date) -> DataFrame:
    """Compute ``collected``, ``recognised`` and ``deferred`` revenue per month and plan.

    A payment covers a one-month service period starting on its date. Revenue for the days that fall
    in the next calendar month is deferred to that month, along with any rounding remainder.
    """
    collected = col("daily_revenue")
    month = month_start("date")
    next_month = add_months(month, 1)
    service_days = days_between("date", add_months("date", 1))
    recognised = call_function(
        "div", collected * days_between("date", next_month), service_days
    )
    deferred = collected - recognised
    zero = lit(0).cast("long")
    metric_columns = ("collected", "recognised", "deferred")
    stacked = stack(
        lit(2), month, collected, recognised, deferred, next_month, zero, deferred, zero
    )
    return (
        daily_revenue.select("plan_type", stacked.alias("month", *metric_columns))
        .filter(col("month") <= last_month)
        .groupBy("month", "plan_type")
        .agg(*sum_columns(*metric_columns))
    )
