"""Forecast daily revenue per plan for the next four weeks.

Most daily revenue comes from renewals of charges billed on the same day of the previous month. The
rest (new subscriptions, retries and metered contracts) has day-of-week seasonality. Both features
are lagged by at least four weeks, so no recursive forecasting is needed.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    date_add,
    dayofmonth,
    explode,
    greatest,
    lit,
    when,
)

from subtally.functions.payments import is_paid, net_amount
from subtally.models.regression import fit_revenue
from subtally.operators.rows import explode_range, total, sum_columns, union_all
from subtally.session import materialise

HORIZON_DAYS = 28
WEEKS_AVERAGED = 4

# Forecast features and the coefficients to assume when there is no history.
PRIOR_COEFFICIENTS = {"billed_last_cycle": 0.85, "usual_for_weekday": 1.0}


def forecast(payments: DataFrame, subscriptions: DataFrame, cut_off: date) -> DataFrame:
    """Return ``forecast_revenue`` and ``actual_revenue`` for plans with a paid charge by the cut-off."""
    horizon_end = cut_off + timedelta(HORIZON_DAYS)
    daily_totals = _aggregate_by_date_and_plan(
        payments.filter(col("payment_date") <= horizon_end), subscriptions, cut_off
    )
    daily_totals = materialise(daily_totals, "plan-days")
    known_totals = daily_totals.filter("is_known")

    lag_days = explode(lit([HORIZON_DAYS + 7 * week for week in range(WEEKS_AVERAGED)]))
    forecast_dates = explode_range(lit(cut_off + timedelta(1)), lit(horizon_end))
    plans = daily_totals.filter((col("date") <= cut_off) & (col("paid") > 0)).select(
        "plan_type"
    )
    contributions = [
        daily_totals.select(
            "date", "plan_type", col("revenue").alias("actual_revenue")
        ),
        known_totals.select("date", "plan_type", col("revenue").alias("known_revenue")),
        known_totals.select(
            _next_billing_date(), "plan_type", col("billed").alias("billed_last_cycle")
        ),
        known_totals.withColumn("later", lag_days).select(
            date_add("date", "later").alias("date"),
            "plan_type",
            col("unscheduled").alias("usual_for_weekday"),
        ),
        plans.distinct().select(
            forecast_dates.alias("date"), "plan_type", lit(1).alias("wanted")
        ),
    ]
    daily_features = (
        union_all(contributions)
        .groupBy("date", "plan_type")
        .agg(
            *sum_columns(
                "actual_revenue", "known_revenue", "wanted", *PRIOR_COEFFICIENTS
            )
        )
        .withColumn("usual_for_weekday", col("usual_for_weekday") / WEEKS_AVERAGED)
    )
    training_examples = daily_features.filter(col("date") <= cut_off)
    prediction = fit_revenue(training_examples, PRIOR_COEFFICIENTS, "known_revenue")
    return daily_features.filter(col("wanted") > 0).select(
        "date", "plan_type", "actual_revenue", prediction.alias("forecast_revenue")
    )


def _aggregate_by_date_and_plan(
    payments: DataFrame, subscriptions: DataFrame, cut_off: date
) -> DataFrame:
    """Aggregate payments by date, plan and whether they were known at the cut-off (``is_known``).

    ``billed`` sums charges made on a subscription's billing day. It includes failed charges so that
    an outage is not projected into the next month. ``unscheduled`` is all non-renewal revenue.
    """
    payment_date = col("date")
    start_date = col("start_date")
    is_billing_day = dayofmonth(payment_date) == dayofmonth(start_date)
    return (
        payments.groupBy("subscription_id", col("payment_date").alias("date"))
        .agg(
            F.sum("amount").alias("amount"),
            count_if(is_paid()).alias("paid"),
            F.sum(when(is_paid(), net_amount())).alias("revenue"),
        )
        .join(subscriptions, "subscription_id")
        .groupBy(
            "date",
            "plan_type",
            (greatest(payment_date, start_date) <= cut_off).alias("is_known"),
        )
        .agg(
            *sum_columns("paid", "revenue"),
            total(when(is_billing_day, col("amount"))).alias("billed"),
            total(
                when(~is_billing_day | (payment_date == start_date), col("revenue"))
            ).alias("unscheduled"),
        )
    )


def _next_billing_date() -> Column:
    """Return the next date with the same day of the month, skipping months without that day."""
    next_month = add_months("date", 1)
    has_same_day = dayofmonth(next_month) == dayofmonth("date")
    return when(has_same_day, next_month).otherwise(add_months("date", 2)).alias("date")
