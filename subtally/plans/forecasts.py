"""Forecasting and segmentation jobs.

By default, a forecast's cut-off is one horizon before the source's end date, so that it can be
backtested against actuals. Set the cut-off to today to forecast future dates.
"""

import logging
from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from subtally.days import previous_month_end, get_source_end_date, today
from subtally.models import (
    churn_risk,
    daily_revenue,
    plan_mix,
    regression,
    segments,
    user_value,
)
from subtally.operators import customers, recurring
from subtally.plans.tables import read
from subtally.sources import Location, Warehouse
from subtally.sources.schemas import OPERATIONAL_TABLES

log = logging.getLogger(__name__)

# Maximum number of evaluation report rows to log; the stored table has all of them.
MAX_LOGGED_ROWS = 50


def churn_risk_scores(
    spark: SparkSession,
    source: Location,
    warehouse: str | None = None,
    run_day: date | None = None,
    cut_off: date | None = None,
    horizon_days: int = 90,
) -> DataFrame:
    """Score each subscription active at the cut-off by its churn risk within the horizon."""
    cut_off = cut_off or get_source_end_date(run_day or today()) - timedelta(
        horizon_days
    )
    tables = read(spark, source, *OPERATIONAL_TABLES)
    scores = churn_risk.predict_churn_risk(*tables, cut_off, horizon_days)
    return _publish_predictions(
        Warehouse(spark, warehouse), "churn_risk_scores", scores, churn_risk.quality
    )


def user_value_forecast(
    spark: SparkSession,
    source: Location,
    warehouse: str | None = None,
    run_day: date | None = None,
    cut_off: date | None = None,
    horizon_days: int = 90,
) -> DataFrame:
    """Predict each user's net revenue over the horizon following the cut-off."""
    cut_off = cut_off or get_source_end_date(run_day or today()) - timedelta(
        horizon_days
    )
    tables = read(spark, source, *OPERATIONAL_TABLES, "plan_prices")
    predictions = user_value.predict_user_revenue(*tables, cut_off, horizon_days)
    evaluate = partial(regression.errors, predicted="predicted_revenue")
    return _publish_predictions(
        Warehouse(spark, warehouse), "user_value_forecast", predictions, evaluate
    )


def daily_revenue_forecast(
    spark: SparkSession,
    source: Location,
    warehouse: str | None = None,
    run_day: date | None = None,
    cut_off: date | None = None,
) -> DataFrame:
    """Forecast the revenue per day and plan for the four weeks after the cut-off."""
    cut_off = cut_off or get_source_end_date(run_day or today()) - timedelta(
        daily_revenue.HORIZON_DAYS
    )
    predictions = daily_revenue.forecast(
        *read(spark, source, "payments", "subscriptions"), cut_off
    )
    evaluate = partial(
        regression.errors, predicted="forecast_revenue", per=["plan_type"]
    )
    return _publish_predictions(
        Warehouse(spark, warehouse), "daily_revenue_forecast", predictions, evaluate
    )


def plan_mix_projection(
    spark: SparkSession, source: Location, run_day: date | None = None, months: int = 12
) -> DataFrame:
    """Project the plan mix and churn of current subscribers from historical plan transitions."""
    run_day = run_day or today()
    transitions = recurring.plan_moves(
        *read(spark, source, "subscriptions"), previous_month_end(run_day)
    )
    return plan_mix.project_plan_mix(transitions, months)


def user_segments(
    spark: SparkSession,
    source: Location,
    run_day: date | None = None,
    num_segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster paying users by recency, frequency and monetary value (RFM)."""
    users, *facts = read(spark, source, "users", "fact_payments", "subscriptions")
    payers = customers.paying_users(*facts).join(users, "user_id", "left_semi")
    return segments.segment_users(payers, run_day or today(), num_segments, seed)


def _publish_predictions(
    warehouse: Warehouse,
    name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Atomically commit predictions and their evaluation report, ``<name>_quality``."""
    with warehouse.transaction() as txn:
        stored = txn.replace(name, predictions)
        report = txn.replace(f"{name}_quality", evaluate(stored))
    if log.isEnabledFor(logging.INFO):
        log.info("quality of %s: %s", name, report.head(MAX_LOGGED_ROWS))
    return stored
