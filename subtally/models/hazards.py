"""Estimate the effects of plan, channel and country on cancellation risk with Cox regression."""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    explode,
    from_json,
    get,
    least,
    lit,
    struct,
)

from subtally.functions.dates import days_between
from subtally.models.optimise import minimise
from subtally.operators.churn import observation_end
from subtally.operators.rows import sum_columns
from subtally.operators.skew import join_dimension
from subtally.operators.star import with_user_attributes
from subtally.session import materialise

COVARIATES = ("plan_type", "marketing_channel", "country")
COUNT_COLUMNS = ("total_subs", "events")


def estimate_hazard_ratios(subscriptions: DataFrame, users: DataFrame) -> DataFrame:
    """Return the subscription count, event count and ``hazard_ratio`` per ``factor`` and ``value``.

    The coefficients maximise the log partial likelihood (Breslow's method for ties) minus an L2
    penalty of half their sum of squares, which shrinks the ratios of rare levels towards 1.
    Subscriptions are pre-aggregated by covariates and duration. Each optimisation step runs two
    aggregations over these counts and collects one row per duration and one per coefficient.
    """
    spark = subscriptions.sparkSession
    survival_counts = materialise(
        _aggregate_survival_counts(subscriptions, users), "cells"
    )
    levels = survival_counts.unpivot(
        COUNT_COLUMNS, COVARIATES, "factor", "value"
    ).groupBy("factor", "value")
    levels = (
        levels.agg(*sum_columns(*COUNT_COLUMNS)).orderBy("factor", "value").toArrow()
    )

    indexed_levels = spark.createDataFrame(
        levels.append_column("number", [np.arange(len(levels))])
    )
    for factor in COVARIATES:
        # Wrap the key in a struct to make the join null-safe.
        level_lookup = indexed_levels.filter(col("factor") == factor).select(
            struct("value"), "number"
        )
        survival_counts = survival_counts.withColumn(
            "key", struct(col(factor).alias("value"))
        ).drop(factor)
        survival_counts = join_dimension(
            survival_counts, level_lookup.toDF("key", factor), "key", spread_by="days"
        ).drop("key")
    hazard_ratios = np.exp(
        _fit_cox_model(materialise(survival_counts, "numbered-cells"), levels)
    )
    return spark.createDataFrame(levels.append_column("hazard_ratio", [hazard_ratios]))


def _aggregate_survival_counts(subscriptions: DataFrame, users: DataFrame) -> DataFrame:
    censor_date = observation_end(subscriptions)
    return (
        with_user_attributes(
            subscriptions, users, "marketing_channel", "country", how="left"
        )
        .withColumn(
            "days", days_between("start_date", least("cancelled_at", censor_date))
        )
        .withColumn("is_event", col("cancelled_at") <= censor_date)
        .filter(censor_date.isNotNull() & (col("days") >= 0))
        .groupBy(*COVARIATES, "days")
        .agg(count("*").alias("total_subs"), count_if("is_event").alias("events"))
    )


def _fit_cox_model(survival_counts: DataFrame, levels: pa.Table) -> np.ndarray:
    """Fit one coefficient per level. Covariates in ``survival_counts`` are indices into ``levels``.

    The likelihood is invariant to shifting all of a factor's coefficients by a constant, so at the
    penalised optimum they sum to zero. Enforcing this constraint and scaling each coefficient by its
    approximate standard error keeps convergence fast regardless of the number of subscriptions.
    """
    observed = levels["events"].to_numpy()
    _, factor_indices, level_counts = np.unique(
        levels["factor"], return_inverse=True, return_counts=True
    )
    scale = 1 / np.sqrt(observed + 1)

    def to_coefficients(params: np.ndarray) -> np.ndarray:
        return (
            scale * params
            - (np.bincount(factor_indices, scale * params) / level_counts)[
                factor_indices
            ]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        betas = to_coefficients(params)
        betas_literal = _array_literal(betas)
        risk = col("total_subs") * exp(
            sum(get(betas_literal, factor) for factor in COVARIATES)
        )
        duration_totals = survival_counts.groupBy("days").agg(
            F.sum("events"), F.sum(risk).alias("risk")
        )
        days, events, risks = _collect_as_numpy(duration_totals)
        at_risk = np.cumsum(risks[::-1])[::-1]
        cumulative_hazard = _array_literal(
            np.cumsum(np.bincount(days, events / at_risk))
        )
        contributions = survival_counts.select(
            explode(array(*COVARIATES)).alias("number"),
            (risk * get(cumulative_hazard, "days")).alias("expected"),
        )
        _, expected = _collect_as_numpy(contributions.groupBy("number").sum("expected"))
        loss = events @ np.log(at_risk) - observed @ betas + betas @ betas / 2
        return loss, scale * (expected - observed + betas)

    initial_params = np.zeros(len(levels))
    if not observed.any():
        return initial_params
    return to_coefficients(
        minimise(objective, initial_params, tolerance=1e-8, max_steps=500)
    )


def _array_literal(values: np.ndarray) -> Column:
    """Build an array literal from a JSON string, so a long array reaches the JVM in one call."""
    return from_json(lit(json.dumps(values.tolist())), "array<double>")


def _collect_as_numpy(df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in df.toArrow().sort_by(df.columns[0]).columns]
