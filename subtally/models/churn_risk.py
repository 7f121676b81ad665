"""Predict near-term churn probability for active subscriptions with logistic regression."""

import logging
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    log1p,
    rint,
    struct,
    try_divide,
    when,
)

from subtally.functions.dates import days_between
from subtally.functions.subscriptions import is_running
from subtally.models.snapshots import smoothed_failure_rate, build_snapshots
from subtally.operators.rows import create_literal_df, total, union_all
from subtally.operators.skew import join_dimension
from subtally.operators.star import with_user_attributes
from subtally.session import materialise

log = logging.getLogger(__name__)

CATEGORICAL_FEATURES = ("plan_type", "marketing_channel")
NUMERIC_FEATURES = ("tenure", "unreliability")
FEATURES = (*NUMERIC_FEATURES, *(f"{name}_effect" for name in CATEGORICAL_FEATURES))

# Pseudo-count used to smooth each plan's or channel's churn rate towards the overall rate.
PRIOR_EXAMPLES = 20


def predict_churn_risk(
    users: DataFrame,
    subscriptions: DataFrame,
    payments: DataFrame,
    cut_off: date,
    horizon_days: int = 90,
) -> DataFrame:
    """Return the predicted ``risk`` and ``churned`` label of subscriptions active at the cut-off.

    The model is trained on all earlier snapshots, whose horizons are fully observed by the cut-off.
    Examples with identical features are pre-aggregated, so fitting time does not grow with the
    number of subscriptions.
    """
    examples = _build_examples(users, subscriptions, payments, cut_off, horizon_days)
    examples = materialise(examples, "churn")
    training_examples = examples.filter(col("day") < cut_off)
    # Average the label: grouping by it would make the fit start at extreme odds and diverge.
    label_aggs = [count("*").alias("count"), avg("churned").alias("churned")]
    grouped_examples = materialise(
        training_examples.groupBy(*CATEGORICAL_FEATURES, *NUMERIC_FEATURES).agg(
            *label_aggs
        ),
        "churn-cells",
    )
    risk = _fit_risk_model(
        materialise(
            _with_target_encoding(
                grouped_examples, grouped_examples, spread_by="tenure"
            ),
            "churn-features",
        )
    )
    scoring_examples = _with_target_encoding(
        examples.filter(col("day") == cut_off), grouped_examples, "subscription_id"
    )
    return scoring_examples.select("subscription_id", "churned", risk.alias("risk"))


def quality(scores: DataFrame) -> DataFrame:
    """Evaluate the ranking quality (ROC AUC) and calibration of the risk scores.

    Scores are binned to four decimal places, which limits the window to 10,001 rows.
    """
    score_bins = scores.groupBy(rint(col("risk") * 10_000).alias("band")).agg(
        count("*").alias("size"),
        F.sum("churned").alias("lost"),
        F.sum("risk").alias("expected"),
    )
    positives = col("lost")
    negatives = col("size") - col("lost")
    negatives_below = F.sum(negatives).over(Window.orderBy("band")) - negatives / 2
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    return score_bins.withColumn("outranked", negatives_below).agg(
        total("size").alias("subscriptions"),
        try_divide(F.sum(positives * col("outranked")), pair_count).alias(
            "area_under_roc"
        ),
        (F.sum("expected") / F.sum("size")).alias("mean_risk"),
        (F.sum(positives) / F.sum("size")).alias("churn_rate"),
    )


def _with_target_encoding(
    df: DataFrame, grouped_examples: DataFrame, spread_by: str
) -> DataFrame:
    """Target-encode plan and channel as their smoothed churn log odds minus the overall log odds.

    Null is treated as its own category. Categories absent from ``grouped_examples`` encode to zero.
    """

    def log_odds(rate: Column) -> Column:
        return F.log(rate / (1 - rate))

    example_count = F.sum("count")
    churn_count = F.sum(col("count") * col("churned"))
    overall_rate = grouped_examples.agg(
        (churn_count + 1) / (example_count + 2)
    ).scalar()
    smoothed_rate = (col("lost") + PRIOR_EXAMPLES * overall_rate) / (
        col("size") + PRIOR_EXAMPLES
    )
    for name in CATEGORICAL_FEATURES:
        # Wrap the key in a struct to make the join null-safe.
        join_key = struct(name).alias("value")
        encodings = (
            grouped_examples.groupBy(join_key)
            .agg(example_count.alias("size"), churn_count.alias("lost"))
            .select(
                "value",
                (log_odds(smoothed_rate) - log_odds(overall_rate)).alias(
                    f"{name}_effect"
                ),
            )
        )
        df = join_dimension(
            df.select("*", join_key), encodings, "value", spread_by, "left"
        ).drop("value")
    return df.fillna(0.0, list(FEATURES))


def _fit_risk_model(grouped_examples: DataFrame) -> Column:
    """Fit the model on count-weighted examples and return a column expression for churn risk."""
    # One all-zero pseudo-example per class keeps the fit well defined with no training data.
    pseudo_examples = [(*[0.0] * len(FEATURES), 0.5, 2)]
    pseudo_examples = create_literal_df(
        grouped_examples.sparkSession, pseudo_examples, *FEATURES, "churned", "count"
    )
    feature_vector = array_to_vector(array(*FEATURES))
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="churned",
        weightCol="count",
        regParam=0.005,
        tol=1e-4,
    )
    model = regression.fit(
        union_all([grouped_examples, pseudo_examples]).withColumn(
            "features", feature_vector
        )
    )

    # Round for reproducibility: the last digits depend on task completion order.
    intercept, *coefficients = (
        round(float(term), 8) for term in (model.intercept, *model.coefficients)
    )
    log.info(
        "learned effects on the log odds of churn: %s",
        dict(zip(FEATURES, coefficients)),
    )
    log_odds = sum(
        col(name) * coefficient for name, coefficient in zip(FEATURES, coefficients)
    )
    return 1 / (1 + exp(-log_odds - intercept))


def _build_examples(
    users: DataFrame,
    subscriptions: DataFrame,
    payments: DataFrame,
    cut_off: date,
    horizon_days: int,
) -> DataFrame:
    enriched_subscriptions = with_user_attributes(
        subscriptions, users, "marketing_channel", "signup_date", how="left"
    )
    channel = when(col("signup_date") <= col("day"), col("marketing_channel"))
    churned = (days_between("day", "cancelled_at") <= horizon_days).eqNullSafe(True)
    return (
        build_snapshots(enriched_subscriptions, payments, cut_off, horizon_days)
        .filter(is_running("day"))
        .select(
            "subscription_id",
            "day",
            "plan_type",
            channel.alias("marketing_channel"),
            _rounded_log1p(days_between("start_date", "day") / 60).alias("tenure"),
            _rounded_log1p(smoothed_failure_rate() * 10).alias("unreliability"),
            churned.cast("int").alias("churned"),
        )
    )


def _rounded_log1p(value: Column) -> Column:
    return rint(log1p(value) * 10) / 10
