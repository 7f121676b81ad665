"""Linear regression of revenue on amounts known in advance, and prediction error metrics."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from subtally.operators.rows import create_literal_df

log = logging.getLogger(__name__)

# Each prior coefficient is added as one pseudo-observation with this feature value.
PRIOR_AMOUNT = 100_000.0


def fit_revenue(
    examples: DataFrame, priors: Mapping[str, float], label_col: str
) -> Column:
    """Fit a coefficient for each feature in ``priors`` and return the prediction expression.

    Coefficients fall back to ``priors`` where the training data is uninformative. Noise grows with
    the amounts, so examples are weighted inversely to keep one large customer from dominating.
    """
    feature_cols = list(priors)
    prior_rows = [
        (
            *(PRIOR_AMOUNT * (name == feature) for name in feature_cols),
            PRIOR_AMOUNT * coef,
        )
        for feature, coef in priors.items()
    ]
    training_df = (
        examples.select(
            *(col(name).cast("double") for name in (*feature_cols, label_col))
        )
        .union(
            create_literal_df(
                examples.sparkSession, prior_rows, *feature_cols, label_col
            )
        )
        .withColumn("weight", 1 / sum(map(F.abs, feature_cols), lit(PRIOR_AMOUNT)))
    )
    regression = GeneralizedLinearRegression(
        labelCol=label_col, weightCol="weight", fitIntercept=False, regParam=1e-9
    )
    model = regression.fit(
        VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
            training_df
        )
    )
    # Round for reproducibility: the last digits depend on task completion order.
    coefficients = {
        name: round(float(coef), 8)
        for name, coef in zip(feature_cols, model.coefficients)
    }
    log.info("learned factors for %s: %s", label_col, coefficients)
    return sum(col(name) * coef for name, coef in coefficients.items())


def errors(rows: DataFrame, predicted: str, per: Sequence[str] = ()) -> DataFrame:
    """Return total actual and predicted revenue, and the relative absolute error (WAPE)."""
    absolute_error = F.sum(F.abs(col(predicted) - col("actual_revenue")))
    return rows.groupBy(*per).agg(
        F.sum("actual_revenue").alias("actual_revenue"),
        F.sum(predicted).alias(predicted),
        try_divide(absolute_error, F.sum(F.abs("actual_revenue"))).alias(
            "relative_error"
        ),
    )
