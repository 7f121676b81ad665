"""K-means segmentation of paying users by recency, frequency and monetary value (RFM)."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    greatest,
    lit,
    log1p,
    rint,
    stddev_pop,
    struct,
)

from subtally.functions.dates import days_between
from subtally.session import materialise, side_by_side

# Width, in standard deviations, of the grid cells that users are binned into for fitting.
GRID_CELL_WIDTH = 0.05

# K-means only finds a local optimum, so keep the best of several restarts.
KMEANS_RESTARTS = 3


def segment_users(
    payers: DataFrame, run_day: date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each row of ``customers.paying_users`` a ``segment``, numbered by ascending revenue.

    The three features are log-transformed and standardised. Centroids are fitted on a weighted
    grid that covers all users but does not grow with the user count. Each user is then assigned
    to the centroid nearest to their exact feature values.
    """
    recency = greatest(days_between("last_paid_date", run_day), lit(0))
    payers = payers.select(
        "user_id", recency.alias("recency_days"), "paid_count", "net_revenue"
    )
    payers = materialise(payers, "payers")
    if payers.isEmpty():
        return payers.withColumn("segment", lit(0))

    feature_cols = ("net_revenue", "paid_count", "recency_days")
    features = _standardise(
        payers, [log1p(greatest(name, lit(0))) for name in feature_cols]
    )
    distances = array(
        *(
            sum((feature - coord) ** 2 for feature, coord in zip(features, centroid))
            for centroid in _fit_centroids(payers, features, num_segments, seed)
        )
    )
    nearest = array_position(distances, array_min(distances)) - 1
    return payers.withColumn("segment", nearest.cast("int"))


def _standardise(df: DataFrame, features: list[Column]) -> list[Column]:
    stats = df.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]


def _fit_centroids(
    df: DataFrame, features: list[Column], k: int, seed: int
) -> list[list[float]]:
    cell = array(
        *(rint(feature / GRID_CELL_WIDTH) * GRID_CELL_WIDTH for feature in features)
    )
    grid = df.groupBy(cell.alias("cell")).count().sortWithinPartitions("cell")
    grid = materialise(grid, "grid").withColumn("features", array_to_vector("cell"))
    # The default solver fails when there are fewer points than centroids.
    estimators = [
        KMeans(
            k=k,
            seed=seed + restart,
            weightCol="count",
            tol=GRID_CELL_WIDTH / 5,
            solver="row",
        )
        for restart in range(KMEANS_RESTARTS)
    ]
    models = side_by_side(
        df.sparkSession, [partial(estimator.fit, grid) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())
