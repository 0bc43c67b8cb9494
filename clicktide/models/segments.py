"""Behavioural segmentation using k-means on per-user session metrics."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.columns import flag
from clicktide.operators.conversion import PURCHASE
from clicktide.operators.sessions import SESSION_GAP, build_sessions
from clicktide.storage import materialize

# k-means converges to a local optimum, so run multiple restarts, a few at a time.
NUM_RESTARTS = 12
CONCURRENT_RESTARTS = 4
MAX_ITERATIONS = 500
# A run has converged once no centroid moves further than this, in standard deviations.
CONVERGENCE_TOLERANCE = 0.01


def user_habits(events: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Return each user's session count, events per session, bounce rate and conversion rate."""
    return (
        build_sessions(
            events,
            gap_seconds,
            sums={"purchases": flag(F.col("event_type") == PURCHASE)},
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("sessions"),
            F.avg("total_events").alias("events_per_session"),
            F.avg("is_bounce").alias("bounce_share"),
            F.avg(flag(F.col("purchases") > 0)).alias("purchase_share"),
        )
    )


def _standardize_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    stats = df.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / stddev if stddev and stddev > 1e-12 else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]


def _find_nearest_centroid(
    features: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    distances = F.array(
        *(
            sum((x - c) ** 2 for x, c in zip(features, centroid))
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def fit_segments(
    df: DataFrame,
    features: Sequence[Column],
    count: int,
    seed: int = 0,
    max_steps: int = MAX_ITERATIONS,
) -> Column:
    """Fit k-means on the standardized ``features`` of all rows and return an expression for the cluster index.

    ``count`` is capped at the number of distinct points. Raises if any run does not converge within ``max_steps``.
    """
    scaled_features = _standardize_features(df, features)
    count = df.select(F.array(*scaled_features)).distinct().limit(count).count()
    if count < 2:
        return F.lit(0)
    points = df.select(array_to_vector(F.array(*scaled_features)).alias("features"))

    def fit_kmeans(run: int) -> KMeansModel:
        model = KMeans(
            k=count,
            seed=seed * NUM_RESTARTS + run,
            tol=CONVERGENCE_TOLERANCE,
            maxIter=max_steps + 1,
        ).fit(points)
        if model.summary.numIter > max_steps:
            raise ArithmeticError(f"k-means has not converged in {max_steps} steps")
        return model

    with ThreadPoolExecutor(CONCURRENT_RESTARTS) as pool:
        best = min(
            pool.map(fit_kmeans, range(NUM_RESTARTS)),
            key=lambda model: model.summary.trainingCost,
        )
    return _find_nearest_centroid(
        scaled_features, sorted(centroid.tolist() for centroid in best.clusterCenters())
    )


def segment_users(
    events: DataFrame, count: int = 4, gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Return :func:`user_habits` with a zero-based ``segment``, numbered by ascending visit frequency."""
    user_metrics = materialize(user_habits(events, gap_seconds), "user-habits")
    features = [
        F.log("sessions"),
        F.log("events_per_session"),
        F.col("bounce_share"),
        F.col("purchase_share"),
    ]
    return user_metrics.withColumn(
        "segment", fit_segments(user_metrics, features, count)
    )
