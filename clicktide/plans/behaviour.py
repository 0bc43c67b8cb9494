"""Queries that model the behaviour of site visitors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.jobs.dashboards import refresh_session_dashboard
from clicktide.models.automation import flag_automated_users
from clicktide.models.evaluation import evaluate_predictions
from clicktide.models.history import build_history_features
from clicktide.models.next_event import predict_next_events
from clicktide.models.purchases import predict_purchases
from clicktide.models.returns import predict_returns
from clicktide.models.segments import segment_users
from clicktide.plans.inputs import utc_midnight, site_events, read_visitor_events
from clicktide.storage import create_work_dir

# Train/test split: models train on events before the cutoff and predict those at or after it.
CUTOFF = utc_midnight("2026-03-23")


def session_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model features for each session from the user's prior sessions."""
    return build_history_features(read_visitor_events(spark, data_dir))


def predict_user_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each known user's probability of returning within a week of the cutoff, with the actual outcome."""
    return predict_returns(read_visitor_events(spark, data_dir), CUTOFF)


def predict_session_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each post-cutoff session's purchase probability as of its first second, with the actual outcome."""
    return predict_purchases(read_visitor_events(spark, data_dir), CUTOFF)


def prediction_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the return and purchase predictions against actual outcomes after the cutoff."""

    def select_outcomes(predictions: DataFrame, label_column: str) -> DataFrame:
        return predictions.select(
            F.lit(label_column).alias("predicted"),
            "probability",
            F.col(label_column).alias("outcome"),
        )

    returns = select_outcomes(predict_user_return(spark, data_dir), "returned")
    purchases = select_outcomes(predict_session_purchase(spark, data_dir), "purchased")
    return evaluate_predictions(returns.union(purchases), "outcome", by=["predicted"])


def predict_next_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual next event type for each event after the cutoff."""
    return predict_next_events(read_visitor_events(spark, data_dir), CUTOFF)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session features per user and assign each user to one of four segments."""
    return segment_users(read_visitor_events(spark, data_dir))


def detect_automated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's event volume and timing metrics, bot signals and ``is_automated`` flag."""
    return flag_automated_users(site_events(spark, data_dir))


def human_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily session and bounce metrics, excluding automated users."""
    return refresh_session_dashboard(
        site_events(spark, data_dir),
        create_work_dir(spark, "dashboard"),
        only_people=True,
    )
