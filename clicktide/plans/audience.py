"""Audience, retention and conversion queries."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.jobs.dashboards import refresh_user_sketches
from clicktide.operators import anomalies, audience, conversion, paths, retention
from clicktide.operators.funnel_discovery import discover_funnels
from clicktide.operators.sessions import build_session_spans
from clicktide.plans.inputs import site_events, read_visitor_events
from clicktide.storage import create_work_dir


def user_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's event history into one row, including their session count."""
    return audience.summarize_user_activity(site_events(spark, data_dir))


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 users by event count, who contribute most to job load and traffic metrics."""
    return audience.get_top_users(site_events(spark, data_dir))


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily and rolling 7-day active user counts and their ratio."""
    return audience.active_users(read_visitor_events(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one user sketch per date and use the sketches to estimate daily and 7-day active users."""
    sketches = refresh_user_sketches(
        site_events(spark, data_dir), create_work_dir(spark, "sketches")
    )
    return audience.estimate_active_users(sketches)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention rates, with users grouped into cohorts by their first active week."""
    return retention.compute_weekly_retention(read_visitor_events(spark, data_dir))


def user_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down weekly audience growth into new, retained, revived and lapsed users."""
    return retention.compute_weekly_lifecycle(read_visitor_events(spark, data_dir))


def session_return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a visitor returns within N days of a session, to help identify churn."""
    return retention.compute_return_curve(
        build_session_spans(read_visitor_events(spark, data_dir))
    )


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages and spikes by comparing hourly visitors with the same hour over the previous 7 days."""
    return anomalies.detect_traffic_anomalies(site_events(spark, data_dir))


def conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of sessions with a purchase for new and returning visitors."""
    return conversion.compute_daily_conversion(site_events(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each step of the ordered view-to-purchase funnel."""
    return conversion.funnel(site_events(spark, data_dir))


def funnel_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ordered funnels of up to five event types completed by at least 1% of sessions."""
    return discover_funnels(site_events(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily cart abandonment rate and the 24-hour win-back rate for abandoned carts."""
    return conversion.compute_cart_abandonment(read_visitor_events(spark, data_dir))


def session_entry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average session duration, bounce rate and conversion rate by entry event type."""
    return conversion.summarize_outcomes_by_entry(site_events(spark, data_dir))


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elapsed time, session count and event count leading up to each buyer's first purchase."""
    return conversion.summarize_first_purchases(read_visitor_events(spark, data_dir))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and shares between event types, including session entries and exits."""
    return paths.with_transition_shares(
        paths.count_transitions(site_events(spark, data_dir))
    )


def conversion_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of reaching a purchase from each event type before the session ends."""
    return paths.compute_goal_probabilities(
        paths.count_transitions(site_events(spark, data_dir))
    )
