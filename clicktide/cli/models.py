"""Commands for training and evaluating models on site events."""

from argparse import Namespace
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from clicktide.cli.declaring import Option, command, required_option
from clicktide.cli.shared import (
    GAP_OPTION,
    OUTPUT_OPTIONS,
    SITE_INPUT_OPTION,
    write_or_show,
    get_gap_seconds,
    read_site_events,
)
from clicktide.models import segments
from clicktide.models.automation import flag_automated_users
from clicktide.models.evaluation import evaluate_predictions
from clicktide.models.next_event import predict_next_events
from clicktide.models.purchases import predict_purchases
from clicktide.models.returns import predict_returns
from clicktide.operators.sessions import filter_identified_events

_PREDICTORS = {
    "returns": predict_returns,
    "purchases": predict_purchases,
    "next-events": predict_next_events,
}


def instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


@command(
    Option("what", "what to predict", choices=_PREDICTORS),
    SITE_INPUT_OPTION,
    required_option(
        "--cutoff",
        "learn before this UTC time, such as 2026-03-23, and predict from it on",
        type=instant,
    ),
    GAP_OPTION,
    *OUTPUT_OPTIONS,
)
def predict(spark: SparkSession, args: Namespace) -> None:
    """Predict which users return within a week, which sessions lead to a purchase, or each visitor's next event."""
    identified_events = filter_identified_events(read_site_events(spark, args))
    write_or_show(
        _PREDICTORS[args.what](
            identified_events, args.cutoff, gap_seconds=get_gap_seconds(args)
        ),
        args,
    )


@command(
    required_option("--predictions", "Parquet output of the predict command"),
    required_option(
        "--outcome", "its column of outcomes", choices=("returned", "purchased")
    ),
    *OUTPUT_OPTIONS,
)
def score_predictions(spark: SparkSession, args: Namespace) -> None:
    """Evaluate predicted probabilities against actual outcomes to monitor model performance."""
    write_or_show(
        evaluate_predictions(spark.read.parquet(args.predictions), args.outcome), args
    )


@command(
    SITE_INPUT_OPTION,
    Option("--segments", "how many segments to form", type=int, default=4),
    GAP_OPTION,
    *OUTPUT_OPTIONS,
)
def segment_users(spark: SparkSession, args: Namespace) -> None:
    """Segment users by their session behavior."""
    identified_events = filter_identified_events(read_site_events(spark, args))
    write_or_show(
        segments.segment_users(identified_events, args.segments, get_gap_seconds(args)),
        args,
    )


@command(SITE_INPUT_OPTION, GAP_OPTION, *OUTPUT_OPTIONS)
def find_automated_users(spark: SparkSession, args: Namespace) -> None:
    """List users flagged as automated and the signals they triggered."""
    user_flags = flag_automated_users(
        read_site_events(spark, args), gap_seconds=get_gap_seconds(args)
    )
    write_or_show(user_flags.filter("is_automated"), args)
