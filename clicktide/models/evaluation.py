"""Evaluation metrics for predicted probabilities against observed labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.columns import sum_or_zero
from clicktide.operators.skew import with_ordered_running_aggregate


def evaluate_predictions(
    predictions: DataFrame, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate ``probability`` against the binary ``label_col`` per group, dropping rows where either is null.

    Retrain if ``mean_probability`` drifts from ``observed_rate``. ``squared_error`` (the Brier score) should stay
    below ``constant_error``, the error of the best constant predictor. ``auc`` is the exact area under the ROC curve:
    the probability that a positive row ranks above a negative one. It is null unless both classes are present.
    """
    probability = F.col("probability")
    label = F.col(label_col)
    stats = (
        predictions.dropna(subset=["probability", label_col])
        .groupBy(*by, "probability")
        .agg(
            F.sum(label.cast("double")).alias("hits"),
            F.sum(1.0 - label).alias("misses"),
            F.count("*").alias("rows"),
            F.sum(probability).alias("expected_hits"),
            F.sum(F.pow(probability - label, 2)).alias("error"),
        )
    )
    ranked = with_ordered_running_aggregate(
        stats, "misses_so_far", F.sum, "misses", order=["probability"], by=by
    )
    negatives_below = F.col("misses_so_far") - F.col("misses") / 2
    positive_rate = F.sum("hits") / F.sum("rows")
    return (
        ranked.withColumn("pairs_in_order", F.col("hits") * negatives_below)
        .groupBy(*by)
        .agg(
            sum_or_zero("rows").alias("predictions"),
            positive_rate.alias("observed_rate"),
            (F.sum("expected_hits") / F.sum("rows")).alias("mean_probability"),
            (F.sum("error") / F.sum("rows")).alias("squared_error"),
            (positive_rate * (1 - positive_rate)).alias("constant_error"),
            F.try_divide(
                F.sum("pairs_in_order"), F.sum("hits") * F.sum("misses")
            ).alias("auc"),
        )
    )
