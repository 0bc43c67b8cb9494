"""Logistic regression that takes feature expressions and returns a scoring expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.columns import sum_or_zero

REGULARIZATION = 1e-4


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a model for the binary ``label_col`` and return P(label = 1) as an expression over ``features``.

    The expression is plain column arithmetic, so it can be used in any query. Unless both classes are present,
    no model is fitted and the Laplace-smoothed positive rate is returned instead.
    """
    num_examples, num_positives = examples.agg(
        F.count("*"), sum_or_zero(label_col)
    ).first()
    if num_positives in (0, num_examples):
        return F.lit((num_positives + 1) / (num_examples + 2))
    feature_vector = array_to_vector(
        F.array(*(feature.cast("double") for feature in features))
    )
    training_data = examples.select(
        feature_vector.alias("features"), F.col(label_col).alias("label")
    )
    model = LogisticRegression(family="binomial", regParam=REGULARIZATION).fit(
        training_data
    )
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
