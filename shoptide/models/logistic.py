"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

L2_REGULARIZATION = 0.001
TOLERANCE = 1e-4


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a model for the boolean ``label`` and return a probability expression for any DataFrame with ``features``.

    Falls back to a constant unless ``train_df`` contains both classes. ``train_df`` is scanned multiple times.
    """
    num_rows, num_positives = train_df.agg(F.count("*"), F.count_if(label)).first()
    if num_positives in (0, num_rows):
        return F.lit((num_positives + 1) / (num_rows + 2))
    labeled_df = train_df.select(
        array_to_vector(F.array(*features)), label.cast("double")
    ).toDF("features", "label")
    model = LogisticRegression(regParam=L2_REGULARIZATION, tol=TOLERANCE).fit(
        labeled_df
    )
    weighted_features = [
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    ]
    return 1 / (1 + F.exp(-sum(weighted_features, F.lit(model.intercept))))
