"""Train/test splitting, and linear regression with predictions as a Column expression."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"

# Hold out one in this many labeled rows. Splitting by id keeps assignments stable as the table grows.
HOLDOUT_MODULUS = 5

_RIDGE_PENALTY = 1e-4


def split(label: Column, unlabeled_split: str) -> Column:
    """Assign labeled rows to 'train' or 'test', and rows with a null label to `unlabeled_split`."""
    return (
        F.when(label.isNull(), unlabeled_split)
        .when(F.col("id") % HOLDOUT_MODULUS == 0, TEST)
        .otherwise(TRAIN)
    )


def in_split(name: str) -> Column:
    """Return whether a row belongs to the named split."""
    return F.col("split") == name


def fit_linear(train: DataFrame, features: Sequence[Column], target: Column) -> Column:
    """Fit a linear regression on at least one row and return its prediction expression. Null features count as 0.

    The normal equations are accumulated in a single pass. A small ridge penalty keeps them solvable
    when features are constant or collinear.
    """
    feature_cols = [
        F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features
    ]
    min_target, max_target = train.agg(F.min(target), F.max(target)).first()
    if min_target == max_target:
        return F.lit(float(min_target or 0))
    examples = train.select(
        array_to_vector(F.array(*feature_cols)).alias("features"),
        target.cast("double").alias("label"),
    )
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(examples)
    return sum(
        (
            feature * float(weight)
            for feature, weight in zip(feature_cols, model.coefficients)
        ),
        F.lit(model.intercept),
    )
