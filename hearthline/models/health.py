"""Fit a regression to the stored health scores to impute scores for unscored contacts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.text import non_empty, null_as_empty
from hearthline.functions.times import elapsed, timestamp_literal
from hearthline.models.training import TEST, TRAIN, fit_linear, in_split, split
from hearthline.operators.joins import salted_join
from hearthline.sources.scratch import materialize

# Exponential decay time constants, in days. The regression combines them to model score decay since the last contact.
DECAY_DAYS = (7, 30, 90, 365)

# Pseudo-count of average contacts used to shrink each stage's means toward the global means.
STAGE_PRIOR_CONTACTS = 1

COMPLETENESS_COLUMNS = (
    "primary_personal_email",
    "primary_personal_phone",
    "mailing_address_line_1",
    "notes",
    "custom_tags",
)

_NEUTRAL_SCORE = 50.0


def _feature_columns(as_of: datetime) -> list[Column]:
    idle_days = elapsed(
        F.col("last_contacted_at"), timestamp_literal(as_of), timedelta(days=1)
    )
    return [
        idle_days.isNull(),
        *(
            F.exp(-F.when(idle_days < 0, 0).otherwise(idle_days) / days)
            for days in DECAY_DAYS
        ),
        *(non_empty(F.col(column)) for column in COMPLETENESS_COLUMNS),
    ]


def estimate_health(contacts: DataFrame, as_of: datetime) -> DataFrame:
    """Return each contact's `split`, stored `health_score` and model `estimate`, clamped to the range 0 to 100.

    Each stage has its own intercept, with no limit on the number of stages. The regression is fitted on values
    centered by stage, and a stage's intercept is the part of its mean score that the features do not explain.
    """
    score = F.col("health_score")
    features = {
        f"x{i}": F.zeroifnull(feature.cast("double"))
        for i, feature in enumerate(_feature_columns(as_of))
    }
    examples = contacts.withColumns(features).select(
        "id",
        split(score, "unscored").alias("split"),
        score,
        null_as_empty(F.col("stage")).alias("stage"),
        *features,
    )
    train = examples.filter(in_split(TRAIN))
    means = F.struct(*(F.avg(name).alias(name) for name in ("health_score", *features)))
    stage_stats = materialize(
        train.groupBy("stage").agg(means.alias("mean"), F.count("*").alias("contacts")),
        "stages",
    )
    global_means = train.agg(means).first()[0].asDict()
    if global_means["health_score"] is None:
        return examples.select(
            "id", "split", score, F.lit(_NEUTRAL_SCORE).alias("estimate")
        )

    def center_features(weight: Column) -> DataFrame:
        """Center features on a weighted average of stage and global means, and add the smoothed mean score as `level`."""
        smoothed_means = {
            name: mean + F.zeroifnull(weight * (F.col("mean")[name] - mean))
            for name, mean in global_means.items()
        }
        centered_cols = {name: F.col(name) - smoothed_means[name] for name in features}
        return with_stage_stats.withColumns(
            centered_cols | {"level": smoothed_means["health_score"]}
        )

    with_stage_stats = salted_join(examples, stage_stats, ["stage"], spread_by="id")
    effect = fit_linear(
        center_features(F.lit(1)).filter(in_split(TRAIN)),
        [*map(F.col, features)],
        score - F.col("level"),
    )
    clamped = F.least(F.greatest(F.col("level") + effect, F.lit(0.0)), F.lit(100.0))
    stage_weight = F.col("contacts") / (F.col("contacts") + STAGE_PRIOR_CONTACTS)
    return center_features(stage_weight).select(
        "id", "split", score, clamped.alias("estimate")
    )


def health_errors(estimates: DataFrame) -> DataFrame:
    """Return one row with the test mean absolute error of the model and of the mean training score baseline."""
    score = F.col("health_score")
    train_mean = estimates.filter(in_split(TRAIN)).agg(F.avg(score)).scalar()
    test = estimates.filter(in_split(TEST)).withColumn("baseline", train_mean)
    return test.agg(
        F.count("*").alias("test_rows"),
        F.avg(F.abs(F.col("estimate") - score)).alias("error"),
        F.avg(F.abs(F.col("baseline") - score)).alias("baseline_error"),
    )
