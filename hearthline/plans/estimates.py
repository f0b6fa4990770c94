"""Queries that train a model, evaluate it on a holdout set, and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.jobs.scoring import publish_predictions
from hearthline.models.health import estimate_health, health_errors
from hearthline.models.prices import estimate_prices, price_errors
from hearthline.models.rentals import area_under_curve, score_rentals
from hearthline.plans.site import TABLES_AS_OF
from hearthline.sources.tables import read_table
from hearthline.sources.warehouse import Warehouse


def learned_price_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each home's list price from its property type, size, room counts and town."""
    estimates = estimate_prices(read_table(spark, data_dir, "listings"))
    report = publish_predictions(
        Warehouse.scratch(spark), "price_estimates", estimates, price_errors
    )
    return report.predictions.drop("baseline", "implausible")


def learned_rental_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each listing is a rental from its description and size."""
    scores = score_rentals(read_table(spark, data_dir, "listings"))
    return publish_predictions(
        Warehouse.scratch(spark), "rental_scores", scores, area_under_curve
    ).predictions


def learned_health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each contact's health score with a model trained on the stored scores."""
    estimates = estimate_health(
        read_table(spark, data_dir, "crm_contacts"), TABLES_AS_OF
    )
    return publish_predictions(
        Warehouse.scratch(spark), "health_estimates", estimates, health_errors
    ).predictions
