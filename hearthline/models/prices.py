"""Estimate home asking prices to impute missing values and flag outliers.

Log price is the sum of three terms: the property type's median, a regression on area and room counts, and a town
effect. Town effects are joined from a lookup table, so model size does not limit the number of towns.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.text import number, positive_number
from hearthline.listings.documents import feed, read_keys
from hearthline.listings.duplicates import current_listings
from hearthline.models.training import TEST, TRAIN, fit_linear, in_split, split
from hearthline.operators.joins import salted_join
from hearthline.sources.scratch import materialize

HOME_TYPES = ("SF", "MF", "CC")

# Prices beyond this factor from their property type's median are rents or typos, and are excluded from training.
PLAUSIBLE_FACTOR = 20

# A price is flagged as an outlier if it differs from its estimate by more than this factor.
OUTLIER_FACTOR = 3

# Pseudo-count of average homes used to shrink each town effect toward zero.
TOWN_PRIOR_HOMES = 1


def _null_outside_range(value: Column, low: int, high: int) -> Column:
    return F.when(value.between(low, high), value.cast("double"))


def _current_homes(listings: DataFrame) -> DataFrame:
    extracted = read_keys(
        listings,
        property_type=feed("PROPERTY_TYPE"),
        town=feed("TOWN_NUM"),
        area=feed("SQUARE_FEET"),
        bedrooms=feed("NO_BEDROOMS"),
        baths=feed("NO_FULL_BATHS"),
    )
    price = positive_number(F.col("listprice"))
    examples = extracted.select(
        "listing_key",
        "id",
        "updated_at",
        "property_type",
        "town",
        split(price, "unpriced").alias("split"),
        price.alias("price"),
        F.log(_null_outside_range(number(F.col("area")), 100, 50_000)).alias(
            "log_area"
        ),
        *(
            _null_outside_range(number(F.col(name)), 0, 20).alias(name)
            for name in ("bedrooms", "baths")
        ),
    )
    return current_listings(examples).filter(F.col("property_type").isin(*HOME_TYPES))


def _median_price_by_type(train: DataFrame) -> Column:
    """Return the median training price for a row's property type, falling back to the global median."""
    price = F.col("price").cast("double")
    median_exprs = (
        F.percentile_approx(F.when(F.col("property_type") == home_type, price), 0.5)
        for home_type in HOME_TYPES
    )
    global_median, *medians = train.agg(
        F.percentile_approx(price, 0.5), *median_exprs
    ).first()
    cases = (
        F.when(F.col("property_type") == home_type, median)
        for home_type, median in zip(HOME_TYPES, medians)
    )
    return F.coalesce(*cases, F.lit(global_median or 1.0))


def estimate_prices(listings: DataFrame) -> DataFrame:
    """Return each current home with its `split`, `price`, model `estimate` and median price `baseline`.

    `implausible` flags a price that is far from its estimate, and is null for a home without a price.
    """
    homes = materialize(_current_homes(listings), "homes")
    homes = homes.withColumn(
        "baseline", _median_price_by_type(homes.filter(in_split(TRAIN)))
    )
    log_ratio = F.log(F.col("price") / F.col("baseline"))
    train = homes.filter(
        in_split(TRAIN) & (F.abs(log_ratio) < math.log(PLAUSIBLE_FACTOR))
    )

    size_cols = [F.col(name) for name in ("log_area", "bedrooms", "baths")]
    type_flags = [F.col("property_type") == home_type for home_type in HOME_TYPES[1:]]
    missing_area_flags = [is_type & F.isnull("log_area") for is_type in type_flags]
    size_effect = fit_linear(
        train,
        [*size_cols, *map(F.isnull, size_cols), *type_flags, *missing_area_flags],
        log_ratio,
    )

    weight = F.count("*") / (F.count("*") + TOWN_PRIOR_HOMES)
    town_effects = train.groupBy("town").agg(
        (F.percentile_approx(log_ratio - size_effect, 0.5) * weight).alias(
            "town_effect"
        )
    )
    total_effect = F.least(
        F.greatest(size_effect + F.zeroifnull("town_effect"), F.lit(-10)), F.lit(10)
    )
    estimate = (F.col("baseline") * F.exp(total_effect)).alias("estimate")
    joined = salted_join(homes, town_effects, ["town"], spread_by="id")
    estimates = joined.select(
        "id", "listing_key", "property_type", "split", "price", estimate, "baseline"
    )
    abs_log_error = F.abs(F.log(F.col("price") / F.col("estimate")))
    return estimates.withColumn("implausible", abs_log_error > math.log(OUTLIER_FACTOR))


def price_errors(estimates: DataFrame) -> DataFrame:
    """Return one row with the test median relative error of the model and of the property type median baseline."""

    def median_relative_error(column: str) -> Column:
        return F.percentile_approx(
            F.abs(F.col(column) - F.col("price")) / F.col("price"), 0.5
        )

    return estimates.filter(in_split(TEST)).agg(
        F.count("*").alias("test_rows"),
        median_relative_error("estimate").alias("error"),
        median_relative_error("baseline").alias("baseline_error"),
    )
