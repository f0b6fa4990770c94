"""Exact price statistics for stored listings and approximate statistics for the feed archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.feeds.snapshots import appearances
from hearthline.functions.status import status_category
from hearthline.functions.text import positive_number
from hearthline.listings.duplicates import current_listings
from hearthline.listings.profiling import exclude_test_rows
from hearthline.operators.joins import salted_join
from hearthline.operators.windows import running_sums
from hearthline.sources.scratch import materialize

PERCENTILES = (10, 50, 90, 99)

# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 1_000


def town_market_summary(listings: DataFrame) -> DataFrame:
    """Return deduplicated listing counts and exact statistics of positive prices per town and status category.

    Spark's built-in median holds all of a group's prices in one task. To avoid that, this builds a price histogram
    and finds the median with a running sum that splits large groups across tasks.
    """
    parsed = exclude_test_rows(listings).select(
        "listing_key",
        "id",
        "updated_at",
        F.struct(
            "city", status_category(F.col("listingstatus")).alias("category")
        ).alias("market"),
        positive_number(F.col("listprice")).alias("price"),
        positive_number(F.col("livingarea")).alias("area"),
    )
    price = F.col("price")
    by_price = current_listings(parsed).groupBy("market", price)
    histogram = materialize(
        by_price.agg(
            F.count("*").alias("listings"),
            F.count(price).alias("priced"),
            F.sum(F.when(F.isnotnull("area"), price)).alias("value"),
            F.sum(F.when(price.isNotNull(), F.col("area"))).alias("area"),
        ),
        "price-histogram",
    )
    market_sizes = histogram.groupBy("market").agg(F.sum("priced").alias("size"))
    with_sizes = salted_join(histogram, market_sizes, ["market"], spread_by=price)
    ranked = running_sums(with_sizes, ["market"], [price], rank=F.col("priced"))
    lower_median = F.min(F.when(2 * F.col("rank") >= F.col("size"), price))
    upper_median = F.min(F.when(2 * F.col("rank") > F.col("size"), price))
    return ranked.groupBy("market.city", "market.category").agg(
        F.sum("listings").alias("listings"),
        F.sum("priced").alias("priced"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        ((lower_median + upper_median) / 2).cast("double").alias("median_price"),
        (F.sum("value").cast("double") / F.sum("area").cast("double")).alias(
            "price_per_sqft"
        ),
    )


def price_quantiles(
    feed_rows: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return the priced listing count and approximate price percentiles per snapshot and property type."""
    prices = appearances(
        feed_rows, "property_type", positive_number(F.col("list_price")).alias("price")
    )
    estimates = F.percentile_approx(
        "price", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    percentile_cols = (
        estimates[i].alias(f"p{percentile}") for i, percentile in enumerate(percentiles)
    )
    groups = prices.dropna(subset="price").groupBy("snapshot_at", "property_type")
    return groups.agg(F.count("*").alias("priced"), *percentile_cols)
