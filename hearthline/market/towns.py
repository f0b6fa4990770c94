"""Town names, inventory and street matching. Feeds identify towns by code and provide no name lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.feeds.snapshots import filter_keyed_rows
from hearthline.functions.ordering import descending_int_key
from hearthline.functions.sketches import distinct_sketch
from hearthline.functions.text import all_of, empty_as_null, non_empty, normalize_text
from hearthline.operators.joins import salted_join
from hearthline.operators.rows import first_per_key
from hearthline.operators.similarity import find_similar_pairs


def town_names(feed_rows: DataFrame) -> DataFrame:
    """Return the most frequent name for each town code, with the number of feed rows that use it as `votes`."""
    normalized = feed_rows.select(
        "row_id", "town_num", F.upper(F.trim("city")).alias("town_name")
    )
    valid_rows = normalized.filter(
        non_empty(F.col("town_num")) & non_empty(F.col("town_name"))
    )
    name_counts = valid_rows.groupBy("town_num", "town_name").agg(
        F.count_distinct("row_id").alias("votes")
    )
    return first_per_key(
        name_counts, ["town_num"], [descending_int_key("votes"), "town_name"]
    )


def with_town_names(listings: DataFrame, town_lookup: DataFrame) -> DataFrame:
    """Add `town_name`, `votes` and `resolved`. Fall back to `city` when it is not a known code, e.g. a manual entry."""
    joined = salted_join(
        listings,
        town_lookup.withColumnRenamed("town_num", "city"),
        ["city"],
        spread_by="id",
    )
    return joined.select(
        *listings.columns,
        F.coalesce("town_name", F.upper(F.trim("city"))).alias("town_name"),
        F.zeroifnull("votes").alias("votes"),
        F.isnotnull("votes").alias("resolved"),
    )


def town_inventory(feed_rows: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct listing and agent counts, per town and overall.

    The overall counts merge the per-town HyperLogLog sketches instead of rescanning the rows.
    """
    sketches = (
        filter_keyed_rows(feed_rows)
        .groupBy("town_num")
        .agg(
            F.count("*").alias("row_count"),
            distinct_sketch(F.col("list_no")).alias("listings"),
            distinct_sketch(empty_as_null(F.col("list_agent"))).alias("agents"),
        )
    )
    sketch_cols = ("listings", "agents")
    overall = sketches.agg(
        F.lit("all").alias("scope"),
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in sketch_cols),
    )
    combined = sketches.select(F.lit("town").alias("scope"), "*").unionByName(
        overall, allowMissingColumns=True
    )
    return combined.withColumns(
        {name: F.hll_sketch_estimate(name) for name in sketch_cols}
    )


def similar_streets(feed_rows: DataFrame) -> DataFrame:
    """Find street name pairs within edit distance 2 at the same town and house number, with their listing counts."""
    blocking_keys = ["town_num", "street_number"]
    normalized = filter_keyed_rows(feed_rows).withColumn(
        "street", normalize_text(F.col("street_name"))
    )
    complete_addresses = normalized.filter(
        all_of(non_empty(F.col(name)) for name in (*blocking_keys, "street"))
    )
    street_counts = complete_addresses.groupBy(*blocking_keys, "street").agg(
        F.count_distinct("list_no").alias("listings")
    )
    return find_similar_pairs(street_counts, blocking_keys, "street").select(
        *blocking_keys,
        F.col("a.street").alias("street_a"),
        F.col("b.street").alias("street_b"),
        "distance",
        F.col("a.listings").alias("listings_a"),
        F.col("b.listings").alias("listings_b"),
    )
