"""Data profiling for the listings table and its schemaless JSON documents."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.json_text import STRING_MAP_TYPE
from hearthline.functions.sketches import distinct_sketch
from hearthline.functions.text import contains_any, empty_as_null
from hearthline.functions.times import period_start
from hearthline.listings.documents import RAW_DATA, top_level_map
from hearthline.operators.paging import largest_groups
from hearthline.operators.rows import with_columns_once

TEST_PREFIX = "TEST"

# Maps a listing key prefix to a label for the row's origin.
KEY_PREFIX_LABELS = {TEST_PREFIX: "Sample Data", "MA": "Real Data"}


def exclude_test_rows(listings: DataFrame, prefix: str = TEST_PREFIX) -> DataFrame:
    """Drop rows whose listing key is null or starts with the test data prefix."""
    return listings.filter(~F.col("listing_key").startswith(prefix))


def _count_by(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    return df.groupBy(*group_cols).agg(F.count("*").alias("row_count"))


def detect_load_bursts(listings: DataFrame, top_n: int = 10) -> DataFrame:
    """Count rows written per second and in the busiest minutes. A duplicate load appears as two equal bursts."""
    second_counts = _count_by(
        listings,
        period_start(F.col("updated_at"), timedelta(seconds=1)).alias("bucket"),
    )
    by_minute = second_counts.groupBy(
        period_start(F.col("bucket"), timedelta(minutes=1)).alias("bucket")
    )
    top_minutes = largest_groups(
        by_minute.agg(F.sum("row_count").alias("row_count")), ["bucket"], top_n
    )
    return top_minutes.select(
        F.lit("minute").alias("unit"), *second_counts.columns
    ).union(second_counts.select(F.lit("second"), "*"))


def count_by_key_prefix(
    listings: DataFrame, labels: Mapping[str, str] = KEY_PREFIX_LABELS
) -> DataFrame:
    """Count rows by key prefix label, using 'Other' when no prefix matches."""
    label_exprs = (
        F.when(F.col("listing_key").startswith(prefix), label)
        for prefix, label in labels.items()
    )
    return _count_by(
        listings, F.coalesce(*label_exprs, F.lit("Other")).alias("data_type")
    )


def get_top_cities(listings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the (city, state) pairs with the most rows, excluding test rows."""
    group_cols = ["city", "stateorprovince"]
    return largest_groups(
        _count_by(exclude_test_rows(listings), *group_cols), group_cols, top_n
    )


def count_document_keys(listings: DataFrame, top_n: int = 15) -> DataFrame:
    """Return document counts for the most common top-level keys, excluding test rows."""
    document_keys = F.array_distinct(F.json_object_keys("data"))
    counts = _count_by(
        exclude_test_rows(listings).select(
            F.explode(document_keys).alias("document_key")
        ),
        "document_key",
    )
    return largest_groups(counts, ["document_key"], top_n).withColumnRenamed(
        "row_count", "documents"
    )


def profile_fields(listings: DataFrame, keyword: str = "status") -> DataFrame:
    """Compute value counts, in one scan, for each column and top-level document key whose name contains `keyword`."""
    column_names = [
        name for name in listings.columns if keyword.lower() in name.lower()
    ]
    column_map = F.create_map(
        *(
            expr
            for name in column_names
            for expr in (F.lit(name), F.col(name).cast("string"))
        )
    )
    document_map = F.map_filter(
        top_level_map(), lambda key, _: contains_any(key, [keyword], ignore_case=True)
    )
    maps_by_location = F.create_map(
        F.lit("column"),
        column_map.cast(STRING_MAP_TYPE),
        F.lit("document"),
        document_map,
    )
    exploded = listings.select(
        F.explode_outer(maps_by_location).alias("location", "values")
    )
    field_values = exploded.select(
        "location", F.explode("values").alias("field", "value")
    ).dropna()
    return _count_by(field_values, *field_values.columns)


def profile_documents(listings: DataFrame) -> DataFrame:
    """Compute present, non-empty and approximate distinct counts for each top-level and raw document key."""
    document = F.col("document")
    maps_by_level = F.create_map(
        F.lit("top"),
        document,
        F.lit("raw"),
        F.from_json(document[RAW_DATA], STRING_MAP_TYPE),
    )
    entries = (
        with_columns_once(listings, document=top_level_map())
        .select(F.explode_outer(maps_by_level).alias("level", "members"))
        .select("level", F.explode("members").alias("document_key", "value"))
        .filter((F.col("level") == "raw") | (F.col("document_key") != RAW_DATA))
    )
    non_empty_value = empty_as_null(F.col("value"))
    return entries.groupBy("level", "document_key").agg(
        F.count("*").alias("present"),
        F.count(non_empty_value).alias("filled"),
        F.hll_sketch_estimate(distinct_sketch(non_empty_value)).alias(
            "distinct_values"
        ),
    )
