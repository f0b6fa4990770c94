"""Validate downloaded feed files before they are loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.feeds.parts import split_large_files
from hearthline.feeds.records import split_header_and_body, scan_files
from hearthline.functions.text import empty_as_null, non_empty, number
from hearthline.operators.windows import add_lag_column
from hearthline.schemas import KEY_FIELD
from hearthline.sources.scratch import materialize

# A download with less than this fraction of the previous download's record count may be truncated.
SHRINKAGE_THRESHOLD = 0.6

_FILE_COLUMNS = ["file_id", "file_name", "state"]
_QUALITY_METRICS = ["records", "short_records", "long_records", "keyless", "bad_prices"]


def inspect_records(files: DataFrame) -> DataFrame:
    """Return one narrow row per record (or per file without records) with the file's `state` and data quality flags.

    The state is failed, empty, no_key_column (e.g. an error page) or ok. Only records in ok files are flagged.
    """
    state = (
        F.when(F.isnull("header"), "failed")
        .when(F.col("size") == 0, "empty")
        .when(F.array_contains("header", KEY_FIELD), "ok")
        .otherwise("no_key_column")
    )
    should_check = (state == "ok") & F.isnotnull("record_no")
    is_keyless = should_check & ~non_empty(F.col("listing_key"))
    price = F.col("list_price")
    return scan_files(
        files.withColumn("size", F.length("content")), ["LIST_PRICE"]
    ).select(
        "file_id",
        "file_name",
        state.alias("state"),
        "record_no",
        empty_as_null(F.col("listing_key")).alias("listing_key"),
        F.when(is_keyless, F.col("line")).alias("line"),
        should_check.alias("records"),
        (should_check & (F.col("field_count") < F.size("header"))).alias(
            "short_records"
        ),
        (should_check & (F.col("field_count") > F.size("header"))).alias(
            "long_records"
        ),
        is_keyless.alias("keyless"),
        (should_check & non_empty(price) & number(price).isNull()).alias("bad_prices"),
    )


def keyless_records(inspected: DataFrame) -> DataFrame:
    """Return the records that a load would drop for a missing key, with their location and raw text."""
    return inspected.filter("keyless").select(
        "file_id", "file_name", "record_no", "line"
    )


def build_quality_report(inspected: DataFrame) -> DataFrame:
    """Aggregate data quality metrics per file. `repeats` counts duplicate records after the first for each key."""
    per_key = inspected.groupBy(*_FILE_COLUMNS, "listing_key").agg(
        *(F.count_if(name).alias(name) for name in _QUALITY_METRICS)
    )
    duplicate_count = F.sum(F.col("records") - F.col("keyless")) - F.count(
        "listing_key"
    )
    per_file = per_key.groupBy(*_FILE_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _QUALITY_METRICS),
        duplicate_count.alias("repeats"),
    )
    return per_file.select(
        *_FILE_COLUMNS,
        "records",
        "short_records",
        "long_records",
        "keyless",
        "repeats",
        "bad_prices",
    )


def detect_download_drift(
    files: DataFrame, shrinkage_threshold: float = SHRINKAGE_THRESHOLD
) -> DataFrame:
    """Return downloads with schema drift or a sharp fall in record count since the file's previous usable download.

    Either can corrupt a sync: a dropped field blanks a column, and a truncated file marks live listings as sold.
    """
    usable = split_header_and_body(split_large_files(files)).filter(
        F.array_contains("header", KEY_FIELD)
    )
    profile = F.struct("header", F.sum(F.size("body")).alias("records")).alias("now")
    by_download = usable.groupBy("file_id", "file_name", "landed_at", "header").agg(
        profile
    )
    profiles = materialize(by_download.drop("header"), "file-outlines")

    def diff_headers(left: str, right: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_except(f"{left}.header", f"{right}.header")), ","
        )

    compared = add_lag_column(
        profiles, ["file_name"], ["landed_at", "file_id"], "now", "before"
    ).select(
        "file_id",
        "file_name",
        "landed_at",
        F.col("before.records").alias("previous_records"),
        "now.records",
        (F.col("now.records") < shrinkage_threshold * F.col("before.records")).alias(
            "shrunken"
        ),
        diff_headers("now", "before").alias("added_fields"),
        diff_headers("before", "now").alias("dropped_fields"),
    )
    return compared.filter("shrunken OR added_fields != '' OR dropped_fields != ''")
