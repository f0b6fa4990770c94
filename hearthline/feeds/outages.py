"""Report missing or unusable feed files in each drop, and the duration of each outage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthline.feeds.downloads import DOWNLOAD_KEY, deduplicate_downloads
from hearthline.feeds.quality import inspect_records
from hearthline.listings.changes import is_unsold
from hearthline.listings.documents import FILE_SOURCE, top_level_value
from hearthline.operators.joins import salted_join
from hearthline.operators.windows import add_row_number
from hearthline.sources.scratch import materialize


def _classify_downloads(files: DataFrame) -> DataFrame:
    """Return the last download per drop and file name with its `problem`, which is null if it has a keyed record."""
    key_counts = (
        inspect_records(files)
        .groupBy(*DOWNLOAD_KEY, "state")
        .agg(F.count("listing_key").alias("keyed"))
    )
    state = F.col("state")
    problem = F.when(state == "failed", "unreadable").when(state != "ok", state)
    path = (
        F.col("file_path")
        if "file_path" in files.columns
        else F.lit(None).cast("string")
    )
    deduplicated = deduplicate_downloads(
        files.select(*DOWNLOAD_KEY, "landed_at", path.alias("path"))
    )
    return deduplicated.join(key_counts, DOWNLOAD_KEY).select(
        *DOWNLOAD_KEY,
        "landed_at",
        problem.when(F.col("keyed") == 0, "no_keyed_records").alias("problem"),
        F.when(state == "failed", F.col("path")).alias("unreadable_path"),
    )


def failed_downloads(
    files: DataFrame, ledger: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return one row per drop and expected file with no valid download. A file is expected once it has been seen.

    `problem` is missing, unreadable, empty, no_key_column or no_keyed_records. `failed_drops` counts the drops since
    `last_good_at`, and `live_listings` counts the unsold listing keys sourced from the file. Rows are generated from
    the gaps between a file's valid downloads, which avoids a cross join of files and drops.
    """
    classified = materialize(_classify_downloads(files), "verdicts")
    drops = materialize(
        add_row_number(classified.select("landed_at").distinct(), [], ["landed_at"]),
        "drops",
    )
    numbered = salted_join(classified, drops, ["landed_at"], spread_by="file_id")

    seen_files = numbered.select("file_name", "position").union(
        ledger.select("file_name", F.lit(1))
    )
    sentinels = seen_files.groupBy("file_name").agg(
        (F.min("position") - 1).alias("after")
    )
    valid = numbered.filter(F.isnull("problem")).selectExpr(
        "file_name", "position AS after", "landed_at AS last_good_at"
    )
    next_valid = F.lead("after", default=drops.count() + 1).over(
        Window.partitionBy("file_name").orderBy("after")
    )
    gaps = sentinels.unionByName(valid, allowMissingColumns=True).withColumn(
        "length", next_valid - F.col("after") - 1
    )
    failures = gaps.filter("length > 0").withColumn(
        "failed_drops", F.explode(F.sequence(F.lit(1), "length"))
    )
    outages = salted_join(
        failures.withColumn("position", F.expr("after + failed_drops")),
        drops,
        ["position"],
        "file_name",
    )

    unsold_by_file = listings.filter(is_unsold()).groupBy(
        top_level_value(FILE_SOURCE).alias("file_name")
    )
    listing_counts = unsold_by_file.agg(
        F.count_distinct("listing_key").alias("live_listings")
    )
    enriched = outages.join(classified, ["landed_at", "file_name"], "left").join(
        listing_counts, "file_name", "left"
    )
    return enriched.fillna({"problem": "missing", "live_listings": 0}).select(
        "landed_at",
        *DOWNLOAD_KEY,
        "problem",
        "last_good_at",
        "failed_drops",
        "live_listings",
        "unreadable_path",
    )
