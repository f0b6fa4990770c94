"""The archive of historical feed snapshots (the feed_rows table), which may contain duplicate deliveries of a row."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.functions.text import non_empty
from hearthline.functions.times import timestamp_literal
from hearthline.operators.joins import salted_join
from hearthline.operators.rows import last_per_key

RETENTION_DAYS = 7

_DOWNLOAD_KEY = ["snapshot_at", "file_name"]


def filter_keyed_rows(feed_rows: DataFrame) -> DataFrame:
    """Return the rows with a non-empty listing number. Listing numbers are never trimmed."""
    return feed_rows.filter(non_empty(F.col("list_no")))


def appearances(feed_rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate to one row per listing and snapshot, keeping the given columns from the last row read."""
    rows = filter_keyed_rows(feed_rows).select(
        "list_no", "snapshot_at", "row_id", *columns
    )
    return last_per_key(rows, ["list_no", "snapshot_at"], ["row_id"])


def build_snapshot_calendar(feed_rows: DataFrame) -> DataFrame:
    """Return each distinct `snapshot_at` with its `previous_at` and `next_at`. Size scales with time, not listings."""
    window = Window.orderBy("snapshot_at")
    neighbors = {
        "previous_at": F.lag("snapshot_at").over(window),
        "next_at": F.lead("snapshot_at").over(window),
    }
    return feed_rows.select("snapshot_at").distinct().withColumns(neighbors)


def repeated_keys(feed_rows: DataFrame) -> DataFrame:
    """Return keys duplicated within a snapshot, with the first row (kept by a load) and the last (kept by a sync)."""
    rows = (
        filter_keyed_rows(feed_rows)
        .select("snapshot_at", "list_no", "row_id", "file_name", "list_price")
        .distinct()
    )
    row = F.struct("row_id", "file_name", "list_price")
    per_key = rows.groupBy("snapshot_at", "list_no").agg(
        F.count("*").alias("copies"),
        F.min(row).alias("first"),
        F.max(row).alias("last"),
    )
    return per_key.filter("copies > 1").select(
        "snapshot_at",
        "list_no",
        "copies",
        F.col("first.file_name").alias("first_file"),
        F.col("first.list_price").alias("first_price"),
        F.col("last.file_name").alias("last_file"),
        F.col("last.list_price").alias("last_price"),
        (~F.equal_null("first.list_price", "last.list_price")).alias("prices_differ"),
    )


def get_retention_cutoff(run_at: datetime, retention_days: int) -> datetime:
    """Return the timestamp before which a cleanup removes downloads."""
    if retention_days < 0:
        raise ValueError(
            f"The days to keep must not be negative, but are {retention_days}."
        )
    return run_at - timedelta(days=retention_days)


def get_archived_downloads(
    feed_rows: DataFrame, run_at: datetime, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return one row per archived download, flagged `expired` if its last row arrived before the retention cutoff."""
    downloads = feed_rows.groupBy(*_DOWNLOAD_KEY).agg(
        F.max("received_at").alias("received_at"), F.count("*").alias("row_count")
    )
    return downloads.withColumn(
        "expired",
        F.col("received_at")
        < timestamp_literal(get_retention_cutoff(run_at, retention_days)),
    )


def drop_expired_rows(feed_rows: DataFrame, downloads: DataFrame) -> DataFrame:
    """Filter out archived rows that belong to expired downloads."""
    expired = downloads.filter("expired").select(*_DOWNLOAD_KEY)
    return salted_join(
        feed_rows, expired, _DOWNLOAD_KEY, spread_by="row_id", how="left_anti"
    ).select(*feed_rows.columns)


def summarize_retention(downloads: DataFrame) -> DataFrame:
    """Count the downloads and rows that a cleanup removes and retains for each snapshot."""
    expired = F.col("expired")
    return downloads.groupBy("snapshot_at").agg(
        F.count_if(expired).alias("files_removed"),
        F.count_if(~expired).alias("files_kept"),
        F.sum(F.when(expired, F.col("row_count")).otherwise(0)).alias("rows_removed"),
        F.sum(F.when(~expired, F.col("row_count")).otherwise(0)).alias("rows_kept"),
    )
