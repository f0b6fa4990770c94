"""Queries that read feed files, and load, sync and repair the listings table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.feeds.downloads import get_earliest_drop, newest_downloads
from hearthline.feeds.quality import detect_download_drift
from hearthline.feeds.records import parse_feed_records, parse_keyed_records
from hearthline.feeds.snapshots import RETENTION_DAYS, repeated_keys
from hearthline.jobs import housekeeping, load, repair, requests, sync
from hearthline.jobs.replay import replay_day
from hearthline.listings.changes import CREATED
from hearthline.listings.documents import (
    AUTO_SOLD,
    FILE_SOURCE,
    export_documents,
    read_keys,
    top,
)
from hearthline.listings.reconcile import compute_change_set, get_latest_snapshot
from hearthline.plans.site import TABLES_AS_OF
from hearthline.runs import DAILY_RESET_OFFSET
from hearthline.sources.tables import read_table, stream_table
from hearthline.sources.warehouse import Warehouse
from hearthline.streaming.feed_sync import run_feed_sync
from hearthline.streaming.retention import compact_archive

# Feed fields included in the record export.
EXPORTED_FIELDS = (
    "LIST_NO",
    "PROPERTY_TYPE",
    "STATUS",
    "LIST_PRICE",
    "STREET_NUMBER",
    "STREET_NAME",
    "UNIT_NO",
    "TOWN_NUM",
    "CITY",
    "STATE",
    "ZIP_CODE",
    "NO_BEDROOMS",
    "NO_FULL_BATHS",
    "SQUARE_FEET",
    "LOT_SIZE",
    "LIST_AGENT",
    "LATITUDE",
    "LONGITUDE",
    "REMARKS",
)

_KEPT_ROW = ["id", "listing_key", "listprice", "listingstatus", "updated_at"]
_SYNC_STATE = ["listingstatus", "doc_status", "file_source", "auto_sold", "updated_at"]


def _select_outcomes(merged_df: DataFrame, *columns: str) -> DataFrame:
    stored_id = F.when(F.col("outcome") != CREATED, F.col("id")).alias("stored_id")
    return merged_df.select(stored_id, "listing_key", "outcome", *columns)


def _with_sync_state(listings: DataFrame) -> DataFrame:
    parsed_df = read_keys(
        listings,
        doc_status=top("ListingStatus"),
        file_source=top(FILE_SOURCE),
        auto_sold=top(AUTO_SOLD),
    )
    return parsed_df.withColumn("auto_sold", F.isnotnull("auto_sold"))


def read_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all feed records into string columns, using each file's own header."""
    records = parse_feed_records(
        read_table(spark, data_dir, "feed_files"), EXPORTED_FIELDS
    )
    return records.select(
        "file_id", "record_no", "file_name", *map(str.lower, EXPORTED_FIELDS)
    )


def export_feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export records from the latest downloads as both flat and nested JSON documents."""
    return export_documents(
        parse_keyed_records(newest_downloads(read_table(spark, data_dir, "feed_files")))
    )


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed records, missing keys, duplicate keys and invalid prices per downloaded file."""
    return housekeeping.validate_feeds(
        Warehouse.scratch(spark), read_table(spark, data_dir, "feed_files")
    )


def feed_download_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find downloads with added or removed fields, or a sharp drop in size, since the file's previous download."""
    return detect_download_drift(read_table(spark, data_dir, "feed_files"))


def failed_download_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each drop's missing or unusable files, with counts of consecutive failures and affected listings."""
    files = read_table(spark, data_dir, "feed_files")
    return housekeeping.report_failed_downloads(
        Warehouse.scratch(spark, data_dir), files
    ).drop("error")


def refresh_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file's next download as new, changed or unchanged, and return the updated file ledger."""
    ledger = housekeeping.refresh_ledger(
        Warehouse.scratch(spark, data_dir), read_table(spark, data_dir, "feed_files")
    )
    return ledger.select("file_name", "state", "hash", "processed_at")


def feed_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys per snapshot, with the rows that a full load and a sync would each keep."""
    return repeated_keys(read_table(spark, data_dir, "feed_rows"))


def expire_old_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly feed archive cleanup and return removed and retained counts per snapshot."""
    return housekeeping.expire_feeds(
        Warehouse.scratch(spark, data_dir), TABLES_AS_OF + DAILY_RESET_OFFSET
    )


def full_load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Force a full load from the latest feed files and return the listings table."""
    report = load.full_load(
        Warehouse.scratch(spark, data_dir),
        read_table(spark, data_dir, "feed_files"),
        force=True,
    )
    address_cols = ["streetname", "city", "stateorprovince", "postalcode"]
    detail_cols = [
        "bedroomstotal",
        "livingarea",
        "latitude",
        "listingstatus",
        "remarks",
        "updated_at",
    ]
    return _select_outcomes(
        read_keys(report.listings, remarks=top("REMARKS")),
        "listingkey",
        "listprice",
        *address_cols,
        *detail_cols
    )


def sync_feed_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one hourly sync on the earliest pending drop and return the listings table."""
    drop = get_earliest_drop(read_table(spark, data_dir, "feed_files"))
    listings = _with_sync_state(
        sync.sync_drops(Warehouse.scratch(spark, data_dir), drop).listings
    )
    return _select_outcomes(
        listings,
        "listingkey",
        "listprice",
        "streetname",
        "city",
        "postalcode",
        *_SYNC_STATE
    )


def sync_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all pending drops and summarize the files and listing changes per run."""
    warehouse = Warehouse.scratch(spark, data_dir)
    pending_drops = sync.get_pending_drops(
        warehouse, read_table(spark, data_dir, "feed_files")
    )
    return sync.sync_drops(warehouse, pending_drops).summaries


def stream_feed_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming feed sync and return the listings table."""
    listings = run_feed_sync(
        Warehouse.scratch(spark, data_dir), stream_table(spark, data_dir, "feed_files")
    )
    max_stored_id = read_table(spark, data_dir, "listings").agg(F.max("id")).scalar()
    stored_id = F.when(F.col("id") <= max_stored_id, F.col("id")).alias("stored_id")
    return _with_sync_state(listings).select(
        stored_id, "listing_key", "listprice", "streetname", "city", *_SYNC_STATE
    )


def compact_sync_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per feed file, what is compacted into the baseline or retained a week after the streaming sync."""
    warehouse = Warehouse.scratch(spark, data_dir)
    run_feed_sync(warehouse, stream_table(spark, data_dir, "feed_files"))
    return compact_archive(
        warehouse, TABLES_AS_OF + timedelta(days=RETENTION_DAYS) + DAILY_RESET_OFFSET
    )


def replay_listing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the day's fetch requests, interleaved with syncs and manual upserts, and return each response."""
    files, request_log = (
        read_table(spark, data_dir, name) for name in ("feed_files", "api_requests")
    )
    return replay_day(Warehouse.scratch(spark, data_dir), files, request_log).answers


def snapshot_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the latest snapshot against the full listings table to find new, changed and missing listings (dry run)."""
    snapshot = get_latest_snapshot(read_table(spark, data_dir, "feed_files"))
    return compute_change_set(read_table(spark, data_dir, "listings"), snapshot).select(
        "listing_key",
        "change",
        F.col("old.ListPrice").alias("old_price"),
        F.col("old.ListingStatus").alias("old_status"),
        F.col("new.ListPrice").alias("new_price"),
        F.col("new.ListingStatus").alias("new_status"),
    )


def reconcile_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest feed's changes, mark listings confirmed missing as sold, and return the listings table."""
    merged_df = load.reconcile_listings(
        Warehouse.scratch(spark, data_dir), read_table(spark, data_dir, "feed_files")
    )
    return _select_outcomes(_with_sync_state(merged_df), "listprice", *_SYNC_STATE)


def upsert_manual_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert manually entered documents from the request log and return the listings table."""
    request_log = read_table(spark, data_dir, "api_requests")
    merged_df = requests.upsert_manual_listings(
        Warehouse.scratch(spark, data_dir), request_log
    )
    doc_fields = {
        "doc_price": top("ListPrice"),
        "doc_city": top("City"),
        "doc_status": top("ListingStatus"),
    }
    return _select_outcomes(
        read_keys(merged_df, **doc_fields),
        "listprice",
        "listingstatus",
        *doc_fields,
        "updated_at"
    )


def repair_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings, keeping the latest row per key, and validate key uniqueness."""
    return repair.keep_newest(Warehouse.scratch(spark, data_dir)).listings.select(
        *_KEPT_ROW, "removed"
    )


def dedup_listings_highest_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings, keeping the last inserted row per key."""
    return repair.keep_last_inserted(
        Warehouse.scratch(spark, data_dir)
    ).listings.select(*_KEPT_ROW, "removed")


def prune_older_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove listings superseded by a strictly newer row with the same key."""
    return repair.prune_superseded(Warehouse.scratch(spark, data_dir)).listings.select(
        *_KEPT_ROW, "still_repeated"
    )


def backfill_promoted_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill promoted columns from the documents and count the null or stale values updated per row."""
    return repair.backfill_columns(Warehouse.scratch(spark, data_dir)).drop(
        "data", "updated_at"
    )
