"""Feed maintenance jobs: download validation, file ledger refresh, archive retention and the town lookup."""

from datetime import datetime

from pyspark.sql import DataFrame

from hearthline.feeds.ledger import (
    compare_with_ledger,
    get_earliest_successful_downloads,
)
from hearthline.feeds.outages import failed_downloads
from hearthline.feeds.quality import (
    inspect_records,
    keyless_records,
    build_quality_report,
)
from hearthline.feeds.snapshots import (
    RETENTION_DAYS,
    get_archived_downloads,
    drop_expired_rows,
    summarize_retention,
)
from hearthline.market.towns import town_names
from hearthline.sources.folders import FeedSource, resolve_feed_files, with_read_errors
from hearthline.sources.scratch import materialize, temporary_scratch
from hearthline.sources.warehouse import Warehouse


def validate_feeds(warehouse: Warehouse, source: FeedSource) -> DataFrame:
    """Write records with a missing key to keyless_records and return a data quality report with one row per file."""
    inspected = materialize(
        inspect_records(resolve_feed_files(warehouse.spark, source)),
        "inspected-records",
    )
    warehouse.table("keyless_records").replace(keyless_records(inspected))
    return build_quality_report(inspected)


@temporary_scratch()
def report_failed_downloads(warehouse: Warehouse, source: FeedSource) -> DataFrame:
    """Write the failed_downloads table. For unreadable files in a folder, `error` holds the file system error."""
    table_dfs = (warehouse.table(name).read() for name in ("file_ledger", "listings"))
    failures = materialize(
        failed_downloads(resolve_feed_files(warehouse.spark, source), *table_dfs),
        "failures",
    )
    return warehouse.table("failed_downloads").replace(with_read_errors(failures))


def refresh_ledger(warehouse: Warehouse, source: FeedSource) -> DataFrame:
    """Record each file's next download in the ledger without syncing it. Return the ledger with a `state` column."""
    ledger = warehouse.table("file_ledger")
    downloads = get_earliest_successful_downloads(
        resolve_feed_files(warehouse.spark, source)
    )
    return ledger.replace(compare_with_ledger(ledger.read(), downloads))


def expire_feeds(
    warehouse: Warehouse, run_at: datetime, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Remove downloads older than `retention_days` from the archive and return a summary per snapshot.

    Removed downloads are logged in expired_downloads. That table is written first, skipping rows it already contains,
    so retrying an interrupted run logs each download exactly once.
    """
    archive = warehouse.table("feed_rows")
    rows = archive.read()
    downloads = materialize(
        get_archived_downloads(rows, run_at, retention_days), "downloads"
    )
    audit_table = warehouse.table("expired_downloads")
    expired = downloads.filter("expired").drop("expired")
    audit_table.append(expired.subtract(audit_table.read(like=expired)))
    archive.replace(drop_expired_rows(rows, downloads))
    return summarize_retention(downloads)


def build_town_name_lookup(warehouse: Warehouse) -> DataFrame:
    """Rebuild the town_names lookup table from the feed archive."""
    return warehouse.table("town_names").replace(
        town_names(warehouse.table("feed_rows").read())
    )
