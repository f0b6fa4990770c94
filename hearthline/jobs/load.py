"""Load the listings table from full feed snapshots."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.feeds.downloads import newest_downloads
from hearthline.feeds.ledger import with_hash
from hearthline.feeds.records import (
    dedup_by_position,
    parse_feed_records,
    parse_keyed_records,
)
from hearthline.functions.text import empty_as_null
from hearthline.listings.changes import build_new_listings, upsert_listings
from hearthline.listings.documents import DocumentLayout, to_listings
from hearthline.listings.reconcile import (
    COMPARED_KEYS,
    VANISHED,
    apply_change_set,
    compute_change_set,
    get_latest_snapshot,
    find_keys_from_missing_files,
)
from hearthline.operators.rows import upsert_by_key
from hearthline.session import run_concurrently
from hearthline.sources.folders import EMPTY_FILE_HASH, FeedSource, resolve_feed_files
from hearthline.sources.scratch import materialize, temporary_scratch
from hearthline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Key prefix of the sample listings that seed a new installation.
SAMPLE_PREFIX = "MA"

# Flat documents do not include their source file, so this table tracks the file each key was last loaded from.
LOADED_FROM_TABLE = "loaded_from"


class NoFeedError(RuntimeError):
    """Raised when every feed file is missing, failed or empty."""


class LoadReport(NamedTuple):
    """Load result: the listings table, whether the load ran, and counts of dropped records."""

    listings: DataFrame
    loaded: bool
    keyless_records: int = 0
    repeated_records: int = 0


def has_real_listings(listings: DataFrame) -> bool:
    """Return whether the table contains any non-sample listings."""
    return not listings.filter(
        ~F.col("listing_key").startswith(SAMPLE_PREFIX)
    ).isEmpty()


@temporary_scratch()
def full_load(
    warehouse: Warehouse, source: FeedSource, force: bool = False
) -> LoadReport:
    """Upsert the latest download of each feed file as flat documents, without retiring any listings.

    `source` is a download folder or rows of feed_files. The table is created if missing. Unless `force` is set, the
    load is skipped when non-sample listings exist, so it is safe to run on every startup. Duplicate keys are resolved
    by keeping the first record.
    """
    table = warehouse.table("listings")
    current = table.read()
    table.create(current)
    if not force and has_real_listings(current):
        log.info("Skipped the load: the table already has listings.")
        return LoadReport(current, loaded=False)

    downloads = resolve_feed_files(warehouse.spark, source, newest_downloads)
    # Keep records with a missing key as one null-key group so a single pass counts both them and the duplicates.
    records = parse_feed_records(downloads).withColumn(
        "listing_key", empty_as_null(F.col("listing_key"))
    )
    deduped = dedup_by_position(
        records.drop("header", "line", "field_count"), keep="first"
    )
    loaded_at = downloads.agg(F.max("landed_at")).scalar()
    rows = materialize(
        to_listings(deduped, DocumentLayout.FLAT, loaded_at, "copies", "file_name"),
        "load",
    )

    has_key = F.isnotnull("listing_key")
    total, valid_count, key_count = rows.agg(
        F.zeroifnull(F.sum("copies")),
        F.zeroifnull(F.sum(F.when(has_key, F.col("copies")))),
        F.count_if(has_key),
    ).first()
    if (
        total == 0
        and with_hash(downloads).filter(F.col("hash") != EMPTY_FILE_HASH).isEmpty()
    ):
        raise NoFeedError("No feed file has any content.")

    lineage_table = warehouse.table(LOADED_FROM_TABLE)
    lineage = rows.filter(has_key).select("listing_key", "file_name")
    incoming = rows.filter(has_key).drop("copies", "file_name")
    written, _ = run_concurrently(
        warehouse.spark,
        lambda: table.ranged_like(current, incoming).replace(
            upsert_listings(current, incoming)
        ),
        lambda: lineage_table.replace(
            upsert_by_key(
                lineage_table.read(like=lineage), lineage.select("listing_key"), lineage
            )
        ),
    )
    log.info(
        "Loaded %d listings; dropped %d keyless and %d repeated records.",
        key_count,
        total - valid_count,
        valid_count - key_count,
    )
    return LoadReport(written, True, total - valid_count, valid_count - key_count)


@temporary_scratch()
def rebuild_listings(warehouse: Warehouse, source: FeedSource) -> DataFrame:
    """Overwrite the listings table with the latest feed snapshot, as nested documents timestamped by `landed_at`."""
    table = warehouse.table("listings")
    snapshot = get_latest_snapshot(resolve_feed_files(warehouse.spark, source))
    current = table.read()
    rows = build_new_listings(
        to_listings(snapshot, DocumentLayout.NESTED, F.col("landed_at")),
        current.limit(0),
    )
    return table.replace(rows.select(*current.columns))


@temporary_scratch()
def reconcile_listings(
    warehouse: Warehouse,
    source: FeedSource,
    compare: Sequence[str] = COMPARED_KEYS,
    retire_all: bool = False,
) -> DataFrame:
    """Reconcile the full table with the latest downloads, modifying only new, changed or missing listings.

    Changes are detected on the canonical keys in `compare`. Listings absent from the downloads are retired, including
    flat and manually entered ones, unless their source file is now missing, failed, empty or has no keyed records.
    `retire_all` retires those too, so use it only when the source is known to be complete.
    """
    table = warehouse.table("listings")
    files = resolve_feed_files(warehouse.spark, source)
    current = table.read()
    records = materialize(parse_keyed_records(newest_downloads(files)), "records")
    snapshot = materialize(dedup_by_position(records, keep="last"), "snapshot")
    changes = compute_change_set(current, snapshot, compare).drop("old", "new")
    if not retire_all:
        lineage = warehouse.table(LOADED_FROM_TABLE).read(
            like=records.select("listing_key", "file_name")
        )
        exempt_keys = find_keys_from_missing_files(
            current, lineage, files, records
        ).withColumn("change", F.lit(VANISHED))
        changes = changes.join(exempt_keys, ["listing_key", "change"], "left_anti")
    reconciled = apply_change_set(current, snapshot, materialize(changes, "changes"))
    return table.ranged_like(current, snapshot).replace(reconciled)
