"""Maintain the listings table and the file ledger from feed files that may arrive out of order.

Each batch archives its new content and derives its changes from the archive. An in-order batch reads only the archived
content that it redelivers. A late batch replays only the keys that have appeared in its own files.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthline.feeds.downloads import DOWNLOAD_KEY
from hearthline.feeds.ledger import download_states, hash_downloads, update_ledger
from hearthline.feeds.snapshots import get_retention_cutoff
from hearthline.jobs import sync
from hearthline.jobs.discovery import discover_new_files
from hearthline.jobs.history import logged_run
from hearthline.runs import get_last_reset
from hearthline.session import run_concurrently
from hearthline.sources.folders import FeedFolder
from hearthline.sources.scratch import materialize
from hearthline.sources.warehouse import Warehouse
from hearthline.streaming.archive import FeedArchive
from hearthline.streaming.batches import compact_journal_if_needed, start_stream
from hearthline.streaming.retention import (
    SYNC_STREAM_NAME,
    advance_cutoff,
    initialize_baseline,
    quarantine_late_downloads,
)

HOURLY = timedelta(hours=1)

# Tracks which files in the download folder each batch has claimed.
CLAIMED_FILES_TABLE = "taken_files"

FeedStreamSource = DataFrame | FeedFolder


def _sync_batch(warehouse: Warehouse, files: DataFrame, label: str) -> None:
    """Sync a batch of files, with the same result as processing all files sequentially in landing order."""
    spark = warehouse.spark
    archive = FeedArchive(warehouse, label)
    incoming = quarantine_late_downloads(
        warehouse, materialize(hash_downloads(files), "downloads"), label
    )
    ledger, replay_downloads = sync.rewind_ledger(warehouse, incoming, label)
    is_replay = replay_downloads is not None
    pending = incoming.unionByName(replay_downloads) if is_replay else incoming
    states, *_ = run_concurrently(
        spark,
        lambda: materialize(download_states(pending, ledger), "download-states"),
        lambda: archive.add(files, incoming),
        lambda: sync.record_new_file_names(warehouse, incoming, label),
        lambda: initialize_baseline(warehouse, label),
    )
    sync.write_listings(
        warehouse,
        archive.changes(states, late=incoming if is_replay else None),
        label,
        is_replay,
    )
    warehouse.table("file_ledger").replace(update_ledger(ledger, states), label)
    sync.log_downloads(
        warehouse,
        states.join(incoming, DOWNLOAD_KEY, "left_semi") if is_replay else states,
        label,
    )


def _claim_new_files(warehouse: Warehouse, folder: FeedFolder, label: str) -> DataFrame:
    """Claim and read the folder's unclaimed files. Claims are persisted first, so a retry gets the same files.

    Spark's own micro-batch is not used because it omits empty files.
    """
    claims = warehouse.table(CLAIMED_FILES_TABLE)
    new_files = discover_new_files(
        warehouse, folder, claims.read() if claims.exists() else None
    )
    claimed_files = claims.append(
        new_files.withColumn("landed_micros", F.unix_micros("landed_at")), label
    )
    compact_journal_if_needed(claims)
    return folder.open(claimed_files)


def _start_sync_stream(
    warehouse: Warehouse,
    source: FeedStreamSource,
    job_name: str,
    interval: timedelta | None,
    keep_days: int | None,
) -> StreamingQuery:
    is_folder = isinstance(source, FeedFolder)

    def apply_batch(batch: DataFrame, label: str) -> None:
        with logged_run(warehouse, job_name):
            advance_cutoff(warehouse)
            # The download log is written last, so any batch recorded there is fully committed.
            if label not in warehouse.table(sync.DOWNLOAD_LOG).labels():
                _sync_batch(
                    warehouse,
                    _claim_new_files(warehouse, source, label) if is_folder else batch,
                    label,
                )
            if keep_days is not None:
                advance_cutoff(
                    warehouse,
                    get_retention_cutoff(get_last_reset(datetime.now(UTC)), keep_days),
                )

    stream_df = source.arrivals(warehouse.spark) if is_folder else source
    return start_stream(stream_df, warehouse, SYNC_STREAM_NAME, apply_batch, interval)


def start_feed_sync(
    warehouse: Warehouse,
    source: FeedStreamSource,
    interval: timedelta = HOURLY,
    keep_days: int | None = None,
) -> StreamingQuery:
    """Sync a folder or feed_files stream every `interval`. Runs never overlap, and missed runs coalesce into one.

    If `keep_days` is set, the first run after each daily reset also compacts expired downloads into the baseline.
    """
    return _start_sync_stream(warehouse, source, "timed_run", interval, keep_days)


def run_feed_sync(
    warehouse: Warehouse, source: FeedStreamSource, keep_days: int | None = None
) -> DataFrame:
    """Manually sync the files received since the last manual or scheduled run, and return the listings."""
    _start_sync_stream(
        warehouse, source, "manual_run", None, keep_days
    ).awaitTermination()
    return warehouse.table("listings").read()
