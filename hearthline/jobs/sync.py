"""Hourly sync job: skip unchanged files, upsert listings, and mark listings missing from the feed as sold.

Downloads are applied in order of landing time. A late-arriving download is still synced, and newer downloads that
were already synced are then replayed after it, so that old data never overwrites new.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.feeds.downloads import (
    DOWNLOAD_KEY,
    select_files_for_downloads,
    deduplicate_downloads,
    is_synced_after,
)
from hearthline.feeds.ledger import (
    FAILED,
    SUPERSEDED,
    get_changed_files,
    download_states,
    hash_downloads,
    update_ledger,
)
from hearthline.jobs.discovery import discover_new_files
from hearthline.jobs.history import logged_run
from hearthline.listings.sync import (
    FeedChanges,
    apply_changes,
    compute_feed_changes,
    parse_sync_records,
    summarize_sync,
)
from hearthline.operators.rows import upsert_by_key
from hearthline.session import run_concurrently
from hearthline.sources.folders import FeedFolder, FeedSource, resolve_feed_files
from hearthline.sources.scratch import materialize, temporary_scratch
from hearthline.sources.warehouse import Warehouse

# Tables for sync summaries, download outcomes, and each file's ledger entry prior to its first download.
SUMMARIES = "sync_summaries"
DOWNLOAD_LOG = "download_log"
FIRST_LEDGER = "first_file_ledger"


class LateFileError(RuntimeError):
    """Raised when a late-arriving download requires replaying later drops that are missing from the source."""


class SyncReport(NamedTuple):
    """Sync results: the listings with each row's `outcome`, one summary row per drop, and the failed downloads."""

    listings: DataFrame
    summaries: DataFrame
    failed_files: DataFrame


def get_pending_drops(warehouse: Warehouse, source: FeedSource) -> DataFrame:
    """Return all unprocessed files, regardless of age, and any synced files that must be replayed after them.

    For a download folder, only the subfolders that can contain such files are listed.
    """
    log = warehouse.table(DOWNLOAD_LOG)
    if not log.exists():
        return resolve_feed_files(warehouse.spark, source)
    logged = log.read()
    metadata_cols = [*DOWNLOAD_KEY, "landed_at", "feed_type"]

    def get_downloads_to_replay(new_files: DataFrame) -> DataFrame:
        return logged.filter(F.isnotnull("hash") & is_synced_after(new_files))

    if isinstance(source, DataFrame):
        new_files = materialize(
            source.select(*metadata_cols).join(logged, DOWNLOAD_KEY, "left_anti"),
            "downloads",
        )
        return select_files_for_downloads(
            source,
            materialize(
                new_files.union(
                    get_downloads_to_replay(new_files).select(*metadata_cols)
                ),
                "downloads",
            ),
        )
    folder = FeedFolder(source) if isinstance(source, str) else source
    new_files = discover_new_files(warehouse, folder, logged)
    to_replay = get_downloads_to_replay(new_files)
    replay_files = (
        folder.around(to_replay)
        .listing(warehouse.spark)
        .join(to_replay, DOWNLOAD_KEY, "left_semi")
    )
    return folder.open(materialize(new_files.unionByName(replay_files), "folder"))


def rewind_ledger(
    warehouse: Warehouse, new_downloads: DataFrame, label: str | None
) -> tuple[DataFrame, DataFrame | None]:
    """Return the ledger rolled back to just before the new hashed downloads, and the synced downloads to replay.

    Usually there is nothing to replay and the second result is None. Detecting this does not scan older log entries.
    """
    ledger = warehouse.table("file_ledger").read(before=label)
    log = warehouse.table(DOWNLOAD_LOG)
    if not log.exists(before=label):
        return ledger, None
    synced = log.read(before=label).dropna(subset="hash")
    is_later = is_synced_after(new_downloads.dropna(subset="hash"))
    to_replay = synced.filter(is_later).select(*new_downloads.columns)
    if to_replay.isEmpty():
        return ledger, None
    file_names = materialize(to_replay.select("file_name").distinct(), "file-names")
    baseline = (
        warehouse.table(FIRST_LEDGER)
        .read()
        .dropna(subset="hash")
        .join(file_names, "file_name", "left_semi")
    )
    prior_downloads = (
        synced.filter(~is_later)
        .join(file_names, "file_name", "left_semi")
        .select(*new_downloads.columns)
    )
    rolled_back = upsert_by_key(
        ledger,
        file_names,
        update_ledger(baseline, download_states(prior_downloads, baseline)),
    )
    return materialize(rolled_back, "ledger"), to_replay


def record_new_file_names(
    warehouse: Warehouse, downloads: DataFrame, label: str | None
) -> DataFrame:
    """Save and return the baseline ledger entry, or nulls, for each file name on its first successful download."""
    ledger = warehouse.table("file_ledger").read(before=label)
    baseline_table = warehouse.table(FIRST_LEDGER)
    file_names = downloads.dropna(subset="hash").select("file_name").distinct()
    new_file_names = file_names.join(
        baseline_table.read(before=label, like=ledger), "file_name", "left_anti"
    )
    return baseline_table.append(
        new_file_names.join(ledger, "file_name", "left"), label
    )


def write_listings(
    warehouse: Warehouse, changes: FeedChanges, label: str | None, replay: bool
) -> DataFrame:
    """Write and return the synced listings. The write is skipped if no file contained a record.

    Write the ledger only afterwards, so that a failure in between cannot make the next run skip an unsynced file.
    """
    table = warehouse.table("listings")
    current = table.read(before=label)
    if changes.versions.isEmpty():
        return apply_changes(current, None)
    synced, target = run_concurrently(
        warehouse.spark,
        lambda: apply_changes(current, changes, replay),
        lambda: table.ranged_like(current, changes.keys),
    )
    return target.replace(synced, label)


def log_downloads(
    warehouse: Warehouse, states: DataFrame, label: str | None
) -> DataFrame:
    """Log new downloads as the last step of a run. The landing time is also stored as a number for data skipping."""
    return warehouse.table(DOWNLOAD_LOG).append(
        states.withColumn("landed_micros", F.unix_micros("landed_at")), label
    )


def _check_replayable(
    to_replay: DataFrame, files: DataFrame, new_downloads: DataFrame
) -> None:
    required = to_replay.filter(
        F.col("landed_at") > new_downloads.agg(F.min("landed_at")).scalar()
    )
    if (
        missing := required.join(files, DOWNLOAD_KEY, "left_anti")
        .select("file_path")
        .first()
    ):
        raise LateFileError(
            f"A late download needs the drops after it, but the source lacks {missing.file_path}."
        )


@temporary_scratch()
def sync_drops(
    warehouse: Warehouse, source: FeedSource, job: str = "feed_sync"
) -> SyncReport:
    """Sync new drops from a download folder or feed_files rows, in time order and with a single table write.

    Reruns are idempotent: all writes are labelled with a fingerprint of the files, so rerunning the same files performs
    only the missing writes. A drop that receives a late-arriving file gets an additional summary row.
    """
    with logged_run(warehouse, job):
        files = (
            source
            if isinstance(source, DataFrame)
            else get_pending_drops(warehouse, source)
        )
        hashed = hash_downloads(files)
        label = files.agg(
            F.concat(
                F.lit("sync-"), F.hex(F.bit_xor(F.xxhash64(*DOWNLOAD_KEY, "landed_at")))
            )
        ).first()[0]
        logged = warehouse.table(DOWNLOAD_LOG).read(before=label, like=hashed)
        if warehouse.table(DOWNLOAD_LOG).exists(before=label):
            hashed = materialize(hashed, "downloads")
        pending = new_downloads = hashed.join(logged, DOWNLOAD_KEY, "left_anti")
        ledger, to_replay = rewind_ledger(warehouse, new_downloads, label)
        if replay := to_replay is not None:
            _check_replayable(to_replay, hashed, new_downloads)
            pending = new_downloads.unionByName(
                hashed.join(to_replay, DOWNLOAD_KEY, "left_semi")
            )

        states = materialize(
            download_states(deduplicate_downloads(pending), ledger), "download-states"
        )
        changes, supplies = compute_feed_changes(
            materialize(
                parse_sync_records(get_changed_files(files, states)), "records"
            ),
            states,
        )
        listings = write_listings(warehouse, changes, label, replay)

        new_states = new_downloads.drop("hash").join(
            states.select(*DOWNLOAD_KEY, "hash", "state"), DOWNLOAD_KEY, "left"
        )
        outcomes = new_states.fillna({"state": SUPERSEDED})
        summary = summarize_sync(listings, supplies, outcomes if replay else states)
        summaries, *_ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(SUMMARIES).append(summary, label),
            lambda: warehouse.table("file_ledger").replace(
                update_ledger(ledger, states), label
            ),
            lambda: record_new_file_names(warehouse, states, label),
        )
        downloads = log_downloads(warehouse, outcomes, label)
    return SyncReport(listings, summaries, downloads.filter(F.col("state") == FAILED))
