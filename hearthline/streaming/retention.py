"""Limit the streaming sync's storage by compacting expired downloads into a baseline.

The baseline is the listings table and ledger produced by only the downloads before the retention *cutoff*. Replaying
the retained downloads on it reproduces the current tables. A file that landed within the retention window is applied
in landing order, however late it arrives. A file that landed before the cutoff is quarantined instead.

A cleanup writes its cutoff first and the download log last, all under one label. If the next cleanup or batch finds
a cutoff with no matching log commit, it completes the interrupted cleanup before doing anything else.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.feeds.ledger import download_states, update_ledger
from hearthline.feeds.snapshots import RETENTION_DAYS, get_retention_cutoff
from hearthline.functions.status import SOLD
from hearthline.functions.times import epoch_micros
from hearthline.jobs.sync import DOWNLOAD_LOG, FIRST_LEDGER
from hearthline.listings.documents import FILE_SOURCE, top_level_value
from hearthline.listings.sync import apply_changes
from hearthline.operators.rows import upsert_by_key, union_all
from hearthline.schemas import SCHEMAS
from hearthline.session import run_concurrently
from hearthline.sources.layout import TableLayout
from hearthline.sources.scratch import materialize, temporary_scratch
from hearthline.sources.warehouse import Warehouse
from hearthline.streaming.archive import RECORDS, FeedArchive

log = logging.getLogger(__name__)

SYNC_STREAM_NAME = "feed-sync"

# Tables for baseline listings, cleanup cutoffs, downloads removed by cleanups, and quarantined late downloads.
BASELINE = "baseline_listings"
CUTOFFS = "archive_cutoffs"
REMOVED = "removed_downloads"
TOO_LATE = "too_late_downloads"

_CLEANUP_LABEL_PREFIX = "cleanup-"
_BASELINE_LAYOUT = TableLayout([], compact=True)
_DOWNLOAD_LOG_SCHEMA = (
    "file_id long, landed_at timestamp, file_name string, feed_type string, hash string, file_path string,"
    " state string, landed_micros long"
)


class SyncInProgressError(RuntimeError):
    """Raised when the archive cannot be cleaned up because the sync is running or was interrupted mid-batch."""


def _read_download_log(warehouse: Warehouse, before: str | None = None) -> DataFrame:
    return warehouse.table(DOWNLOAD_LOG).read(
        before, like=warehouse.spark.createDataFrame([], _DOWNLOAD_LOG_SCHEMA)
    )


def _get_last_cutoff(warehouse: Warehouse) -> int | None:
    """Return the cutoff of the most recently started cleanup, in epoch microseconds."""
    return max(
        (
            int(label.removeprefix(_CLEANUP_LABEL_PREFIX))
            for label in warehouse.table(CUTOFFS).labels()
        ),
        default=None,
    )


def baseline_listings(warehouse: Warehouse, before: str | None = None) -> DataFrame:
    """Return the listings as they were before any retained download.

    Listings created by a removed download may have different IDs than in the current table.
    """
    baseline = warehouse.table(BASELINE)
    listings = warehouse.table("listings")
    if baseline.exists(before):
        return baseline.read(before).select(*SCHEMAS["listings"].names)
    return (
        listings.seed()
        if warehouse.table(DOWNLOAD_LOG).exists(before)
        else listings.read()
    )


def _get_baseline_entries(warehouse: Warehouse, before: str | None = None) -> DataFrame:
    """Return the baseline ledger, with null placeholder entries for files first seen in retained downloads."""
    ledger = warehouse.table("file_ledger").read()
    initial_entries = warehouse.table(FIRST_LEDGER).read(before, like=ledger)
    return upsert_by_key(ledger, initial_entries.select("file_name"), initial_entries)


def get_baseline_ledger(warehouse: Warehouse) -> DataFrame:
    """Return the ledger as it was before any retained download."""
    return _get_baseline_entries(warehouse).dropna(subset="hash")


def initialize_baseline(warehouse: Warehouse, label: str) -> None:
    """Snapshot the listings before the first batch, unless they are just the seed data, which stays available."""
    listings = warehouse.table("listings")
    log_labels = warehouse.table(DOWNLOAD_LOG).labels()
    if not any(
        log_label.startswith(SYNC_STREAM_NAME) for log_label in log_labels
    ) and set(listings.labels()) - {label}:
        warehouse.table(BASELINE, _BASELINE_LAYOUT).replace(
            listings.read(before=label), label
        )


def rebuild_listings_from_baseline(warehouse: Warehouse) -> DataFrame:
    """Replay the retained downloads on the baseline, producing listings that reflect only feed changes."""
    states = download_states(
        _read_download_log(warehouse).drop("state"), get_baseline_ledger(warehouse)
    )
    changes = FeedArchive(warehouse).changes(materialize(states, "download-states"))
    return apply_changes(baseline_listings(warehouse), changes).select(
        *SCHEMAS["listings"].names
    )


def quarantine_late_downloads(
    warehouse: Warehouse, downloads: DataFrame, label: str
) -> DataFrame:
    """Append hashed downloads that landed before the cutoff to too_late_downloads, and return the rest."""
    if (cutoff := _get_last_cutoff(warehouse)) is None:
        return downloads
    is_too_late = F.unix_micros("landed_at") < cutoff
    if late_count := downloads.filter(is_too_late).count():
        warehouse.table(TOO_LATE).append(downloads.filter(is_too_late), label)
        log.warning(
            "%d files landed before the archive's cutoff and are not applied; see %s.",
            late_count,
            TOO_LATE,
        )
    return downloads.filter(~is_too_late)


@temporary_scratch()
def _run_cleanup(warehouse: Warehouse, cutoff: int) -> DataFrame:
    """Run or resume the cleanup for the given cutoff, and return the removed downloads."""
    spark = warehouse.spark
    label = f"{_CLEANUP_LABEL_PREFIX}{cutoff}"
    is_expired = F.col("landed_micros") < cutoff
    cutoff_df = spark.range(1, numPartitions=1).select(
        F.timestamp_micros(F.lit(cutoff)).alias("cutoff")
    )
    warehouse.table(CUTOFFS).append(cutoff_df, label)

    archive = FeedArchive(warehouse, label)
    download_log = _read_download_log(warehouse, label)
    listings = baseline_listings(warehouse, label)
    ledger = _get_baseline_entries(warehouse, label)
    # Recompute download states, since a late file may have changed them after they were logged.
    expired = download_log.filter(is_expired).drop("state", "landed_micros")
    states = materialize(download_states(expired, ledger), "download-states")
    baseline = warehouse.table(BASELINE, _BASELINE_LAYOUT)
    removed, *_ = run_concurrently(
        spark,
        lambda: warehouse.table(REMOVED).append(
            archive.with_record_counts(states), label
        ),
        lambda: baseline.replace(
            apply_changes(listings, archive.changes(states)), label
        ),
        lambda: warehouse.table(FIRST_LEDGER).replace(
            update_ledger(ledger, states), label
        ),
        lambda: archive.keep_only(download_log.filter(~is_expired)),
    )
    warehouse.table(DOWNLOAD_LOG).replace(download_log.filter(~is_expired), label)
    return removed


def advance_cutoff(
    warehouse: Warehouse, new_cutoff: datetime | None = None
) -> list[DataFrame]:
    """Resume any interrupted cleanup, then run a new one if `new_cutoff` is later than the current cutoff.

    Returns one DataFrame of removed downloads per cleanup.
    """
    last_cutoff = _get_last_cutoff(warehouse)
    pending_cutoffs = []
    if (
        last_cutoff is not None
        and f"{_CLEANUP_LABEL_PREFIX}{last_cutoff}"
        not in warehouse.table(DOWNLOAD_LOG).labels()
    ):
        pending_cutoffs.append(last_cutoff)
    if new_cutoff is not None and (
        last_cutoff is None or epoch_micros(new_cutoff) > last_cutoff
    ):
        pending_cutoffs.append(epoch_micros(new_cutoff))
    return [_run_cleanup(warehouse, cutoff) for cutoff in pending_cutoffs]


def _check_sync_idle(warehouse: Warehouse) -> None:
    if any(
        query.name == warehouse.checkpoint(SYNC_STREAM_NAME)
        for query in warehouse.spark.streams.active
    ):
        raise SyncInProgressError("Stop the sync first, or have it clean up by itself.")
    started = {
        label
        for name in (RECORDS, FIRST_LEDGER, BASELINE, TOO_LATE)
        for label in warehouse.table(name).labels()
    }
    if any(
        label.startswith(SYNC_STREAM_NAME)
        for label in started - set(warehouse.table(DOWNLOAD_LOG).labels())
    ):
        raise SyncInProgressError(
            "The sync has stopped within a batch. Run it again first."
        )


def _build_cleanup_report(
    warehouse: Warehouse, removed_dfs: list[DataFrame]
) -> DataFrame:
    def aggregate_by_file(downloads: DataFrame, outcome: str) -> DataFrame:
        agg_exprs = F.count("*").alias(f"files_{outcome}"), F.sum("records").alias(
            f"records_{outcome}"
        )
        return downloads.groupBy("file_name").agg(*agg_exprs)

    def count_unsold_by_file(listings: DataFrame, count_col: str) -> DataFrame:
        unsold = listings.filter(~F.col("listingstatus").eqNullSafe(SOLD))
        return unsold.groupBy(top_level_value(FILE_SOURCE).alias("file_name")).agg(
            F.count("*").alias(count_col)
        )

    retained = FeedArchive(warehouse).with_record_counts(
        _read_download_log(warehouse).drop("landed_micros")
    )
    report = (
        aggregate_by_file(union_all([retained.limit(0), *removed_dfs]), "removed")
        .join(aggregate_by_file(retained, "kept"), "file_name", "full")
        .join(
            get_baseline_ledger(warehouse).select(
                "file_name", F.col("hash").alias("baseline_hash")
            ),
            "file_name",
            "full",
        )
        .join(
            count_unsold_by_file(baseline_listings(warehouse), "baseline_live"),
            "file_name",
            "left",
        )
        .join(
            count_unsold_by_file(warehouse.table("listings").read(), "current_live"),
            "file_name",
            "left",
        )
    )
    count_cols = [
        f"{metric}_{outcome}"
        for metric in ("files", "records")
        for outcome in ("removed", "kept")
    ]
    return report.select(
        "file_name", *count_cols, "baseline_hash", "baseline_live", "current_live"
    ).fillna(0)


def compact_archive(
    warehouse: Warehouse, run_at: datetime, keep_days: int = RETENTION_DAYS
) -> DataFrame:
    """Compact downloads that landed more than `keep_days` before `run_at` into the baseline, and remove them.

    Removed downloads are recorded in removed_downloads. The listings and ledger are unchanged. Returns one row per
    file name with the counts of downloads and records this run removed and kept, the baseline hash, and the baseline
    and current counts of unsold listings. The cutoff never moves backwards, so repeating a cleanup removes nothing.
    """
    _check_sync_idle(warehouse)
    return _build_cleanup_report(
        warehouse, advance_cutoff(warehouse, get_retention_cutoff(run_at, keep_days))
    )
