"""The file ledger, which stores the hash of each file's last synced version so that unchanged files are skipped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.feeds.downloads import select_files_for_downloads, download_order
from hearthline.functions.ordering import descending_int_key
from hearthline.operators.joins import salted_join
from hearthline.operators.rows import first_per_key, last_per_key, upsert_by_key
from hearthline.operators.sizes import is_expensive_to_recompute
from hearthline.operators.windows import add_lag_column
from hearthline.sources.scratch import materialize

FAILED = "failed"
SKIPPED = "skipped"
PROCESSED = "processed"

# State of a download whose file was downloaded again in the same drop.
SUPERSEDED = "superseded"


def with_hash(files: DataFrame) -> DataFrame:
    """Add a `hash` column if it is missing: the MD5 of the content, or null for a failed download."""
    return (
        files if "hash" in files.columns else files.withColumn("hash", F.md5("content"))
    )


def hash_downloads(files: DataFrame) -> DataFrame:
    """Return the downloads with their content replaced by its `hash`.

    Downloads that were not read from a directory get a synthetic `file_path` that identifies their source row.
    """
    synthetic_path = F.concat_ws("/", F.lit("feed_files"), "file_id", "file_name")
    path = F.col("file_path") if "file_path" in files.columns else synthetic_path
    return with_hash(files).select(
        "file_id",
        "landed_at",
        "file_name",
        "feed_type",
        "hash",
        path.alias("file_path"),
    )


def download_states(downloads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add the `state` that a sequential sync would assign to each hashed download: failed, skipped or processed.

    After a download is skipped or processed, the ledger holds its hash. Each download is therefore compared with the
    file's previous successful download, and only the first is compared with the ledger.
    """
    source_df = (
        materialize(downloads, "downloads")
        if is_expensive_to_recompute(downloads)
        else downloads
    )
    flagged = source_df.withColumn("failed", F.isnull("hash"))
    lagged = add_lag_column(
        flagged, ["file_name", "failed"], download_order(), "hash", "previous_hash"
    )
    ledger_hashes = ledger.select("file_name", F.col("hash").alias("known_hash"))
    is_unchanged = F.col("hash") == F.coalesce("previous_hash", "known_hash")
    state = (
        F.when(F.col("failed"), FAILED)
        .when(is_unchanged, SKIPPED)
        .otherwise(PROCESSED)
        .alias("state")
    )
    return salted_join(
        lagged, ledger_hashes, ["file_name"], spread_by="file_id"
    ).select(*downloads.columns, state)


def get_changed_files(files: DataFrame, states: DataFrame) -> DataFrame:
    """Return the files, including content, whose downloads need to be processed."""
    return select_files_for_downloads(files, states.filter(F.col("state") == PROCESSED))


def compare_with_ledger(ledger: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the updated ledger, given at most one hashed download per file name.

    `state` classifies each entry as new, changed, unchanged, or not_seen if there is no download.
    """
    incoming = downloads.select(
        "file_name", F.struct("hash", "landed_at", "file_path").alias("seen")
    )
    is_changed = F.isnotnull("seen") & ~F.equal_null("seen.hash", "hash")
    state = (
        F.when(F.isnull("seen"), "not_seen")
        .when(F.isnull("hash"), "new")
        .when(is_changed, "changed")
    )
    source_cols = {
        "hash": "seen.hash",
        "processed_at": "seen.landed_at",
        "file_path": "seen.file_path",
    }
    return ledger.join(incoming, "file_name", "full").select(
        "file_name",
        *(
            F.when(is_changed, F.col(source)).otherwise(F.col(name)).alias(name)
            for name, source in source_cols.items()
        ),
        state.otherwise("unchanged").alias("state"),
    )


def update_ledger(ledger: DataFrame, states: DataFrame) -> DataFrame:
    """Upsert the last processed download of each file name into the ledger."""
    latest = last_per_key(
        states.filter(F.col("state") == PROCESSED), ["file_name"], download_order()
    )
    entries = latest.withColumnRenamed("landed_at", "processed_at").select(
        *ledger.columns
    )
    return upsert_by_key(ledger, entries.select("file_name"), entries)


def get_earliest_successful_downloads(files: DataFrame) -> DataFrame:
    """Return the earliest successful download per file name, with its hash. The highest `file_id` breaks ties."""
    successful = hash_downloads(files).filter(F.isnotnull("hash"))
    return first_per_key(
        successful, ["file_name"], ["landed_at", descending_int_key("file_id")]
    )
