"""Select and order downloaded feed files. A drop is the batch of files that share a `landed_at` timestamp."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.operators.rows import last_per_key
from hearthline.operators.sizes import is_broadcastable
from hearthline.schemas import FEED_TYPES
from hearthline.sources.scratch import materialize

# Columns that uniquely identify a download.
DOWNLOAD_KEY = ["file_name", "file_id"]


def _type_rank() -> Column:
    return F.find_in_set("feed_type", F.lit(",".join(FEED_TYPES)))


def feed_order() -> list[Column | str]:
    """Return the sort keys for reading records: property type, file name, download id and record number."""
    return [_type_rank(), "file_name", "file_id", "record_no"]


def download_order() -> list[Column]:
    """Return the integer sort keys for syncing the downloads of one file name: by drop, then in feed order."""
    return [F.unix_micros("landed_at"), _type_rank(), F.col("file_id")]


def sync_order() -> list[Column]:
    """Return the sort keys for syncing downloads sequentially across all files."""
    landed_micros, type_rank, file_id = download_order()
    return [landed_micros, type_rank, F.col("file_name"), file_id]


def is_synced_after(downloads: DataFrame) -> Column:
    """Return whether a download log row syncs after the earliest of `downloads`. Lets scans prune earlier drops."""
    min_key = downloads.agg(F.min(F.struct(*sync_order()))).first()[0]
    if min_key is None:
        return F.lit(False)
    key_type = "struct<micros long, rank int, name string, id long>"
    is_later = F.struct(*sync_order()).cast(key_type) > F.struct(
        *map(F.lit, min_key)
    ).cast(key_type)
    return (F.col("landed_micros") >= min_key[0]) & is_later


def select_files_for_downloads(files: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the files, including content, that match a materialized table of downloads.

    If `downloads` is too large to broadcast, the join shuffles file content, so earlier drops are pruned first.
    """
    if not is_broadcastable(downloads):
        files = files.filter(
            F.col("landed_at") >= get_landing_time_bound(downloads, F.min)
        )
    return files.join(downloads, DOWNLOAD_KEY, "left_semi")


def newest_downloads(files: DataFrame) -> DataFrame:
    """Return the latest download per file name, even if it failed. Selecting it does not read file content."""
    latest = files.groupBy("file_name").agg(
        F.max(F.struct("landed_at", "file_id")).alias("newest")
    )
    return select_files_for_downloads(
        files, materialize(latest.select("file_name", "newest.*"), "newest-downloads")
    )


def deduplicate_downloads(files: DataFrame) -> DataFrame:
    """Keep only the last download of each file within a drop."""
    return last_per_key(files, ["file_name", "landed_at"], ["file_id"])


def get_landing_time_bound(
    files: DataFrame, agg_func: Callable[[Column], Column]
) -> Column:
    """Return the earliest (F.min) or latest (F.max) `landed_at` as a literal, so scans can use it for file pruning."""
    micros = files.agg(agg_func(F.unix_micros("landed_at"))).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("long"))


def get_earliest_drop(files: DataFrame) -> DataFrame:
    """Return the files with the earliest `landed_at`."""
    return files.filter(F.col("landed_at") == get_landing_time_bound(files, F.min))
