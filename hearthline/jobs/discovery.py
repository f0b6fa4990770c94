"""Incrementally discover new files in a download folder without relisting old ones.

A drop folder is marked as *settled* once it has been idle for QUIET_PERIOD and all its files have been processed. Its
modification time (mtime) is checkpointed in the warehouse, and later runs skip the folder while the mtime is unchanged.
A late-arriving file updates the mtime and triggers a rescan regardless of the folder's age. Overwriting a file in place
does not, so files must not be overwritten after the quiet period.
"""

import time
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.feeds.downloads import DOWNLOAD_KEY
from hearthline.sources.files import FileEntry, children, parent_folder
from hearthline.sources.folders import FeedFolder
from hearthline.sources.scratch import materialize
from hearthline.sources.warehouse import Warehouse

SETTLED_FOLDERS_TABLE = "settled_folders"
QUIET_PERIOD = timedelta(hours=2)

# File systems that update a folder's mtime when a file is added. On others, folders are never marked as settled.
DIRECTORY_MTIME_SCHEMES = ("file:", "hdfs:", "webhdfs:")


def _is_idle_leaf_folder(
    warehouse: Warehouse, entry: FileEntry, cutoff_ms: int
) -> bool:
    """Return whether the entry is an idle folder with a reliable mtime and no subfolders that could hide new files."""
    is_idle = (
        entry.is_folder
        and entry.path.startswith(DIRECTORY_MTIME_SCHEMES)
        and entry.millis < cutoff_ms
    )
    return is_idle and not any(
        child.is_folder for child in children(warehouse.spark, entry.path)
    )


def discover_new_files(
    warehouse: Warehouse, folder: FeedFolder, processed: DataFrame | None
) -> DataFrame:
    """List the folder's files that are not among the `processed` downloads, which must be durably stored.

    `processed` must have a `landed_micros` column, used to skip drops before the oldest unsettled folder in its scan.
    """
    spark = warehouse.spark
    checkpoints = warehouse.table(SETTLED_FOLDERS_TABLE)
    checkpointed = (
        {FileEntry(path, True, millis) for path, millis in checkpoints.read().collect()}
        if checkpoints.exists()
        else set()
    )
    entries = set(folder.entries(spark))
    settled = entries & checkpointed
    unsettled = entries - checkpointed
    listed_files = materialize(folder.within(unsettled).listing(spark), "folder")
    if processed is None:
        return listed_files
    min_landed_micros = listed_files.agg(F.min(F.unix_micros("landed_at"))).first()[0]
    new_files = listed_files.join(
        processed.filter(F.col("landed_micros") >= min_landed_micros),
        DOWNLOAD_KEY,
        "left_anti",
    )
    new_files = materialize(new_files.select(*listed_files.columns), "folder")

    cutoff_ms = int((time.time() - QUIET_PERIOD.total_seconds()) * 1_000)
    active_files = new_files.union(
        listed_files.filter(F.unix_millis("modificationTime") >= cutoff_ms)
    )
    active_folders = {
        path
        for path, in active_files.select(parent_folder(F.col("file_path")))
        .distinct()
        .collect()
    }
    if idle := {
        entry
        for entry in unsettled
        if entry.path not in active_folders
        and _is_idle_leaf_folder(warehouse, entry, cutoff_ms)
    }:
        paths, _, millis = zip(*(settled | idle))
        checkpoints.replace(
            spark.createDataFrame(pa.table({"path": paths, "millis": millis})).coalesce(
                1
            )
        )
    return new_files
