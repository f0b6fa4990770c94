"""Read a folder of downloaded feed files as feed_files rows, with consistent results regardless of file size.

Files are named `idx_<type>.txt` or `idx_<type>_<board>.txt`; other files are ignored. Each feed drop is stored in
a subfolder named after its UTC timestamp, such as `20250414T010000`. A file outside such a folder is assigned to the
drop for the hour it was last modified. Empty files have empty content; unreadable files count as failed downloads.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Callable, Iterable, Iterator
from datetime import timedelta
from hashlib import md5
from itertools import accumulate, groupby
from typing import NamedTuple, Self

import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.times import period_start
from hearthline.schemas import FEED_TYPES
from hearthline.session import map_concurrently
from hearthline.sources.files import (
    FileEntry,
    children,
    list_input_files,
    literal_path,
    glob_entries,
    get_modification_times_ms,
    parent_folder,
    normalize_file_uri,
)
from hearthline.sources.scratch import materialize

LARGE_FILE_BYTES = 32 * 2**20
EMPTY_FILE_HASH = md5(b"").hexdigest()

_DROP_NAME_PATTERN = "[0-9]{8}T[0-9]{6}"
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_FEED_GLOB_OPTIONS = {
    "pathGlobFilter": "idx_{" + ",".join(FEED_TYPES).lower() + "}{.txt,_*.txt}",
    "recursiveFileLookup": True,
}
_IGNORE_BAD_FILES_OPTIONS = {"ignoreCorruptFiles": True, "ignoreMissingFiles": True}


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], bytes]]:
    """Yield ((path, length), chunk) pairs, where each chunk concatenates consecutive lines of one file."""
    for batch in batches:
        offsets = [0, *pc.run_end_encode(batch["path"]).run_ends.to_pylist()]
        for offset, chunk in zip(
            offsets,
            pc.binary_join(pa.ListArray.from_arrays(offsets, batch["line"]), b""),
        ):
            yield (
                batch["path"][offset].as_py(),
                batch["length"][offset].as_py(),
            ), chunk.as_py()


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the MD5 hash of each file whose lines add up to its size. Partially read files are omitted.

    Spark's reader strips a leading byte order mark (BOM) and does not report whether the file ends with a newline.
    Both are inferred from the difference between the file size and the number of bytes read.
    """
    for (path, file_size), chunks in groupby(
        _iter_file_chunks(batches), key=lambda entry: entry[0]
    ):
        digests = {False: md5(), True: md5(BOM_UTF8)}
        pending_newline = b""
        bytes_read = 0
        for _, chunk in chunks:
            for digest in digests.values():
                digest.update(pending_newline + chunk[:-1])
            pending_newline = b"\n"
            bytes_read = bytes_read + len(chunk)
        for has_bom, digest in digests.items():
            if (
                trailing_newlines := file_size
                - has_bom * len(BOM_UTF8)
                - bytes_read
                + 1
            ) in (0, 1):
                digest.update(b"\n" * trailing_newlines)
                yield pa.record_batch(
                    {
                        "file_path": [path],
                        "hash": [digest.hexdigest()],
                        "marked": [has_bom],
                    }
                )


def _hash_large_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return (file_path, hash, marked) for each readable file. A single task streams each file in small chunks."""
    no_split_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            no_split_session.conf.set(key, value)
    no_split_session.conf.set("spark.sql.files.maxPartitionBytes", 2**42)
    no_split_session.conf.set("spark.sql.files.openCostInBytes", 2**42)
    lines = no_split_session.read.options(**_IGNORE_BAD_FILES_OPTIONS).text(
        [*map(literal_path, paths)], lineSep="\n"
    )
    with_metadata = lines.select(
        normalize_file_uri(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_size").alias("length"),
        F.concat("value", F.lit("\n")).cast("binary").alias("line"),
    )
    return materialize(
        with_metadata.mapInArrow(
            _hash_lines, "file_path string, hash string, marked boolean"
        ),
        "hashes",
    )


class FeedFolder(NamedTuple):
    """A feed download folder. Files larger than `large_bytes` are never fully loaded into a task's memory."""

    path: str
    large_bytes: int = LARGE_FILE_BYTES
    parts: tuple[str, ...] | None = (
        None  # If set, only these files and subfolders are scanned.
    )

    def _scan(self, spark: SparkSession) -> DataFrame:
        reader = (
            spark.read.format("binaryFile")
            .schema(_FILE_SCHEMA)
            .options(**_FEED_GLOB_OPTIONS, **_IGNORE_BAD_FILES_OPTIONS)
        )
        return reader.load(
            self.path if self.parts is None else [*map(literal_path, self.parts)]
        )

    def entries(self, spark: SparkSession) -> Iterator[FileEntry]:
        """Yield the drop folders, without listing their contents, and any files outside them."""
        if not (pending := glob_entries(spark, self.path)):
            raise FileNotFoundError(f"There is no download folder at {self.path}.")
        while pending:
            entry = pending.pop()
            if entry.is_folder and not re.fullmatch(_DROP_NAME_PATTERN, entry.name):
                pending += children(spark, entry.path)
            else:
                yield entry

    def within(self, entries: Iterable[FileEntry]) -> Self:
        """Return a copy restricted to the given entries."""
        return self._replace(parts=tuple(entry.path for entry in entries))

    def around(self, downloads: DataFrame) -> Self:
        """Return a copy restricted to the subfolders that contain any `file_path` in `downloads`."""
        parents = {
            path
            for path, in downloads.select(parent_folder(F.col("file_path")))
            .distinct()
            .collect()
        }
        ancestors = {
            folder
            for path in parents
            for folder in accumulate(path.split("/"), "{}/{}".format)
        }
        return self.within(
            entry
            for entry in self.entries(downloads.sparkSession)
            if (
                entry.path in ancestors
                if entry.is_folder
                else entry.path.rpartition("/")[0] in parents
            )
        )

    def arrivals(self, spark: SparkSession) -> DataFrame:
        """Stream new file paths. Only new paths trigger a micro-batch, so every drop must land in a new subfolder."""
        reader = (
            spark.readStream.format("binaryFile")
            .schema(_FILE_SCHEMA)
            .options(**_FEED_GLOB_OPTIONS, **_IGNORE_BAD_FILES_OPTIONS)
        )
        return reader.load(self.path).select("path")

    def listing(self, spark: SparkSession) -> DataFrame:
        """List file metadata: the feed_files columns except `content`, plus `file_path`, `length` and `modificationTime`."""
        scan = self._scan(spark).drop("content")
        # Spark includes empty files in its file listing, but scans return no rows for them.
        empty_paths = [
            row.path
            for row in list_input_files(scan).join(scan, "path", "left_anti").collect()
        ]
        empty_metadata = {
            "path": pa.array(empty_paths, pa.string()),
            "millis": pa.array(
                get_modification_times_ms(spark, empty_paths), pa.int64()
            ),
        }
        empty_files = spark.createDataFrame(pa.table(empty_metadata)).select(
            "path", F.timestamp_millis("millis"), F.lit(0)
        )

        file_name = F.substring_index("path", "/", -1)
        drop_name = F.regexp_extract("path", f"/({_DROP_NAME_PATTERN})/[^/]+$", 1)
        drop_timestamp = F.try_to_timestamp(
            F.concat(drop_name, F.lit("Z")), F.lit("yyyyMMdd'T'HHmmssX")
        )
        return scan.union(empty_files).select(
            F.xxhash64("path", "modificationTime", "length").alias("file_id"),
            F.coalesce(
                drop_timestamp,
                period_start(F.col("modificationTime"), timedelta(hours=1)),
            ).alias("landed_at"),
            file_name.alias("file_name"),
            F.upper(F.regexp_extract(file_name, "^idx_([a-z]+)", 1)).alias("feed_type"),
            F.col("path").alias("file_path"),
            "length",
            "modificationTime",
        )

    def read(
        self,
        spark: SparkSession,
        file_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read all files, or only those that `file_filter` selects from the file listing."""
        return self.open(
            materialize(
                (
                    file_filter(self.listing(spark))
                    if file_filter
                    else self.listing(spark)
                ),
                "folder",
            )
        )

    def open(self, file_listing: DataFrame) -> DataFrame:
        """Load a materialized file listing as feed_files rows, with `file_path` and `hash` (null if unreadable).

        Large files have a `large_path` instead of content and are read in parallel when parsed. `marked` indicates
        that a large file starts with a byte order mark.
        """
        spark = file_listing.sparkSession
        is_large = F.col("length") > self.large_bytes
        min_mtime_micros, large_paths = file_listing.agg(
            F.min(F.unix_micros("modificationTime")),
            F.collect_list(F.when(is_large, F.col("file_path"))),
        ).first()
        is_recent = F.col("modificationTime") >= F.timestamp_micros(
            F.lit(min_mtime_micros).cast("long")
        )
        small_files = (
            self.around(file_listing)._scan(spark).filter(is_recent & ~is_large)
        )
        contents = small_files.select(
            F.col("path").alias("file_path"), F.md5("content").alias("hash"), "content"
        )

        hashes = contents.select("file_path", "hash", F.lit(False).alias("marked"))
        joined = file_listing.join(
            (
                hashes.union(_hash_large_files(spark, large_paths))
                if large_paths
                else hashes
            ),
            "file_path",
            "left",
        )
        is_empty = F.col("length") == 0
        hashed_files = materialize(
            joined.withColumn(
                "hash", F.when(is_empty, EMPTY_FILE_HASH).otherwise(F.col("hash"))
            ),
            "folder",
        )

        # Fail if a file changed after it was hashed; otherwise the ledger would record a version that was never synced.
        verified_content = F.coalesce(
            "content",
            F.raise_error(
                F.concat("file_path", F.lit(" changed while it was being read."))
            ),
        )
        is_readable = F.isnotnull("hash")
        return hashed_files.join(contents, ["file_path", "hash"], "left").select(
            "file_id",
            "landed_at",
            "file_name",
            "feed_type",
            F.when(is_empty, F.lit(b""))
            .when(is_readable & ~is_large, verified_content)
            .alias("content"),
            "file_path",
            F.when(is_readable & is_large, F.col("file_path")).alias("large_path"),
            "marked",
            "hash",
        )


FeedSource = DataFrame | FeedFolder | str


def read_feed_folder(
    spark: SparkSession, folder: str, large_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Read all feed files under a folder. See `FeedFolder.open` for the output columns."""
    return FeedFolder(folder, large_bytes).read(spark)


def resolve_feed_files(
    spark: SparkSession,
    source: FeedSource,
    file_filter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return feed_files rows from a DataFrame or download folder. `file_filter` must not depend on file content."""
    if isinstance(source, DataFrame):
        return file_filter(source) if file_filter else source
    return (FeedFolder(source) if isinstance(source, str) else source).read(
        spark, file_filter
    )


def with_read_errors(files: DataFrame) -> DataFrame:
    """Retry reading each non-null `unreadable_path` and add the file system's error message as `error`."""
    spark = files.sparkSession

    def get_read_error(path: str) -> str:
        try:
            spark.read.text(literal_path(path)).count()
        except Py4JJavaError as exc:
            cause = exc.java_exception
            while cause.getCause():
                cause = cause.getCause()
            return cause.toString()
        except PySparkException as exc:
            return str(exc).partition("\n")[0]
        return "The file could not be read at first, but can be now."

    paths = [
        row[0] for row in files.select("unreadable_path").dropna().distinct().collect()
    ]
    errors = {
        "unreadable_path": paths,
        "error": map_concurrently(spark, get_read_error, paths),
    }
    error_table = pa.table(
        {name: pa.array(values, pa.string()) for name, values in errors.items()}
    )
    return files.join(
        spark.createDataFrame(error_table), "unreadable_path", "left"
    ).drop("unreadable_path")
