"""Archive of keyed records from every feed file version seen by the streaming sync, deduplicated by content.

A stream cannot re-read a file, yet a late file may require replaying the files that follow it. A small index maps each
(file name, hash) pair to the download it is archived under and the batch that wrote it. Reads use this to prune at
three levels: directories by batch, Parquet pages by download, and row groups by listing key.
The `fields` column accounts for nearly all of the data, so it is read last and only for the records being applied.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.feeds.downloads import (
    DOWNLOAD_KEY,
    select_files_for_downloads,
    download_order,
    feed_order,
)
from hearthline.feeds.ledger import PROCESSED
from hearthline.feeds.records import parse_keyed_records
from hearthline.listings.sync import FeedChanges, file_versions
from hearthline.operators.fetch import key_filter
from hearthline.operators.joins import prefilter_for_join, salted_join
from hearthline.operators.rows import first_per_key, last_per_key
from hearthline.sources.layout import TableLayout
from hearthline.sources.scratch import materialize
from hearthline.sources.warehouse import Warehouse

RECORDS = "synced_records"
CONTENTS = "synced_contents"

# Key columns for a file's content and for its archived copy.
CONTENT_KEY = ["file_name", "hash"]
_COPY_KEY = ["file_name", "copy_id"]

_LAYOUT = TableLayout(
    ["file_id", "record_no"], bloom=["listing_key"], ranged=False, compact=True
)
_RECORD_SCHEMA = "file_name string, file_id long, record_no long, listing_key string, fields map<string, string>"
_ENTRY_SCHEMA = (
    "file_name string, hash string, copy_id long, records long, batch string"
)


def _deduplicate_downloads(downloads: DataFrame) -> DataFrame:
    """Return the earliest download for each content key."""
    earliest = first_per_key(
        downloads.dropna(subset="hash"), CONTENT_KEY, download_order()
    )
    return earliest.select(*CONTENT_KEY, "file_id", "landed_at")


def _get_latest_record_changes(
    records: DataFrame, latest_refs: DataFrame, versions: DataFrame
) -> FeedChanges:
    """Build changes from the latest record per key, as identified by the materialized `latest_refs`."""
    record_refs = latest_refs.drop("listing_key")
    join_keys = [*_COPY_KEY, "record_no"]
    latest_records = prefilter_for_join(records, record_refs, join_keys).join(
        record_refs, join_keys
    )
    return FeedChanges(latest_records, versions, latest_refs.select("listing_key"))


class FeedArchive:
    """A run's view of the archive: the snapshot before the run's label, plus the records the run has added."""

    def __init__(self, warehouse: Warehouse, label: str | None = None):
        self.label = label
        self._records = warehouse.table(RECORDS, _LAYOUT)
        self._contents = warehouse.table(CONTENTS)
        self._added = warehouse.spark.createDataFrame([], _RECORD_SCHEMA).limit(0)
        self.index = self._contents.read(
            before=label, like=warehouse.spark.createDataFrame([], _ENTRY_SCHEMA)
        )

    def add(self, files: DataFrame, downloads: DataFrame) -> None:
        """Parse and archive materialized, hashed downloads, skipping content that is already archived."""
        new_copies = _deduplicate_downloads(downloads).join(
            self.index, CONTENT_KEY, "left_anti"
        )
        parsed = parse_keyed_records(select_files_for_downloads(files, new_copies))
        self._added = self._records.append(parsed.to(self._added.schema), self.label)
        counts = new_copies.join(
            self._added.groupBy(*DOWNLOAD_KEY).count(), DOWNLOAD_KEY, "left"
        )
        entries = counts.select(
            *CONTENT_KEY, "file_id", F.zeroifnull("count"), F.lit(self.label)
        ).toDF(*self.index.columns)
        self.index = self.index.union(self._contents.append(entries, self.label))

    def keep_only(self, downloads: DataFrame) -> None:
        """Rewrite the archive with only these downloads' content, re-keyed to the earliest download containing it."""
        copies = materialize(
            self.index.join(_deduplicate_downloads(downloads), CONTENT_KEY), "downloads"
        )
        retained = salted_join(
            self._scan(copies),
            copies.select(*_COPY_KEY, "file_id"),
            _COPY_KEY,
            "record_no",
            "inner",
        )
        self._records.replace(retained.select(*self._added.columns), self.label)
        entries = copies.select(*CONTENT_KEY, "file_id", "records", F.lit(self.label))
        self._contents.replace(entries.toDF(*self.index.columns), self.label)

    def with_record_counts(self, downloads: DataFrame) -> DataFrame:
        """Add a `records` column with each hashed download's keyed record count. Reads only the index."""
        with_counts = salted_join(
            downloads,
            self.index.select(*CONTENT_KEY, "records"),
            CONTENT_KEY,
            "file_id",
        )
        return with_counts.fillna({"records": 0})

    def _scan(self, entries: DataFrame) -> DataFrame:
        """Read this run's new records plus older records for the given index entries. May include some extra rows."""
        records = self._added
        prior_entries = entries.filter(~F.col("batch").eqNullSafe(self.label))
        if self._records.exists(before=self.label):
            if batches := {
                batch for batch, in prior_entries.select("batch").distinct().collect()
            }:
                file_filter = key_filter(
                    prior_entries.select(F.col("copy_id").alias("file_id"))
                )
                records = records.union(
                    self._records.read(before=self.label, appends=batches).filter(
                        file_filter
                    )
                )
        return records.withColumnRenamed("file_id", "copy_id")

    def changes(self, states: DataFrame, late: DataFrame | None = None) -> FeedChanges:
        """Compute the listing changes from syncing the downloads in `states`.

        Pass `late` downloads when all the others have already been synced. Changes are then limited to keys found in
        the late or subsequent versions of those files, and to listings sourced from those files.
        """
        processed = states.filter(F.col("state") == PROCESSED).select(
            *CONTENT_KEY, "file_id", "feed_type", "landed_at"
        )
        archived = salted_join(
            processed, self.index.filter("records > 0"), CONTENT_KEY, "file_id", "inner"
        )
        versions = file_versions(archived, states)
        records = self._scan(versions)

        def get_latest_refs(record_keys: DataFrame) -> DataFrame:
            record_refs = salted_join(
                record_keys, versions.drop("hash"), _COPY_KEY, "record_no", "inner"
            )
            return materialize(
                last_per_key(
                    record_refs, ["listing_key"], ["landed_at", *feed_order()]
                ),
                "supplies",
            )

        if late is None:
            return _get_latest_record_changes(
                records, get_latest_refs(records.drop("fields")), versions
            )

        affected_versions = materialize(
            versions.join(late, "file_name", "left_semi"), "file-versions"
        )
        copies = affected_versions.select(*_COPY_KEY).distinct()
        file_records = salted_join(
            self._scan(affected_versions).drop("fields"),
            copies,
            _COPY_KEY,
            "record_no",
            "left_semi",
        )
        keys = materialize(
            file_records.select("listing_key").distinct(), "affected-keys"
        )
        is_affected = key_filter(keys)
        salt = F.struct("copy_id", "record_no")
        record_keys = salted_join(
            records.drop("fields").filter(is_affected),
            keys,
            ["listing_key"],
            salt,
            "left_semi",
        )
        latest_refs = get_latest_refs(record_keys)
        return _get_latest_record_changes(
            self._scan(latest_refs).filter(is_affected), latest_refs, affected_versions
        )
