"""Sync the listings table with feed files, each of which is a full snapshot of its own listings.

Multiple drops are applied in a single pass, with the same result as applying them sequentially. Each listing is
upserted from its latest record. If that record's file has a later version, the listing was missing from it and is
marked sold as of that version. A listing with no incoming record is marked sold by its source file's first version.
A file without keyed records is more likely corrupt than sold out, so it does not count as a version.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.feeds.downloads import DOWNLOAD_KEY, download_order, feed_order
from hearthline.feeds.ledger import FAILED, PROCESSED, SKIPPED
from hearthline.feeds.records import parse_keyed_records
from hearthline.functions.ordering import descending_int_key
from hearthline.functions.text import null_as_false
from hearthline.functions.times import format_utc
from hearthline.listings.changes import (
    CREATED,
    MARKED_SOLD,
    UNTOUCHED,
    UPDATED,
    is_unsold,
    mark_sold,
    build_new_listings,
    update_listings,
)
from hearthline.listings.documents import (
    FILE_SOURCE,
    SOLD_AT,
    DocumentLayout,
    to_listings,
    top_level_value,
)
from hearthline.operators.fetch import prefilter_by_keys, split_by_keys
from hearthline.operators.joins import prefilter_for_join, salted_join
from hearthline.operators.rows import filter_new_keys, last_per_key
from hearthline.operators.windows import add_lag_column
from hearthline.sources.scratch import materialize

# Columns that identify a download and determine its sync order.
FILE_VERSION_COLUMNS = [*DOWNLOAD_KEY, "feed_type", "landed_at"]


class FeedChanges(NamedTuple):
    """The change set extracted from the changed files of one or more drops."""

    last_records: DataFrame  # Latest record per key, with `replaced_at`, the time its file was superseded.
    versions: DataFrame  # Downloads with keyed records. Listings missing from these are marked sold.
    keys: DataFrame  # The keys of `last_records`, read from a materialized table.


def parse_sync_records(files: DataFrame, *extra_fields: str) -> DataFrame:
    """Parse files into keyed records with the columns required for a sync, plus one for each of `extra_fields`."""
    status = F.col("status").alias("listingstatus")
    records = parse_keyed_records(files, ["STATUS", *extra_fields])
    return records.select(
        *FILE_VERSION_COLUMNS,
        "record_no",
        "listing_key",
        status,
        "fields",
        *map(str.lower, extra_fields),
    )


def file_versions(downloads: DataFrame, states: DataFrame) -> DataFrame:
    """Materialize the downloads in `states` that have keyed records, adding the next version's time as `replaced_at`."""
    descending_order = [descending_int_key(key) for key in download_order()]
    versions = add_lag_column(
        downloads,
        ["file_name"],
        descending_order,
        "landed_at",
        "replaced_at",
        keys_like=states,
    )
    return materialize(versions, "file-versions")


def compute_feed_changes(
    records: DataFrame, states: DataFrame
) -> tuple[FeedChanges, DataFrame]:
    """Return the change set for materialized sync records, and their upserts: the latest record per key and drop.

    Deduplication runs on a narrow projection that excludes `fields`.
    """
    versions = file_versions(records.select(*FILE_VERSION_COLUMNS).distinct(), states)
    record_key = [*DOWNLOAD_KEY, "record_no"]
    projected = salted_join(
        records.drop("fields"),
        versions.select(*DOWNLOAD_KEY, "replaced_at"),
        DOWNLOAD_KEY,
        "record_no",
    )
    latest_per_drop = last_per_key(
        projected, ["listing_key", "landed_at"], feed_order()
    )
    is_final = F.col("landed_at") == F.max("landed_at").over(
        Window.partitionBy("listing_key")
    )
    upserts = materialize(latest_per_drop.withColumn("final", is_final), "supplies")
    final_upserts = upserts.filter("final")
    latest_record_keys = final_upserts.select(*record_key, "replaced_at")
    last_records = prefilter_for_join(records, latest_record_keys, record_key).join(
        latest_record_keys, record_key
    )
    return (
        FeedChanges(last_records, versions, final_upserts.select("listing_key")),
        upserts,
    )


def _build_incoming_rows(changes: FeedChanges) -> DataFrame:
    """Build one listing row per incoming key, marked sold if its latest source file has since been superseded."""
    incoming = to_listings(
        changes.last_records, DocumentLayout.NESTED, F.col("landed_at"), "replaced_at"
    ).drop("listingkey")
    return mark_sold(incoming, F.when(is_unsold(), F.col("replaced_at"))).drop(
        "replaced_at"
    )


def apply_changes(
    current: DataFrame, changes: FeedChanges | None, replay: bool = False
) -> DataFrame:
    """Merge the changes from one or more drops into the listings table, adding an `outcome` to each row.

    Existing unsold rows get `source_replaced_at`, the time of the first version of their source file.
    Set `replay` if some of these files were previously applied out of order. Listings that they marked sold are then
    backdated to the earlier time of a late-arriving file.

    The join on the key never shuffles existing documents: each is either overwritten or bypasses the join.
    """
    if changes is None:
        return current.withColumns(
            {
                "source_replaced_at": F.lit(None).cast("timestamp"),
                "outcome": F.lit(UNTOUCHED),
            }
        )
    incoming = materialize(_build_incoming_rows(changes), "incoming", compact=True)
    replaced_at = F.col("replaced_at")
    incoming_keys = incoming.select("listing_key")

    can_mark_sold = is_unsold()
    if replay:
        can_mark_sold |= null_as_false(
            top_level_value(SOLD_AT) == format_utc(F.col("updated_at"))
        ) & F.isnotnull("listing_key")
    earliest = changes.versions.groupBy("file_name").agg(
        F.min("landed_at").alias("replaced_at")
    )
    first_versions = materialize(earliest, "file-versions")

    def add_replaced_at(df: DataFrame, data: Column) -> DataFrame:
        with_source = df.withColumns(
            {
                "file_name": F.when(can_mark_sold, top_level_value(FILE_SOURCE)),
                "data": data,
            }
        )
        joined = salted_join(
            with_source, first_versions, ["file_name"], spread_by="id"
        ).drop("file_name")
        return joined.withColumn("source_replaced_at", F.when(is_unsold(), replaced_at))

    matched, unmatched = split_by_keys(current, incoming_keys, spread_by="id")
    updated = update_listings(
        add_replaced_at(matched, F.lit(None).cast("string")), incoming, stored=current
    )
    should_mark_sold = is_unsold() | (replaced_at < F.col("updated_at"))
    remaining = mark_sold(
        add_replaced_at(unmatched, F.col("data")), F.when(should_mark_sold, replaced_at)
    )
    existing = (
        updated.filter(F.col("outcome") == UPDATED)
        .unionByName(remaining)
        .drop("replaced_at")
    )
    insert_candidates = prefilter_by_keys(
        incoming, filter_new_keys(incoming_keys, current, ["listing_key"])
    )
    return existing.unionByName(
        build_new_listings(insert_candidates, current), allowMissingColumns=True
    )


def _build_key_events(synced: DataFrame, upserts: DataFrame) -> DataFrame:
    """Return one (event, landed_at) row per key and drop in which the key is created, updated or marked sold.

    Existing rows are treated as upserts with a null `landed_at`. After grouping, a key has at most two rows per drop.
    """
    landed_at = F.col("landed_at")
    replaced_at = F.col("replaced_at")
    existing = synced.filter(F.col("outcome") != CREATED).selectExpr(
        "listing_key", "source_replaced_at AS replaced_at"
    )
    incoming = upserts.select(
        "listing_key", landed_at, F.when(is_unsold(), replaced_at).alias("replaced_at")
    )

    desc_window = Window.partitionBy("listing_key").orderBy(
        F.desc_nulls_last(landed_at)
    )
    next_upsert_at = F.min(landed_at).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_first = F.lead("listing_key").over(desc_window).isNull()
    events = incoming.unionByName(existing.distinct(), allowMissingColumns=True).select(
        F.when(is_first, landed_at).alias(CREATED),
        F.when(~is_first, landed_at).alias(UPDATED),
        F.when(~null_as_false(next_upsert_at <= replaced_at), replaced_at).alias(
            MARKED_SOLD
        ),
    )
    return events.unpivot([], events.columns, "event", "landed_at").dropna()


def summarize_sync(
    synced: DataFrame, upserts: DataFrame, states: DataFrame
) -> DataFrame:
    """For each drop in `states`, count files by state and distinct keys created, updated and marked sold.

    `synced` is the output of `apply_changes`. Only its narrow columns are read.
    """
    events = _build_key_events(synced, upserts).union(
        states.select("state", "landed_at")
    )
    outcomes = (CREATED, UPDATED, MARKED_SOLD)
    column_names = {
        state: f"files_{state}" for state in (PROCESSED, SKIPPED, FAILED)
    } | dict(zip(outcomes, outcomes))
    counts = (
        F.count_if(F.col("event") == event).alias(name)
        for event, name in column_names.items()
    )
    summary = events.groupBy("landed_at").agg(
        *counts, F.bool_or(~F.col("event").isin(*outcomes)).alias("has_files")
    )
    return summary.filter("has_files").drop("has_files")
