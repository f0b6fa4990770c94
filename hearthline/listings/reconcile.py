"""Reconcile the full listings table with the latest feed snapshot.

Unlike the hourly sync, reconciliation ignores the file ledger, also retires listings whose documents have no
source file, and distinguishes actual changes from redelivered records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.feeds.downloads import newest_downloads
from hearthline.feeds.records import dedup_by_position, parse_keyed_records
from hearthline.functions.text import strip
from hearthline.listings.changes import (
    is_unsold,
    mark_sold,
    build_new_listings,
    update_listings,
)
from hearthline.listings.documents import (
    AUTO_SOLD,
    FILE_SOURCE,
    DocumentLayout,
    member_text,
    read_members,
    to_listings,
    top,
    top_level_value,
)
from hearthline.listings.duplicates import current_listings
from hearthline.operators.joins import salted_join
from hearthline.schemas import CANONICAL_FIELDS
from hearthline.sources.scratch import materialize

CREATE = "create"
UPDATE = "update"
UNCHANGED = "unchanged"
VANISHED = "vanished"

# Document keys used for change detection.
COMPARED_KEYS = ("ListPrice", "ListingStatus")


def get_latest_snapshot(files: DataFrame) -> DataFrame:
    """Return the current feed snapshot: the last record per key across the latest download of each file."""
    return dedup_by_position(parse_keyed_records(newest_downloads(files)), keep="last")


def _normalize_for_comparison(values: Sequence[Column]) -> Column:
    return F.array(*(F.coalesce(strip(value), F.lit("None")) for value in values))


def compute_change_set(
    current: DataFrame,
    snapshot: DataFrame,
    compared_keys: Sequence[str] = COMPARED_KEYS,
) -> DataFrame:
    """Return one row per key in either input, with `change` set to create, update, unchanged or vanished.

    The snapshot is compared with the latest stored row per key. Values are compared as trimmed strings, treating
    a missing document key as '' and null as 'None'. The `old` and `new` structs hold the values before normalization.
    `displaced` flags stored rows that were retired or came from another file, which are stale even if unchanged.
    """
    keys_by_column = {f"_{key}": top(key) for key in compared_keys}
    stored = read_members(
        current, _retired=top(AUTO_SOLD), _source=top(FILE_SOURCE), **keys_by_column
    ).select(
        "listing_key",
        "id",
        "updated_at",
        F.struct(
            *(
                F.col(column).cast("string").alias(key.name)
                for column, key in keys_by_column.items()
            )
        ).alias("old"),
        _normalize_for_comparison(
            [member_text(column, absent="") for column in keys_by_column]
        ).alias("old_text"),
        F.when(F.isnull("_retired"), F.col("_source").cast("string")).alias(
            "live_source"
        ),
    )
    new_values = {key: F.col("fields")[CANONICAL_FIELDS[key]] for key in compared_keys}
    incoming = snapshot.select(
        "listing_key",
        "file_name",
        F.struct(*(value.alias(key) for key, value in new_values.items())).alias("new"),
        _normalize_for_comparison(list(new_values.values())).alias("new_text"),
    )
    change_type = (
        F.when(F.isnull("id"), CREATE)
        .when(F.isnull("file_name"), VANISHED)
        .when(F.col("old_text") != F.col("new_text"), UPDATE)
        .otherwise(UNCHANGED)
    )
    is_displaced = ~F.equal_null("live_source", "file_name")
    joined = current_listings(stored).join(incoming, "listing_key", "full")
    return joined.select(
        "listing_key",
        change_type.alias("change"),
        "old",
        "new",
        is_displaced.alias("displaced"),
    )


def find_keys_from_missing_files(
    current: DataFrame, load_lineage: DataFrame, files: DataFrame, records: DataFrame
) -> DataFrame:
    """Return keys whose source file contributed none of the latest records, making their absence inconclusive.

    A key's source files are read from its stored documents. If none is recorded, as after a full load, fall back to
    its file in `load_lineage` (listing_key, file_name) and any file whose earlier downloads in `files` contain the key.
    """
    present_files = materialize(records.select("file_name").distinct(), "file-names")

    def filter_to_missing_files(
        df: DataFrame, salt_col: str = "listing_key"
    ) -> DataFrame:
        return salted_join(df, present_files, ["file_name"], salt_col, "left_anti")

    sources = current.select(
        "listing_key", top_level_value(FILE_SOURCE).alias("file_name")
    )
    known_sources = materialize(sources.distinct(), "sources").dropna()
    historical_keys = parse_keyed_records(
        filter_to_missing_files(files, "file_id")
    ).select("listing_key")
    fallback_keys = (
        filter_to_missing_files(load_lineage)
        .select("listing_key")
        .union(historical_keys)
        .distinct()
        .join(known_sources, "listing_key", "left_anti")
    )
    return (
        filter_to_missing_files(known_sources)
        .select("listing_key")
        .union(fallback_keys)
    )


def apply_change_set(
    current: DataFrame, snapshot: DataFrame, changes: DataFrame
) -> DataFrame:
    """Apply a change set and return the listings table with an `outcome` per row.

    Created and updated rows get a nested document and their file's landing time. Vanished keys are retired at the
    latest file's landing time. An empty snapshot has no such timestamp, so it retires nothing.
    """
    change_type = F.col("change")
    upsert_keys = changes.filter(
        change_type.isin(CREATE, UPDATE)
        | ((change_type == UNCHANGED) & F.col("displaced"))
    )
    records = snapshot.join(upsert_keys, "listing_key", "left_semi")
    incoming = materialize(
        to_listings(records, DocumentLayout.NESTED, F.col("landed_at")), "incoming"
    )

    max_landed_at = snapshot.agg(F.max("landed_at")).scalar()
    vanished_keys = changes.filter(change_type == VANISHED).select(
        "listing_key", max_landed_at.alias("vanished_at")
    )
    flagged = salted_join(current, vanished_keys, ["listing_key"], spread_by="id")
    with_retirements = mark_sold(
        flagged, F.when(is_unsold(), F.col("vanished_at"))
    ).select(*current.columns, "outcome")
    return update_listings(with_retirements, incoming, stored=current).unionByName(
        build_new_listings(incoming, current)
    )
