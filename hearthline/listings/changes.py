"""Inserts and updates for the listings table. Each takes the current table and returns the updated one.

The result has an extra `outcome` column that records what happened to each row. `listing_key` is not unique in the
table, so a change applies to every row with a matching key. Incoming rows must be unique by key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.json_text import parse_json_object
from hearthline.functions.status import SOLD
from hearthline.functions.text import non_empty
from hearthline.listings.documents import mark_document_sold
from hearthline.operators.joins import salted_join
from hearthline.operators.rows import (
    filter_new_keys,
    with_columns_once,
    last_per_key,
    assign_surrogate_ids,
)
from hearthline.schemas import PROMOTED

CREATED = "created"
UPDATED = "updated"
MARKED_SOLD = "marked_sold"
UNTOUCHED = "untouched"

# A sync does not overwrite the identifiers or coordinates of an existing row.
SYNCED_COLUMNS = [
    column
    for column in PROMOTED
    if column not in ("listingid", "listingkey", "latitude", "longitude")
]


def _update_where(
    listings: DataFrame, condition: Column, outcome: str, **values: Column
) -> DataFrame:
    if "outcome" not in listings.columns:
        listings = listings.withColumn("outcome", F.lit(UNTOUCHED))
    values["outcome"] = F.lit(outcome)
    return listings.withColumns(
        {
            name: F.when(condition, new).otherwise(F.col(name))
            for name, new in values.items()
        }
    )


def update_listings(
    current: DataFrame,
    incoming: DataFrame,
    promoted: Sequence[str] = SYNCED_COLUMNS,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the document, `updated_at` and the given promoted columns of rows that match an incoming key.

    If `current` has upstream transformations, pass the base table as `stored` to make hot key detection cheaper.
    """
    columns = [*promoted, "data", "updated_at"]
    updates = incoming.select("listing_key", F.struct(*columns).alias("_new"))
    joined = salted_join(
        current, updates, ["listing_key"], "id", keys_like=stored
    ).select(*current.columns, "_new")
    values = {name: F.col(f"_new.{name}") for name in columns}
    return _update_where(joined, F.isnotnull("_new"), UPDATED, **values).drop("_new")


def build_new_listings(incoming: DataFrame, current: DataFrame) -> DataFrame:
    """Return the incoming rows whose key is not in the table, with new surrogate ids."""
    new_rows = filter_new_keys(incoming, current, ["listing_key"])
    return assign_surrogate_ids(new_rows, current, unique="listing_key").withColumn(
        "outcome", F.lit(CREATED)
    )


def upsert_listings(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Update rows with existing keys and insert rows with new keys.

    Only promoted columns present in `incoming` are written. The others keep their values, and are null in new rows.
    """
    updated = update_listings(
        current, incoming, [column for column in PROMOTED if column in incoming.columns]
    )
    return updated.unionByName(
        build_new_listings(incoming, current), allowMissingColumns=True
    )


def is_unsold() -> Column:
    """Return whether a row can be marked as sold: it has a key, and its status is null or anything but SOLD."""
    return F.isnotnull("listing_key") & ~F.col("listingstatus").eqNullSafe(SOLD)


def mark_sold(listings: DataFrame, sold_at: Column) -> DataFrame:
    """Mark rows as sold where `sold_at` is not null. Sold rows stay in the table to preserve their history."""
    values = {
        "listingstatus": F.lit(SOLD),
        "data": mark_document_sold(F.col("_sold_at")),
        "updated_at": F.col("_sold_at"),
    }
    with_sold_at = listings.withColumn("_sold_at", sold_at)
    return _update_where(
        with_sold_at, F.isnotnull("_sold_at"), MARKED_SOLD, **values
    ).drop("_sold_at")


def parse_listing_requests(requests: DataFrame, action: str) -> DataFrame:
    """Filter requests by action and add the `listing_key` parsed from the body, or null if it has none."""
    matching = requests.filter(F.col("action") == action)
    return with_columns_once(
        matching, listing_key=parse_json_object(F.col("body"))["ListingKey"]
    )


def extract_manual_entries(requests: DataFrame) -> DataFrame:
    """Return (listing_key, seq, data, updated_at) for each document in the request log that has a key."""
    put_requests = parse_listing_requests(requests, "listing_put").filter(
        non_empty(F.col("listing_key"))
    )
    return put_requests.select(
        "listing_key",
        "seq",
        F.col("body").alias("data"),
        F.col("received_at").alias("updated_at"),
    )


def get_latest_manual_entries(requests: DataFrame) -> DataFrame:
    """Return the latest manual entry per key in the request log, as incoming rows without promoted columns."""
    return last_per_key(
        extract_manual_entries(requests), ["listing_key"], ["seq"]
    ).drop("seq")
