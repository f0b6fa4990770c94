"""Track price and status changes for listings that contacts have viewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.feeds.snapshots import appearances
from hearthline.functions.json_text import parse_json_object
from hearthline.functions.status import SOLD
from hearthline.functions.text import non_empty, positive_number
from hearthline.listings.duplicates import current_listings
from hearthline.operators.joins import salted_join
from hearthline.operators.rows import with_columns_once


def _build_listing_price_history(
    feed_rows: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return one row per listing key with its current state and a `prices` array (one per snapshot, newest first)."""
    snapshot_prices = appearances(
        feed_rows, positive_number(F.col("list_price")).alias("price")
    )
    prices = F.sort_array(
        F.collect_list(F.struct("snapshot_at", "price")), asc=False
    ).alias("prices")
    price_history = snapshot_prices.groupBy(F.col("list_no").alias("listing_key")).agg(
        prices
    )
    current_price = positive_number(F.col("listprice")).alias("current_price")
    current_state = current_listings(
        listings.select(
            "listing_key", "id", "updated_at", "listingstatus", current_price
        )
    )
    return current_state.join(price_history, "listing_key", "full")


def get_viewed_listing_changes(
    events: DataFrame, contacts: DataFrame, feed_rows: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return the last seen price and subsequent `change` for each (contact, listing) pair in the timeline events.

    The seen price comes from the latest snapshot as of the pair's last event. `change` is one of not_stored, sold,
    unknown, price_cut, price_rise or unchanged. Events are aggregated before joining to limit skew from very active
    contacts and popular listings.
    """
    keyed_events = with_columns_once(
        events, listing_key=parse_json_object(F.col("metadata"))["listing_key"]
    )
    grouped_views = keyed_events.filter(non_empty(F.col("listing_key"))).groupBy(
        "contact_id", "listing_key"
    )
    view_stats = grouped_views.agg(
        F.count("*").alias("events"), F.max("created_at").alias("last_seen_at")
    )
    contact_ids = contacts.select(F.col("id").alias("contact_id"))
    valid_views = salted_join(
        view_stats,
        contact_ids,
        ["contact_id"],
        "listing_key",
        "left_semi",
        keys_like=events,
    )
    joined = salted_join(
        valid_views,
        _build_listing_price_history(feed_rows, listings),
        ["listing_key"],
        spread_by="contact_id",
    )

    prices_as_of_view = F.filter(
        "prices", lambda snapshot: snapshot["snapshot_at"] <= F.col("last_seen_at")
    )
    seen_price = F.col("seen_price")
    current_price = F.col("current_price")
    change = (
        F.when(F.isnull("id"), "not_stored")
        .when(F.col("listingstatus") == SOLD, "sold")
        .when(current_price < seen_price, "price_cut")
        .when(current_price > seen_price, "price_rise")
        .when(current_price == seen_price, "unchanged")
        .otherwise("unknown")
    )
    return joined.withColumn("seen_price", F.get(prices_as_of_view, 0)["price"]).select(
        "contact_id",
        "listing_key",
        "events",
        "last_seen_at",
        seen_price,
        current_price,
        "listingstatus",
        change.alias("change"),
    )
