"""Listing history derived from successive feed snapshots.

Feed rows are first deduplicated to one row per listing and snapshot. Each listing's window partition therefore
has at most one row per snapshot, even when the feed contains duplicate keys.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hearthline.feeds.snapshots import appearances, build_snapshot_calendar
from hearthline.functions.text import null_as_false, positive_number
from hearthline.functions.times import elapsed
from hearthline.operators.joins import salted_join
from hearthline.operators.rows import last_per_key
from hearthline.sources.scratch import materialize


def _listing_window() -> WindowSpec:
    return Window.partitionBy("list_no").orderBy("snapshot_at")


def _join_snapshot_calendar(
    listing_snapshots: DataFrame, feed_rows: DataFrame
) -> DataFrame:
    calendar = materialize(build_snapshot_calendar(feed_rows), "calendar")
    return salted_join(
        listing_snapshots, calendar, ["snapshot_at"], spread_by="list_no"
    )


def _with_adjacent_offers(feed_rows: DataFrame) -> DataFrame:
    """Return each listing appearance with its `offer` and the previous (`before`) and next (`after`) appearances."""
    offer = F.struct(
        F.trim("list_price").alias("list_price"), F.trim("status").alias("status")
    ).alias("offer")
    appearance = F.struct("snapshot_at", "offer")
    adjacent_cols = {
        "before": F.lag(appearance).over(_listing_window()),
        "after": F.lead(appearance).over(_listing_window()),
    }
    return appearances(feed_rows, offer).withColumns(adjacent_cols)


def _is_adjacent_snapshot(adjacent_col: str, expected_time_col: str) -> Column:
    return null_as_false(F.col(adjacent_col)["snapshot_at"] == F.col(expected_time_col))


def _is_same_offer(adjacent_col: str) -> Column:
    return F.col(adjacent_col)["offer"].eqNullSafe(F.col("offer"))


def version_history(feed_rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per listing and run of consecutive snapshots with the same price and status.

    `valid_to` is the first snapshot after the run, and `ended_by` records whether the listing changed or left the feed.
    """
    offers = _join_snapshot_calendar(_with_adjacent_offers(feed_rows), feed_rows)
    in_next_snapshot = _is_adjacent_snapshot("after", "next_at")
    started_at = F.when(
        ~(_is_adjacent_snapshot("before", "previous_at") & _is_same_offer("before")),
        F.col("snapshot_at"),
    )
    versioned = offers.withColumns(
        {
            "version": F.count(started_at).over(_listing_window()),
            "valid_from": F.max(started_at).over(_listing_window()),
        }
    )
    return versioned.filter(~(in_next_snapshot & _is_same_offer("after"))).select(
        "list_no",
        F.col("version").cast("int"),
        "offer.*",
        "valid_from",
        F.col("next_at").alias("valid_to"),
        F.when(in_next_snapshot, "changed")
        .when(F.isnotnull("next_at"), "vanished")
        .alias("ended_by"),
    )


def snapshot_churn(feed_rows: DataFrame) -> DataFrame:
    """Count each snapshot's listings, and those new, returned, changed, unchanged or removed since the previous one."""
    transitions = _with_adjacent_offers(feed_rows).groupBy(
        "snapshot_at",
        F.col("before.snapshot_at").alias("last_seen"),
        _is_same_offer("before").alias("same"),
    )
    seen_before = F.isnotnull("last_seen")
    in_previous = null_as_false(F.col("last_seen") == F.col("previous_at"))
    conditions = {
        "present": F.lit(True),
        "first_seen": ~seen_before,
        "returned": seen_before & ~in_previous,
        "changed": in_previous & ~F.col("same"),
        "unchanged": in_previous & F.col("same"),
    }
    totals = (
        F.zeroifnull(F.sum(F.when(condition, F.col("count")))).alias(name)
        for name, condition in conditions.items()
    )
    snapshots = (
        build_snapshot_calendar(feed_rows)
        .join(transitions.count(), "snapshot_at", "left")
        .groupBy("snapshot_at")
    )
    previous_count = F.lag("present", default=0).over(Window.orderBy("snapshot_at"))
    return snapshots.agg(*totals).withColumn(
        "vanished", previous_count - F.col("changed") - F.col("unchanged")
    )


def time_on_market(feed_rows: DataFrame) -> DataFrame:
    """Summarize listings, delistings and their mean days on market, and price cuts per town and property type."""
    history = appearances(
        feed_rows,
        "town_num",
        "property_type",
        positive_number(F.col("list_price")).alias("price"),
    )
    listings = last_per_key(
        _join_snapshot_calendar(history, feed_rows).drop("row_id", "previous_at"),
        ["list_no"],
        ["snapshot_at"],
        first_at=F.min("snapshot_at"),
        first_price=F.min_by("price", "snapshot_at"),
    )
    return listings.groupBy("town_num", "property_type").agg(
        F.count("*").alias("listings"),
        F.count("next_at").alias("gone"),
        F.avg(elapsed(F.col("first_at"), F.col("next_at"), timedelta(days=1))).alias(
            "mean_days"
        ),
        F.count_if(F.col("price") < F.col("first_price")).alias("reduced"),
    )


def price_changes(feed_rows: DataFrame) -> DataFrame:
    """Return each change in a listing's asking price, ignoring appearances without a valid price."""
    priced = appearances(
        feed_rows, positive_number(F.col("list_price")).alias("new_price")
    ).dropna(subset="new_price")
    old_price = F.col("old_price")
    new_price = F.col("new_price")
    price_pairs = priced.select(
        "list_no",
        "snapshot_at",
        F.lag("snapshot_at").over(_listing_window()).alias("previous_at"),
        F.lag(new_price).over(_listing_window()).alias("old_price"),
        new_price,
    )
    ratio = (new_price - old_price).cast("double") / old_price.cast("double")
    return price_pairs.filter(new_price != old_price).withColumn("change_ratio", ratio)
