"""Streaming jobs that maintain monitoring tables from incoming feed rows and the run history."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthline.feeds.snapshots import appearances
from hearthline.functions.text import non_empty, positive_number
from hearthline.functions.times import elapsed, period_start
from hearthline.market.history import price_changes
from hearthline.operators.rows import last_per_key, upsert_by_key
from hearthline.runs import compute_daily_health
from hearthline.sources.scratch import materialize
from hearthline.sources.warehouse import Warehouse
from hearthline.streaming.batches import compact_journal_if_needed, start_stream, upsert

PRICE_CHANGES = "price_changes"
FEED_ARRIVALS = "feed_arrivals"
RUN_HEALTH = "run_health"
PRICE_JOURNAL = "price_journal"
ARRIVAL_JOURNAL = "arrival_journal"

# A row is late if it is received more than this long after its snapshot was taken.
LATENESS_THRESHOLD = timedelta(hours=1)


def _get_latest_appearances(df: DataFrame) -> DataFrame:
    """Return each listing's latest priced and unpriced appearances, the only state the next snapshot needs."""
    deduped = appearances(df, "list_price").withColumn(
        "priced", positive_number(F.col("list_price")).isNotNull()
    )
    return last_per_key(deduped, ["list_no", "priced"], ["snapshot_at"]).select(
        *df.columns
    )


def _find_late_listings(incoming: DataFrame, prior_state: DataFrame) -> DataFrame:
    """Return listings with an incoming row that predates their latest appearance or replaces it in its snapshot."""
    latest = prior_state.groupBy("list_no").agg(
        F.max(F.struct("snapshot_at", "row_id")).alias("last")
    )
    is_late = "snapshot_at < last.snapshot_at OR (snapshot_at = last.snapshot_at AND row_id > last.row_id)"
    return incoming.join(latest, "list_no").filter(is_late).select("list_no").distinct()


def start_price_changes(
    warehouse: Warehouse, feed_rows: DataFrame, interval: timedelta | None = None
) -> StreamingQuery:
    """Maintain the price_changes table. A late-arriving row may insert, update or delete a price change.

    In-order rows are compared with each listing's latest price, and any changes are appended. Only listings
    with late rows are recomputed from the journal.
    """
    journal, latest, target = (
        warehouse.table(name)
        for name in (PRICE_JOURNAL, "latest_prices", PRICE_CHANGES)
    )

    def apply_batch(batch: DataFrame, label: str) -> None:
        incoming = journal.append(appearances(batch, "list_price"), label)
        prior_state = latest.read(before=label, like=incoming)
        late_keys = materialize(
            _find_late_listings(incoming, prior_state), "late-listings"
        )
        history = prior_state.unionByName(incoming)
        if late_keys.isEmpty():
            target.append(price_changes(history), label)
        else:
            history = materialize(
                upsert_by_key(
                    history,
                    late_keys,
                    journal.read().join(late_keys, "list_no", "left_semi"),
                ),
                "histories",
            )
            target.replace(
                upsert_by_key(target.read(), late_keys, price_changes(history)), label
            )
        latest.replace(_get_latest_appearances(history), label)
        compact_journal_if_needed(journal)

    return start_stream(feed_rows, warehouse, "price-changes", apply_batch, interval)


def _build_row_bitmaps(feed_rows: DataFrame) -> DataFrame:
    """Build a bitmap for each distinct-count metric per hour and block of 64 row IDs, with one bit per row.

    A redelivered row sets the same bits again, so bitmaps can be merged across batches into exact distinct counts.
    """
    delay = elapsed(F.col("snapshot_at"), F.col("received_at"), timedelta(seconds=1))

    def build_bitmap(condition: Column) -> Column:
        return F.bit_or(
            F.when(condition, F.expr("shiftleft(1L, int(row_id & 63))")).otherwise(0)
        )

    hour = period_start(F.col("received_at"), timedelta(hours=1))
    return feed_rows.groupBy(
        hour.alias("window_start"), F.shiftright("row_id", 6).alias("word")
    ).agg(
        F.count("*").alias("deliveries"),
        build_bitmap(F.lit(True)).alias("distinct_rows"),
        build_bitmap(~non_empty(F.col("list_no"))).alias("keyless"),
        build_bitmap(delay > LATENESS_THRESHOLD.total_seconds()).alias("late"),
        F.max(F.floor(delay)).alias("max_delay_seconds"),
    )


def _aggregate_hourly_arrivals(bitmaps: DataFrame) -> DataFrame:
    metrics = ("distinct_rows", "keyless", "late")
    deliveries = F.sum("deliveries").alias("deliveries")
    delay = F.max("max_delay_seconds").alias("max_delay_seconds")
    merged = bitmaps.groupBy("window_start", "word").agg(
        deliveries, *(F.bit_or(c).alias(c) for c in metrics), delay
    )
    return merged.groupBy("window_start").agg(
        deliveries, *(F.sum(F.bit_count(c)).alias(c) for c in metrics), delay
    )


def start_feed_arrivals(
    warehouse: Warehouse, feed_rows: DataFrame, interval: timedelta | None = None
) -> StreamingQuery:
    """Maintain the feed_arrivals table: hourly counts of deliveries and of distinct, keyless and late rows."""
    journal = warehouse.table(ARRIVAL_JOURNAL)
    target = warehouse.table(FEED_ARRIVALS)

    def apply_batch(batch: DataFrame, label: str) -> None:
        hour = F.unix_seconds("window_start")
        batch_bitmaps = journal.append(
            _build_row_bitmaps(batch).withColumn("hour", hour), label
        )
        # Parquet min/max statistics on the numeric `hour` column let the scan skip files outside this range.
        hour_filter = F.col("hour").between(
            *batch_bitmaps.agg(F.min("hour"), F.max("hour")).first()
        )
        hourly_stats = materialize(
            _aggregate_hourly_arrivals(journal.read().filter(hour_filter)), "hours"
        )
        upsert(target, hourly_stats.select("window_start"), hourly_stats, label)
        compact_journal_if_needed(journal)

    return start_stream(feed_rows, warehouse, "feed-arrivals", apply_batch, interval)


def start_run_health(
    warehouse: Warehouse, runs: DataFrame, interval: timedelta | None = None
) -> StreamingQuery:
    """Maintain the run_health table. State is one small entry per job and day, so runs may arrive arbitrarily late."""

    def apply_batch(batch: DataFrame, label: str) -> None:
        updates = materialize(batch, "run-health")
        upsert(
            warehouse.table(RUN_HEALTH),
            updates.select("job", "day_start"),
            updates,
            label,
        )

    return start_stream(
        compute_daily_health(runs), warehouse, "run-health", apply_batch, interval
    )
