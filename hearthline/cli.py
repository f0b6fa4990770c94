"""The command line: run a job, a stream or a ready-made query."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from hearthline.feeds.snapshots import RETENTION_DAYS
from hearthline.functions.contacts import engagement_score
from hearthline.jobs import (
    housekeeping,
    load,
    migrate,
    repair,
    replay,
    requests,
    search_index,
    sync,
)
from hearthline.listings.duplicates import check_unique
from hearthline.listings.finders import Term
from hearthline.listings.search import Criteria, fetch_listings, search_page
from hearthline.plans.catalog import named_queries
from hearthline.session import build_session
from hearthline.sources.database import Database
from hearthline.sources.folders import FeedFolder
from hearthline.sources.tables import stream_table
from hearthline.sources.warehouse import Warehouse
from hearthline.streaming import contacts, feed_sync, monitors, retention

Options = argparse.Namespace

MAX_DISPLAY_ROWS = 50

# Each stream with the table that it follows.
STREAMS = {
    "contact-patches": (contacts.start_contact_patches, "api_requests"),
    "price-changes": (monitors.start_price_changes, "feed_rows"),
    "feed-arrivals": (monitors.start_feed_arrivals, "feed_rows"),
    "run-health": (monitors.start_run_health, "sync_runs"),
}


def _get_feed_source(warehouse: Warehouse, options: Options) -> DataFrame | str:
    return options.feeds or warehouse.table("feed_files").read()


def _load(warehouse: Warehouse, options: Options) -> None:
    """Load the newest feed files, unless the table already has real listings."""
    load.full_load(warehouse, _get_feed_source(warehouse, options), options.force)


def _sync(warehouse: Warehouse, options: Options) -> DataFrame:
    """Sync all feed drops that are waiting."""
    waiting = sync.get_pending_drops(warehouse, _get_feed_source(warehouse, options))
    return sync.sync_drops(warehouse, waiting).summaries.orderBy("landed_at")


def _reconcile(warehouse: Warehouse, options: Options) -> DataFrame:
    """Bring the whole table in line with the newest feed files."""
    written = load.reconcile_listings(
        warehouse, _get_feed_source(warehouse, options), retire_all=options.retire_all
    )
    return written.groupBy("outcome").count()


def _failed_downloads(warehouse: Warehouse, options: Options) -> DataFrame:
    """Report the feed files that each drop lacked or could not use."""
    return housekeeping.report_failed_downloads(
        warehouse, _get_feed_source(warehouse, options)
    )


def _validate(warehouse: Warehouse, options: Options) -> DataFrame:
    """Count the faults of each feed file and quarantine its keyless records."""
    return housekeeping.validate_feeds(warehouse, _get_feed_source(warehouse, options))


def _watch(warehouse: Warehouse, options: Options) -> None:
    """Sync feed files as a stream: on a timer, or once for what has arrived."""
    if options.feeds:
        files = FeedFolder(options.feeds)
    elif options.data:
        files = stream_table(warehouse.spark, options.data, "feed_files")
    else:
        raise SystemExit("Name the files to watch with --feeds or --data.")
    if options.once:
        feed_sync.run_feed_sync(warehouse, files, options.keep_days)
    else:
        interval = timedelta(hours=options.hours)
        feed_sync.start_feed_sync(
            warehouse, files, interval, options.keep_days
        ).awaitTermination()


def _compact_archive(warehouse: Warehouse, options: Options) -> DataFrame:
    """Fold the streaming sync's old downloads into its baseline."""
    return retention.compact_archive(
        warehouse, options.at or datetime.now(UTC), options.keep_days
    )


def _replay(warehouse: Warehouse, options: Options) -> DataFrame:
    """Apply feed files and hand-entered listings in time order, and answer each fetch as the table stood then."""
    return replay.replay_day(
        warehouse,
        _get_feed_source(warehouse, options),
        warehouse.table("api_requests").read(),
    ).answers


def _follow(warehouse: Warehouse, options: Options) -> None:
    """Keep a table current from the files that are added to a table of the data folder."""
    start, table = STREAMS[options.stream]
    interval = timedelta(minutes=options.minutes) if options.minutes else None
    start(
        warehouse, stream_table(warehouse.spark, options.data, table), interval
    ).awaitTermination()


def _apply_requests(warehouse: Warehouse, options: Options) -> None:
    """Apply the request log to the listings and to all contact-management tables."""
    log = warehouse.table("api_requests").read()
    requests.update_all_tables(
        warehouse, log, engagement_score() if options.rescore else None
    )


def _repair(warehouse: Warehouse, options: Options) -> None:
    """Keep one row per listing key."""
    (repair.keep_last_inserted if options.by_id else repair.keep_newest)(warehouse)


def _prune(warehouse: Warehouse, options: Options) -> None:
    """Remove only the listing rows that a strictly newer row supersedes."""
    repair.prune_superseded(warehouse, options.dry_run)


def _backfill(warehouse: Warehouse, options: Options) -> DataFrame:
    """Rebuild the promoted columns from the documents."""
    return repair.backfill_columns(warehouse).groupBy("changed_columns").count()


def _clear_orphans(warehouse: Warehouse, options: Options) -> DataFrame:
    """Remove the links, events and tasks of deleted contacts and neighborhoods."""
    return repair.remove_orphans(warehouse)


def _merge_contacts(warehouse: Warehouse, options: Options) -> DataFrame:
    """Merge the contacts that share an email or a phone number."""
    return repair.merge_contacts(warehouse).groupBy("members").count()


def _check_keys(warehouse: Warehouse, options: Options) -> None:
    """Fail if a listing key repeats."""
    check_unique(warehouse.table("listings").read())


def _expire(warehouse: Warehouse, options: Options) -> DataFrame:
    """Drop old downloads from the feed archive."""
    return housekeeping.expire_feeds(
        warehouse, options.at or datetime.now(UTC), options.keep_days
    )


def _compact(warehouse: Warehouse, options: Options) -> None:
    """Merge the appends to a table into one folder, and print the data files that it no longer needs."""
    table = warehouse.table(options.table)
    table.compact()
    for pattern in table.superseded_files():
        print(pattern)


def _migrate(warehouse: Warehouse, options: Options) -> DataFrame:
    """Copy the listings and the contact-management tables to another store."""

    def store(location: str) -> migrate.Store:
        return (Database if location.startswith("jdbc:") else Warehouse)(
            warehouse.spark, location
        )

    return migrate.copy_tables(
        store(options.source) if options.source else warehouse, store(options.target)
    )


def _fetch(warehouse: Warehouse, options: Options) -> DataFrame:
    """Show the listings with the given keys."""
    keys = warehouse.spark.createDataFrame(
        [(key,) for key in options.keys], "listing_key string"
    )
    return fetch_listings(warehouse.table("listings").read(), keys)


def _index(warehouse: Warehouse, options: Options) -> None:
    """Bring the search table up to date with the listings."""
    (
        search_index.refresh_postings
        if options.text
        else search_index.refresh_search_table
    )(warehouse)


def _hunt(warehouse: Warehouse, options: Options) -> DataFrame:
    """Show the listings whose document holds any of the terms."""
    terms = {
        f"has_term_{place}": Term(text, options.ignore_case)
        for place, text in enumerate(options.terms, 1)
    }
    return search_index.hunt(warehouse, terms).select(
        "listing_key", *terms, "updated_at", "data"
    )


def _search(warehouse: Warehouse, options: Options) -> DataFrame:
    """Show one page of the main listing search."""
    criteria = Criteria(
        **{field.name: getattr(options, field.name) for field in fields(Criteria)}
    )
    listings = search_index.get_search_source(warehouse)
    found = search_page(
        listings, criteria, options.agent, options.limit, options.offset
    )
    return found.select(
        "position",
        "listing_key",
        "listingstatus",
        "price",
        "bedrooms",
        "updated_at",
        "data",
    )


def _query(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run a ready-made query on the data folder."""
    return named_queries()[options.name](warehouse.spark, options.data)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hearthline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[Warehouse, Options], DataFrame | None], feeds: bool = False
    ) -> Callable:
        sub = commands.add_parser(
            run.__name__.strip("_").replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        sub.set_defaults(run=run)
        sub.add_argument(
            "--warehouse",
            required=run is not _query,
            help="the folder that tables are written to",
        )
        sub.add_argument(
            "--data",
            required=run in (_query, _follow),
            help="a folder of Parquet tables to start from",
        )
        sub.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        if feeds:
            sub.add_argument(
                "--feeds",
                help="a download folder to read instead of the feed_files table",
            )
        return sub.add_argument

    command(_load, feeds=True)(
        "--force", action="store_true", help="load even if there are listings"
    )
    command(_sync, feeds=True)
    command(_reconcile, feeds=True)(
        "--retire-all", action="store_true", help="spare no listings of failed files"
    )
    command(_failed_downloads, feeds=True)
    command(_validate, feeds=True)
    option = command(_watch, feeds=True)
    option(
        "--hours",
        type=int,
        choices=range(1, 25),
        default=1,
        metavar="1..24",
        help="the time between runs",
    )
    option("--once", action="store_true", help="a manual run")
    option(
        "--keep-days",
        type=int,
        help="once a day, fold older downloads into the baseline",
    )
    command(_replay, feeds=True)
    option = command(_follow)
    option("stream", choices=STREAMS)
    option(
        "--minutes",
        type=float,
        help="the time between batches; without it the stream catches up and ends",
    )
    command(_apply_requests)(
        "--rescore",
        action="store_true",
        help="give changed contacts the default health score",
    )
    command(_repair)(
        "--by-id",
        action="store_true",
        help="keep the last inserted row instead of the newest",
    )
    command(_prune)("--dry-run", action="store_true", help="report and write nothing")
    command(_backfill)
    command(_clear_orphans)
    command(_merge_contacts)
    command(_check_keys)
    for option in map(command, (_expire, _compact_archive)):
        option(
            "--at",
            type=datetime.fromisoformat,
            help="the time of the run, in UTC; now by default",
        )
        option("--keep-days", type=int, default=RETENTION_DAYS)
    command(_compact)("table")
    option = command(_migrate)
    option("target", help="a warehouse folder or a JDBC URL")
    option("--source", help="a store to copy from instead of the warehouse")
    command(_fetch)("keys", nargs="+", metavar="KEY")
    command(_index)(
        "--text",
        action="store_true",
        help="also index the documents' trigrams, for hunts",
    )
    option = command(_hunt)
    option("terms", nargs="+", metavar="TERM")
    option("--ignore-case", action="store_true")
    option = command(_search)
    for name in ("--city", "--state", "--status", "--agent"):
        option(name)
    for name in ("--min-price", "--max-price", "--bedrooms", "--bathrooms"):
        option(name, type=int)
    option("--exclude-sold", action="store_true")
    option("--limit", type=int, default=MAX_DISPLAY_ROWS)
    option("--offset", type=int, default=0)
    command(_query)(
        "name",
        choices=sorted(named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hearthline").setLevel(logging.INFO)
    spark = build_session()
    warehouse = (
        Warehouse(spark, options.warehouse, options.data)
        if options.warehouse
        else Warehouse.scratch(spark)
    )
    result = options.run(warehouse, options)
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=60)
