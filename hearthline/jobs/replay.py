"""Replay listing service events (syncs, manual entries and fetches) chronologically in a single batch."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.feeds.downloads import DOWNLOAD_KEY
from hearthline.feeds.ledger import (
    get_changed_files,
    download_states,
    hash_downloads,
    update_ledger,
)
from hearthline.listings.changes import extract_manual_entries
from hearthline.listings.replay import (
    resolve_fetch_requests,
    build_timeline,
    build_final_listings,
    parse_priced_records,
)
from hearthline.session import run_concurrently
from hearthline.sources.folders import FeedSource, resolve_feed_files
from hearthline.sources.scratch import materialize, temporary_scratch
from hearthline.sources.warehouse import Warehouse

FETCH_RESULTS_TABLE = "fetch_answers"


class ReplayReport(NamedTuple):
    """The final listings and the point-in-time result of each fetch request."""

    listings: DataFrame
    answers: DataFrame


def _compute_fingerprint(files: DataFrame, requests: DataFrame) -> str:
    hashes = files.select(F.xxhash64(*DOWNLOAD_KEY, "landed_at")).union(
        requests.select(F.xxhash64("seq", "received_at"))
    )
    return hashes.agg(F.hex(F.zeroifnull(F.bit_xor(hashes[0])))).first()[0]


@temporary_scratch()
def replay_day(
    warehouse: Warehouse, source: FeedSource, requests: DataFrame
) -> ReplayReport:
    """Apply all files and listing_put requests in time order, and resolve each listing_get as of its request time.

    On timestamp ties, files come first in feed order, followed by requests in `seq` order. Pass only unprocessed input.
    Fetch results are appended to fetch_answers, and the ledger is written last. All writes are labelled with a
    fingerprint of the input, so a rerun completes any missing writes and produces the same table and results.
    """
    spark = warehouse.spark
    files = resolve_feed_files(warehouse.spark, source)
    label = f"replay-{_compute_fingerprint(files, requests)}"
    listings = warehouse.table("listings")
    ledger = warehouse.table("file_ledger")
    current = listings.read(before=label)
    hashes = ledger.read(before=label)

    states = materialize(
        download_states(hash_downloads(files), hashes), "download-states"
    )
    records, manual_entries = run_concurrently(
        spark,
        lambda: materialize(
            parse_priced_records(get_changed_files(files, states)), "records"
        ),
        lambda: materialize(extract_manual_entries(requests), "documents"),
    )
    timeline = build_timeline(records, manual_entries)
    keys = (
        records.select("listing_key")
        .union(manual_entries.select("listing_key"))
        .distinct()
    )
    written = run_concurrently(
        spark,
        lambda: listings.ranged_like(current, keys).replace(
            build_final_listings(current, timeline), label
        ),
        lambda: warehouse.table(FETCH_RESULTS_TABLE).append(
            resolve_fetch_requests(current, timeline, requests), label
        ),
    )
    ledger.replace(update_ledger(hashes, states), label)
    return ReplayReport(*written)
