"""Replay a range of feed files and requests, computing every listing's history in one batch instead of sequentially.

A *write* is a feed record or a manually entered document, and applies to all rows with its key. It sets the listing's
source file, and the next version of that file retires the listing unless another write occurs first. A key's state
at any point is therefore determined by its latest write, its latest feed record, and whether it was retired between
the two. Before a key's first write, each of its stored rows is retired by the first version of that row's source file.

Fetches are resolved with as-of joins, which avoids a cross product of fetches and writes on hot keys.
Writes are sorted only for keys referenced by a request. For all other keys, one aggregation yields the final state.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.feeds.downloads import DOWNLOAD_KEY, sync_order
from hearthline.functions.ordering import descending_int_key
from hearthline.functions.status import SOLD
from hearthline.functions.text import null_as_false
from hearthline.listings.changes import (
    SYNCED_COLUMNS,
    is_unsold,
    mark_sold,
    build_new_listings,
    parse_listing_requests,
)
from hearthline.listings.documents import (
    FILE_SOURCE,
    DocumentLayout,
    read_keys,
    to_listings,
    top,
    top_level_value,
)
from hearthline.listings.sync import FILE_VERSION_COLUMNS, parse_sync_records
from hearthline.operators.fetch import rows_with_keys, split_by_keys
from hearthline.operators.joins import bloom_might_contain, salted_join
from hearthline.operators.rows import last_per_key
from hearthline.operators.windows import as_of_join, add_row_number, add_lag_column
from hearthline.sources.scratch import materialize

# Values of `written_by`: the source of the last change to the row that a fetch returns.
FEED = "feed"
PUT = "put"
RETIRED = "retired"
STORED = "stored"
NOT_FOUND = "not_found"

# Tie-breaker for equal timestamps: files sort before requests.
_FILE_TURN, _REQUEST_TURN = 0, 1

_KEY = ["listing_key"]
_PLACE = [*DOWNLOAD_KEY, "record_no"]
_RESPONSE_KEYS = {"doc_price": top("ListPrice"), "file_source": top(FILE_SOURCE)}


def _event_position(
    micros: Column, source_order: int, sequence_number: Column
) -> Column:
    """Build the sort key that defines a total order over all file and request events."""
    return F.struct(
        micros.alias("micros"),
        F.lit(source_order).alias("turn"),
        sequence_number.cast("long").alias("place"),
    )


def _max_position() -> Column:
    return _event_position(F.lit(2**63 - 1), _FILE_TURN, F.lit(0))


def _invert_position(position: Column) -> Column:
    """Invert a position so it sorts in reverse order, preserving nulls. Inverting twice restores the original."""
    inverted_fields = (
        descending_int_key(position[name]).alias(name)
        for name in ("micros", "turn", "place")
    )
    return F.when(position.isNotNull(), F.struct(*inverted_fields))


def _position_timestamp(position: Column) -> Column:
    return F.timestamp_micros(position["micros"])


class Timeline(NamedTuple):
    """All listing changes produced by a range of feed files and requests."""

    records: DataFrame  # Keyed records from files that were not skipped.
    documents: DataFrame  # Manually entered documents.
    first_versions: DataFrame  # (file_source, retire): the event position of each file's first version.
    writes: DataFrame  # (listing_key, moment, write, supply, sold_before). The last three sort by event position first.


def parse_priced_records(files: DataFrame) -> DataFrame:
    """Parse sync records with `list_price` extracted, so a timeline does not need to read their `fields` column."""
    return parse_sync_records(files, "LIST_PRICE")


def _build_feed_writes(records: DataFrame, versions: DataFrame) -> DataFrame:
    """Build writes from feed records. For duplicate keys within a file, the highest record number takes precedence."""
    projected = records.select(
        *_KEY, *_PLACE, "listingstatus", F.col("list_price").alias("listprice")
    )
    return salted_join(projected, versions, DOWNLOAD_KEY, "record_no", "inner").select(
        *_KEY,
        "moment",
        "retire",
        F.col("listprice").alias("doc_price"),
        F.col("file_name").alias("file_source"),
        F.struct("moment", *_PLACE, "listprice", "listingstatus").alias("supply"),
    )


def _build_request_writes(documents: DataFrame, versions: DataFrame) -> DataFrame:
    """Build writes from put requests. A document with a source file is retired by that file's next version."""
    position = _event_position(F.unix_micros("updated_at"), _REQUEST_TURN, F.col("seq"))
    puts = read_keys(documents, **_RESPONSE_KEYS).select(
        *_KEY, *_RESPONSE_KEYS, position.alias("moment")
    )
    inverted = _invert_position(F.col("moment"))
    next_versions = versions.select(
        F.col("file_name").alias("file_source"),
        inverted.alias("back"),
        inverted.alias("next"),
    )
    joined = as_of_join(
        puts.withColumn("back", inverted), next_versions, ["file_source"], "back"
    )
    return joined.withColumn("retire", _invert_position(F.col("next"))).drop(
        "back", "next"
    )


def _with_prior_retirement(puts: DataFrame, feed_writes: DataFrame) -> DataFrame:
    """Add `sold_before` to materialized puts: the position of any retirement since the key's previous write.

    Feed records do not need this because they carry their own status.
    """
    deduped_writes = last_per_key(
        rows_with_keys(feed_writes, puts.select(*_KEY), "moment"),
        [*_KEY, "moment"],
        ["supply.record_no"],
    )
    writes = materialize(
        deduped_writes.unionByName(puts, allowMissingColumns=True), "writes"
    )
    lagged = add_lag_column(writes, _KEY, ["moment"], "retire", "sold_before").filter(
        F.isnull("supply")
    )
    return lagged.withColumn(
        "sold_before",
        F.when(F.col("sold_before") < F.col("moment"), F.col("sold_before")),
    )


def build_timeline(records: DataFrame, documents: DataFrame) -> Timeline:
    """Merge materialized priced records and manually entered documents into a single timeline."""
    downloads = add_row_number(
        materialize(records.select(*FILE_VERSION_COLUMNS).distinct(), "downloads"),
        [],
        sync_order(),
    )
    position = _event_position(
        F.unix_micros("landed_at"), _FILE_TURN, F.col("position")
    )
    file_events = downloads.select(*DOWNLOAD_KEY, position.alias("moment"))
    desc_order = [descending_int_key("moment.place")]
    versions = materialize(
        add_lag_column(file_events, ["file_name"], desc_order, "moment", "retire"),
        "file-versions",
    )

    feed_writes = _build_feed_writes(records, versions)
    puts = materialize(
        _with_prior_retirement(
            materialize(_build_request_writes(documents, versions), "writes"),
            feed_writes,
        ),
        "writes",
    )
    written_by = F.when(F.isnull("supply"), PUT).otherwise(FEED).alias("written_by")
    write = F.struct(
        "moment", "supply.record_no", written_by, "retire", *_RESPONSE_KEYS
    ).alias("write")
    all_writes = feed_writes.unionByName(puts, allowMissingColumns=True)
    earliest = versions.groupBy(F.col("file_name").alias("file_source")).agg(
        F.min("moment").alias("retire")
    )
    first_versions = materialize(earliest, "file-versions")
    return Timeline(
        records,
        documents,
        first_versions,
        all_writes.select(*_KEY, "moment", write, "supply", "sold_before"),
    )


def _is_sold_since_feed_write() -> Column:
    """Check whether a key was retired between its latest feed record and its latest write, leaving its status SOLD."""
    return F.isnotnull("sold_before") & ~null_as_false(
        F.col("supply.moment") > F.col("sold_before")
    )


def _stored_row_retirement() -> Column:
    """Return the position at which a stored row's source file retires it, if it is unsold and not written first."""
    return F.when(
        is_unsold() & ~null_as_false(F.col("first_write") <= F.col("retire")),
        F.col("retire"),
    )


def _fetch_response(
    updated_at: Column,
    stored_id: Column,
    written_by: Column,
    price: Column,
    status: Column,
    document: Column,
) -> Column:
    """Build the fetch response struct for a row. Fields are ordered so that newer rows compare greater."""
    names = (
        "updated_at",
        "stored_id",
        "written_by",
        "listprice",
        "listingstatus",
        *_RESPONSE_KEYS,
    )
    values = (
        updated_at,
        stored_id,
        written_by,
        price,
        status,
        *(document[name] for name in _RESPONSE_KEYS),
    )
    return F.struct(*(value.alias(name) for name, value in zip(names, values)))


def _fetch_response_after_write() -> Column:
    """Build the response for a key after a write. Its rows then share a timestamp, so the highest id is returned.

    The rows can differ in status only until a feed record updates them. Until then, retirement updates only unsold rows.
    """
    write = F.col("write")
    feed_record = F.col("supply")
    is_sold = _is_sold_since_feed_write()
    has_unsold_row = F.isnull("top") | F.isnotnull("top_unsold")
    can_retire = F.when(feed_record.isNull(), has_unsold_row).otherwise(
        ~feed_record["listingstatus"].eqNullSafe(SOLD)
    )
    is_retired = (
        null_as_false(write["retire"] < F.col("moment")) & ~is_sold & can_retire
    )
    row = F.when(is_retired & feed_record.isNull(), F.col("top_unsold")).otherwise(
        F.col("top")
    )
    price, status = (
        F.nvl2(feed_record, feed_record[name], row[name])
        for name in ("listprice", "listingstatus")
    )
    return _fetch_response(
        _position_timestamp(
            F.when(is_retired, write["retire"]).otherwise(write["moment"])
        ),
        row["id"],
        F.when(is_retired, RETIRED).otherwise(write["written_by"]),
        price,
        F.when(is_retired | is_sold, SOLD).otherwise(status),
        write,
    )


def resolve_fetch_requests(
    current: DataFrame, timeline: Timeline, requests: DataFrame
) -> DataFrame:
    """Resolve each listing_get request to the latest row for its key as of the request time."""
    position = _event_position(
        F.unix_micros("received_at"), _REQUEST_TURN, F.col("seq")
    ).alias("moment")
    fetches = materialize(
        parse_listing_requests(requests, "listing_get").select("seq", *_KEY, position),
        "fetches",
    )
    writes = materialize(
        rows_with_keys(timeline.writes, fetches.select(*_KEY), "moment"), "writes"
    )
    requested_rows = read_keys(
        rows_with_keys(current, fetches.select(*_KEY), "id"), **_RESPONSE_KEYS
    )
    projected = requested_rows.select(
        *_KEY, "id", "updated_at", "listprice", "listingstatus", *_RESPONSE_KEYS
    )
    with_first_version = salted_join(
        projected, timeline.first_versions, ["file_source"], "id"
    )
    with_first_write = salted_join(
        with_first_version,
        writes.groupBy(*_KEY).agg(F.min("moment").alias("first_write")),
        _KEY,
        "id",
    )
    stored = materialize(
        with_first_write.withColumn("retire", _stored_row_retirement()), "stored-rows"
    )
    retired_at = F.col("retire")

    def build_response(updated_at: Column, written_by: str, status: Column) -> Column:
        return _fetch_response(
            updated_at,
            F.col("id"),
            F.lit(written_by),
            F.col("listprice"),
            status,
            F.struct(*_RESPONSE_KEYS),
        )

    # A stored row is valid until it is retired, so a forward as-of join finds the latest row that is still valid.
    inverted_valid_to = _invert_position(F.coalesce(retired_at, _max_position())).alias(
        "back"
    )
    stored_responses = stored.select(
        *_KEY,
        inverted_valid_to,
        build_response(F.col("updated_at"), STORED, F.col("listingstatus")).alias(
            "standing"
        ),
    )
    fetches_with_stored = as_of_join(
        fetches.withColumn("back", _invert_position(F.col("moment"))),
        stored_responses,
        _KEY,
        "back",
    ).drop("back")

    # The highest ids are only needed after a write, when any retirement by a row's original file has already happened.
    row = F.struct(
        "id",
        "listprice",
        F.nvl2(retired_at, F.lit(SOLD), F.col("listingstatus")).alias("listingstatus"),
    )
    stored_events = stored.select(
        *_KEY,
        F.coalesce(retired_at, _invert_position(_max_position())).alias("moment"),
        F.when(
            retired_at.isNotNull(),
            build_response(_position_timestamp(retired_at), RETIRED, F.lit(SOLD)),
        ).alias("retired"),
        row.alias("top"),
        F.when(retired_at.isNull() & is_unsold(), row).alias("top_unsold"),
    )
    events = writes.unionByName(stored_events, allowMissingColumns=True)
    fetches_with_state = as_of_join(
        materialize(fetches_with_stored, "fetches"), events, _KEY, "moment"
    )
    response = F.when(F.isnull("write"), F.greatest("standing", "retired")).otherwise(
        _fetch_response_after_write()
    )
    return fetches_with_state.withColumn("answer", response).select(
        "seq",
        F.col("listing_key").alias("requested_key"),
        F.coalesce("answer.written_by", F.lit(NOT_FOUND)).alias("written_by"),
        *(
            f"answer.{name}"
            for name in (
                "stored_id",
                "listprice",
                "listingstatus",
                *_RESPONSE_KEYS,
                "updated_at",
            )
        ),
    )


def _summarize_writes(timeline: Timeline) -> DataFrame:
    """Materialize each key's first and latest write, latest feed record and latest retirement preceding a write."""
    latest_aggs = (
        F.max(name).alias(name) for name in ("write", "supply", "sold_before")
    )
    first_write = F.min("moment").alias("first_write")
    return materialize(
        timeline.writes.groupBy(*_KEY).agg(first_write, *latest_aggs), "written-keys"
    )


def _with_last_states(
    df: DataFrame, write_summary: DataFrame, timeline: Timeline, current: DataFrame
) -> DataFrame:
    """Join rows of written keys to their write summary, latest feed record (the `fed` struct) and any later document.

    Feed records are joined last so they are shuffled only once, after a Bloom filter drops most superseded records.
    """
    latest_puts = write_summary.filter(F.col("write.written_by") == PUT).select(
        F.col("write.moment.place").alias("seq")
    )
    put_documents = timeline.documents.join(latest_puts, "seq", "left_semi").select(
        *_KEY, F.col("data").alias("entered")
    )
    matched = salted_join(
        df,
        write_summary.join(put_documents, _KEY, "left"),
        _KEY,
        "id",
        "inner",
        keys_like=current,
    )

    latest_record_id = F.struct(*(f"supply.{name}" for name in _PLACE)).alias("place")
    records_with_id = timeline.records.withColumn("place", F.struct(*_PLACE))
    candidates = records_with_id.filter(
        bloom_might_contain(F.col("place"), write_summary.select(latest_record_id))
    )
    feed_listings = to_listings(
        candidates, DocumentLayout.NESTED, F.col("landed_at"), "place"
    )
    feed_values = feed_listings.select(
        "place", F.struct(*SYNCED_COLUMNS, "data").alias("fed")
    )
    return salted_join(
        matched.select("*", latest_record_id), feed_values, ["place"], "id"
    )


def build_final_listings(current: DataFrame, timeline: Timeline) -> DataFrame:
    """Return the listings table after the replay. Existing rows keep their ids and new rows get unused ids.

    The join on listing key never shuffles stored documents: each one is either overwritten or bypasses the join.
    """

    def join_first_versions(df: DataFrame, data: Column) -> DataFrame:
        with_source = df.withColumns(
            {
                "file_source": F.when(is_unsold(), top_level_value(FILE_SOURCE)),
                "data": data,
            }
        )
        return salted_join(with_source, timeline.first_versions, ["file_source"], "id")

    write_summary = _summarize_writes(timeline)
    feed_row = F.col("fed")
    matched, unmatched = split_by_keys(current, write_summary.select(*_KEY), "id")
    final_unwritten = mark_sold(
        join_first_versions(unmatched, F.col("data")),
        _position_timestamp(F.col("retire")),
    )

    listing_id = F.when(
        F.col("first_write.turn") == _FILE_TURN, F.col("listing_key")
    ).alias("listingid")
    new_rows = build_new_listings(write_summary.select(*_KEY, listing_id), current)
    upsert_rows = join_first_versions(matched, F.lit(None).cast("string")).unionByName(
        new_rows, allowMissingColumns=True
    )
    updates = {
        name: F.nvl2(feed_row, feed_row[name], F.col(name)) for name in SYNCED_COLUMNS
    }
    updates["listingstatus"] = F.when(_is_sold_since_feed_write(), SOLD).otherwise(
        updates["listingstatus"]
    )
    updates |= {
        "data": F.coalesce("entered", feed_row["data"]),
        "updated_at": _position_timestamp(F.col("write.moment")),
    }
    # A row retired by its source file before its first write stays SOLD, but the write overwrites its sold markers.
    status = F.nvl2(_stored_row_retirement(), F.lit(SOLD), "listingstatus")
    written = (
        _with_last_states(upsert_rows, write_summary, timeline, current)
        .withColumn("listingstatus", status)
        .withColumns(updates)
    )
    final_written = mark_sold(
        written, _position_timestamp(F.when(is_unsold(), F.col("write.retire")))
    )
    return final_written.select(*current.columns).union(
        final_unwritten.select(*current.columns)
    )
