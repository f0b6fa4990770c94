"""Maintain two index tables derived from the listings, so searches avoid scanning and parsing every document.

The search table holds the listings with their search fields as columns, sorted by price. The postings table is a
trigram index of its documents. Each is labelled with the listings version it was built from. Searches use an index only
if that version is the latest and otherwise fall back to the listings, so a stale index affects speed but not results.

Refreshes are incremental: only changed rows are parsed and indexed, whichever job changed them. Unchanged rows keep
their fields and row numbers, so their postings stay valid. Postings of deleted rows remain and at worst add a false
positive candidate. A periodic full rebuild removes them and restores the global sort by price.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.listings.finders import Term, search_documents
from hearthline.listings.search_fields import SEARCH_FIELDS, with_search_fields
from hearthline.operators.fetch import rows_with_keys
from hearthline.operators.joins import approx_semi_join, salted_join
from hearthline.operators.trigrams import find_candidate_rows, build_trigram_postings
from hearthline.schemas import SCHEMAS
from hearthline.sources.layout import TableLayout
from hearthline.sources.scratch import materialize, temporary_scratch
from hearthline.sources.warehouse import Table, Warehouse

SEARCH_TABLE = "listing_search"
POSTINGS = "listing_trigrams"

# Run a full rebuild at this write interval, or when this fraction of the rows has been added or removed.
REBUILD_EVERY = 64
REBUILD_SHARE = 0.5

# Index metadata columns: the row number that postings reference, the row hash, and the version that added the row.
_ROW_NO = "row_no"
_DIGEST = "row_digest"
_SINCE = "since_version"

_LABEL = "listings-"


def _get_listings_version(warehouse: Warehouse) -> str:
    return f"{_LABEL}{len(warehouse.table('listings').writes())}"


def _number(version: str) -> int:
    return int(version.removeprefix(_LABEL))


def _get_last_indexed_version(table: Table) -> str | None:
    """Return the base version for an incremental refresh, or None if the table needs a full rebuild."""
    labels = table.labels()
    return (
        labels[-1]
        if len(labels) % REBUILD_EVERY and labels[-1].startswith(_LABEL)
        else None
    )


def _row_digest() -> Column:
    """Return a 128-bit hash of a listing's column values and their null flags."""
    columns = SCHEMAS["listings"].names
    hashes = (
        F.xxhash64(F.lit(salt), *columns, *map(F.isnull, columns)).alias(salt)
        for salt in ("high", "low")
    )
    return F.struct(*hashes)


def _diff_digests(listings: DataFrame, indexed: DataFrame) -> DataFrame:
    """Return the digests whose row counts differ between the two tables. Only digests are shuffled."""
    signed = listings.select(_DIGEST, F.lit(1).alias("sign")).union(
        indexed.select(_DIGEST, F.lit(-1))
    )
    count_diffs = signed.groupBy(_DIGEST).agg(F.sum("sign").alias("balance"))
    return materialize(
        count_diffs.filter("balance != 0").select(_DIGEST), "differences"
    )


def _build_index_rows(
    listings: DataFrame, version: str, start_row_no: int
) -> DataFrame:
    """Convert listings to search table rows, with row numbers assigned in price order."""
    by_price = TableLayout(["price", "id"]).arranged(
        with_search_fields(listings, *SEARCH_FIELDS)
    )
    numbered = by_price.withColumn(
        _ROW_NO, F.monotonically_increasing_id() + start_row_no
    )
    return numbered.withColumn(_SINCE, F.lit(_number(version)))


@temporary_scratch()
def refresh_search_table(warehouse: Warehouse) -> DataFrame:
    """Refresh the search table from the listings if it is stale, and return it."""
    # Within one refresh, row numbers increase with price, so each file segment is sorted by both.
    layout = TableLayout([_ROW_NO], bloom=[_ROW_NO])
    version = _get_listings_version(warehouse)
    table = warehouse.table(SEARCH_TABLE, layout)
    if version in table.labels():
        return table.written(version)
    listings = warehouse.table("listings").read().withColumn(_DIGEST, _row_digest())
    if last_version := _get_last_indexed_version(table):
        indexed = table.written(last_version)
        changed = _diff_digests(listings, indexed)
        row_count, max_row_no = indexed.agg(F.count("*"), F.max(_ROW_NO)).first()
        if changed.count() < REBUILD_SHARE * row_count:
            candidates = approx_semi_join(listings, changed, _DIGEST)
            to_index = salted_join(
                materialize(candidates, "changed-listings"),
                changed,
                [_DIGEST],
                "id",
                "left_semi",
            )
            added = materialize(
                _build_index_rows(
                    to_index.select(*listings.columns), version, max_row_no + 1
                ),
                "search-entries",
            )
            unchanged = salted_join(indexed, changed, [_DIGEST], _ROW_NO, "left_anti")
            return table.replace(added.unionByName(unchanged), version)
    return warehouse.table(SEARCH_TABLE, layout._replace(ranged=False)).replace(
        _build_index_rows(listings, version, 0), version
    )


def refresh_postings(warehouse: Warehouse) -> DataFrame:
    """Refresh the postings table and the search table it references, and return the postings.

    Rows are selected by the version that added them, so a single run catches up on any missed refreshes.
    """
    search_rows = refresh_search_table(warehouse)
    version = _get_listings_version(warehouse)
    # Postings are written in long sorted runs, so a scan can skip to the pages that hold its trigrams in each run.
    table = warehouse.table(POSTINGS, TableLayout([]))
    if version not in table.labels():
        last_version = _get_last_indexed_version(table)
        is_indexed = (
            F.col(_SINCE) <= _number(last_version) if last_version else F.lit(False)
        )
        write = (
            table.replace if search_rows.filter(is_indexed).isEmpty() else table.append
        )
        write(
            build_trigram_postings(search_rows.filter(~is_indexed), "data", _ROW_NO),
            version,
        )
    return table.read()


def get_search_source(warehouse: Warehouse) -> DataFrame:
    """Return the input for listings.search functions: the search table if it is current, otherwise the listings."""
    table = warehouse.table(SEARCH_TABLE)
    version = _get_listings_version(warehouse)
    if version in table.labels():
        return table.written(version).drop(_ROW_NO, _DIGEST, _SINCE)
    return warehouse.table("listings").read()


def hunt(warehouse: Warehouse, terms: Mapping[str, Term]) -> DataFrame:
    """Return the listings whose document contains any of the terms, with a match flag per term.

    If the postings are current, only documents that contain all trigrams of a term are fetched and checked.
    """
    postings = warehouse.table(POSTINGS)
    version = _get_listings_version(warehouse)
    listings = warehouse.table("listings").read()
    if version in postings.labels():
        candidates = find_candidate_rows(
            postings.read(), (term.text for term in terms.values()), _ROW_NO
        )
        search_rows = warehouse.table(SEARCH_TABLE).written(version)
        listings = rows_with_keys(
            search_rows, materialize(candidates, "candidates"), _ROW_NO
        ).select(*listings.columns)
    return search_documents(listings, terms)
