"""Listing searches, featured listings and key lookups for the site.

Filters read from the documents because promoted columns may be null or stale. Only status is read from its column,
since that is where a sync records a sale. Criteria set to None or '' are ignored.
Searches accept either the listings table or the search table with its precomputed fields (see search_fields).
"""

from collections.abc import Collection
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.status import SOLD
from hearthline.functions.text import all_of, any_of, null_as_false, matches_search
from hearthline.listings.cards import CARD_FIELDS, Agent, with_card_fields
from hearthline.listings.changes import parse_listing_requests
from hearthline.listings.documents import Key, raw, read_keys
from hearthline.listings.duplicates import current_listings
from hearthline.listings.search_fields import (
    SEARCH_FIELDS,
    TEXT_FIELDS,
    with_search_fields,
)
from hearthline.operators.fetch import rows_with_keys
from hearthline.operators.joins import salted_join
from hearthline.operators.paging import (
    validate_pagination,
    top_n_rows,
    page,
    with_position,
)
from hearthline.operators.rows import union_with_source

# Maximum page sizes for the main search, simple search and card search.
MAX_PAGE = 50_000
MAX_PRICED_PAGE = 500
MAX_CARDS = 100
DEFAULT_PAGE_SIZE = 25_000

_AGENT_FIELDS = "doc_agent", "raw_agent"


def _is_provided(value: object) -> bool:
    return value is not None and value != ""


def _check_bounds(**bounds: int | None) -> None:
    for name, bound in bounds.items():
        if _is_provided(bound) and bound < 0:
            raise ValueError(f"{name} must not be negative, but is {bound}.")


def _matches_criteria(*criteria: tuple[object, Column]) -> Column:
    """Combine the predicates of (value, predicate) pairs with AND, skipping pairs whose value is not provided."""
    return all_of(predicate for value, predicate in criteria if _is_provided(value))


@dataclass(frozen=True)
class Criteria:
    """Filters for the main search. Price bounds are inclusive, and bedrooms and bathrooms are minimums."""

    city: str | None = None
    state: str | None = None
    min_price: int | None = None
    max_price: int | None = None
    bedrooms: int | None = None
    bathrooms: int | None = None
    status: str | None = None
    exclude_sold: bool = False

    def __post_init__(self) -> None:
        _check_bounds(
            min_price=self.min_price,
            max_price=self.max_price,
            bedrooms=self.bedrooms,
            bathrooms=self.bathrooms,
        )


def newest_order(tie_breaker: str = "id") -> list[Column]:
    """Return a newest-first sort order. All rows in a load share a timestamp, so a tie-breaker is needed."""
    return [F.desc("updated_at"), F.asc(tie_breaker)]


def pinned_order(tie_breaker: str = "id") -> list[Column]:
    """Return the main search's sort order: pinned rows first, then newest first."""
    return [F.desc("pinned"), *newest_order(tie_breaker)]


def _is_pinned(agent_id: str | None) -> Column:
    return null_as_false(
        any_of(F.col(name) == F.lit(agent_id) for name in _AGENT_FIELDS)
    )


def with_pinned(
    listings: DataFrame, agent_id: str | None, **extra_keys: Key
) -> DataFrame:
    """Add a `pinned` flag for the agent's listings in either document layout, plus columns for `extra_keys`."""
    parsed = read_keys(
        listings, **{name: TEXT_FIELDS[name] for name in _AGENT_FIELDS}, **extra_keys
    )
    return parsed.withColumn("pinned", _is_pinned(agent_id)).drop(*_AGENT_FIELDS)


def searchable(listings: DataFrame, agent_id: str | None) -> DataFrame:
    """Add the columns used by the main search: doc_city, doc_state, doc_price, pinned, price, bedrooms and bathrooms.

    The last three are numeric and default to 0 when the document has no valid number.
    """
    field_names = "doc_city", "doc_state", "doc_price", "price", "bedrooms", "bathrooms"
    parsed = with_search_fields(listings, *field_names, *_AGENT_FIELDS)
    return parsed.withColumn("pinned", _is_pinned(agent_id)).drop(*_AGENT_FIELDS)


def filter_listings(
    listings: DataFrame, criteria: Criteria, agent_id: str | None = None
) -> DataFrame:
    """Return all main search matches with the `searchable` columns. `exclude_sold` also drops null statuses."""
    status = F.col("listingstatus")
    predicate = _matches_criteria(
        (criteria.status, status == criteria.status),
        (criteria.exclude_sold or None, status != SOLD),
        (criteria.city, matches_search(F.col("doc_city"), criteria.city or "")),
        (criteria.state, F.col("doc_state") == criteria.state),
        (criteria.min_price, F.col("price") >= criteria.min_price),
        (criteria.max_price, F.col("price") <= criteria.max_price),
        (criteria.bedrooms, F.col("bedrooms") >= criteria.bedrooms),
        (criteria.bathrooms, F.col("bathrooms") >= criteria.bathrooms),
    )
    return searchable(listings, agent_id).filter(predicate)


def search_page(
    listings: DataFrame,
    criteria: Criteria = Criteria(),
    agent_id: str | None = None,
    limit: int = DEFAULT_PAGE_SIZE,
    offset: int = 0,
    tie_breaker: str = "id",
) -> DataFrame:
    """Return one page of main search results, with the agent's listings pinned first."""
    validate_pagination(limit, offset, MAX_PAGE)
    return page(
        filter_listings(listings, criteria, agent_id),
        pinned_order(tie_breaker),
        limit,
        offset,
    )


def get_latest_listings(
    listings: DataFrame, limit: int = 50, offset: int = 0
) -> DataFrame:
    """Return one page of listings, newest first."""
    return page(listings, newest_order(), limit, offset)


def search_priced(
    listings: DataFrame,
    *,
    city: str | None = None,
    state: str | None = None,
    min_price: int | None = None,
    max_price: int | None = None,
    limit: int = 50,
    offset: int = 0,
) -> DataFrame:
    """Return one page of simple search results. Any price bound excludes listings without a valid price."""
    validate_pagination(limit, offset, MAX_PRICED_PAGE)
    _check_bounds(min_price=min_price, max_price=max_price)
    parsed = with_search_fields(
        listings, "doc_city", "doc_state", "doc_price", "stated_price"
    )
    price = F.col("stated_price")
    predicate = _matches_criteria(
        (city, matches_search(F.col("doc_city"), city or "")),
        (state, F.col("doc_state") == state),
        (min_price, price >= min_price),
        (max_price, price <= max_price),
    )
    return get_latest_listings(parsed.filter(predicate), limit, offset)


def search_cards(
    listings: DataFrame,
    featured_agent: Agent,
    *,
    city: str | None = None,
    min_price: int | None = None,
    max_price: int | None = None,
    bedrooms: int | None = None,
    agent_id: str | None = None,
    limit: int = 50,
    fields: Collection[str] = CARD_FIELDS,
) -> DataFrame:
    """Return the newest matches as cards. City, price and bedrooms can match either the raw or the canonical field.

    Bedrooms must match exactly. Numeric criteria set to 0 are ignored.
    """
    validate_pagination(limit, max_limit=MAX_CARDS)
    field_pairs = (
        ("doc_city", "raw_city"),
        ("stated_price", "raw_price"),
        ("stated_bedrooms", "raw_bedrooms"),
    )
    city_cols, price_cols, bedroom_cols = (
        [*map(F.col, names)] for names in field_pairs
    )
    predicate = _matches_criteria(
        (agent_id, F.col("raw_agent") == agent_id),
        (city, any_of(matches_search(column, city or "") for column in city_cols)),
        (min_price or None, any_of(column >= min_price for column in price_cols)),
        (max_price or None, any_of(column <= max_price for column in price_cols)),
        (bedrooms or None, any_of(column == bedrooms for column in bedroom_cols)),
    )
    matched = (
        with_search_fields(listings, "raw_agent", *chain(*field_pairs))
        .filter(predicate)
        .drop(*SEARCH_FIELDS)
    )
    return with_card_fields(get_latest_listings(matched, limit), featured_agent, fields)


def get_featured_with_backfill(
    listings: DataFrame, agent_id: str, limit: int = 6
) -> DataFrame:
    """Return the agent's newest synced listings, filling any remaining slots with the newest other listings."""
    parsed = read_keys(listings, pinned=raw("LIST_AGENT"))
    return page(
        parsed.withColumn("pinned", null_as_false(F.col("pinned") == agent_id)),
        pinned_order(),
        limit,
    )


def get_featured_by_quota(
    listings: DataFrame,
    featured_agent: Agent,
    agent_quota: int = 2,
    other_quota: int = 1,
    fields: Collection[str] = CARD_FIELDS,
) -> DataFrame:
    """Return cards for the newest listings that mention the agent, then the newest that do not, without backfill."""
    mentions_agent = F.col("data").contains(featured_agent.id)
    listings_by_slot = {
        "own": top_n_rows(listings.filter(mentions_agent), newest_order(), agent_quota),
        "other": top_n_rows(
            listings.filter(~mentions_agent), newest_order(), other_quota
        ),
    }
    ranked = with_position(
        union_with_source("slot", listings_by_slot),
        [F.col("slot") != "own", *newest_order()],
    )
    return with_card_fields(ranked, featured_agent, fields)


def fetch_listings(listings: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the latest row, if any, for each `listing_key` in `keys`. On a saved table, most other data is skipped."""
    return current_listings(
        rows_with_keys(listings, keys.select("listing_key"), spread_by="id")
    )


def lookup_listings(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Resolve each listing_get request to the latest row for its key, with `found` set to false if there is none."""
    fetches = parse_listing_requests(requests, "listing_get").select(
        "seq", "listing_key"
    )
    matched = fetch_listings(
        listings.select("listing_key", "id", "data", "updated_at"), fetches
    )
    return salted_join(fetches, matched, ["listing_key"], spread_by="seq").select(
        "seq",
        F.col("listing_key").alias("requested_key"),
        F.isnotnull("id").alias("found"),
        "id",
        "data",
        "updated_at",
    )
