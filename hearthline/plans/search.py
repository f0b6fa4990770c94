"""Queries that search, feature and look up listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.status import ACTIVE
from hearthline.jobs import search_index
from hearthline.jobs.load import rebuild_listings
from hearthline.jobs.requests import upsert_manual_listings
from hearthline.listings import finders, search
from hearthline.listings.cards import CARD_FIELDS, with_card_fields
from hearthline.listings.documents import FILE_SOURCE, top_level_value
from hearthline.listings.finders import Term
from hearthline.listings.search import Criteria
from hearthline.listings.search_log import resolve_search_requests
from hearthline.operators.rows import union_with_source
from hearthline.plans.site import FEATURED_AGENT
from hearthline.sources.tables import read_table
from hearthline.sources.warehouse import Warehouse

STARTER_HOMES = Criteria(
    min_price=100_000, max_price=400_000, bedrooms=2, exclude_sold=True
)
TOWN_SEARCH = Criteria(
    city="10", state="MA", max_price=900_000, bathrooms=1, status=ACTIVE
)

# Search terms for locating a missing listing, keyed by match flag column.
CLUES = {
    "has_number": Term("41000001"),
    "has_street": Term("Quillon Street"),
    "has_word": Term("TARNWOOD", ignore_case=True),
}


def _select_search_results(results_df: DataFrame, *more: str) -> DataFrame:
    display_cols = F.col("doc_price").alias("list_price"), F.col("doc_city").alias(
        "city"
    )
    return results_df.select(
        "position", "id", "listing_key", *display_cols, *more, "updated_at"
    )


def _run_sample_searches(listings: DataFrame) -> DataFrame:
    homes_df = search.search_page(listings, STARTER_HOMES, FEATURED_AGENT.id, limit=50)
    town_df = search.search_page(listings, TOWN_SEARCH, FEATURED_AGENT.id, offset=1)
    return union_with_source(
        "search",
        {
            "homes": _select_search_results(homes_df, "listingstatus"),
            "town": _select_search_results(town_df, "listingstatus"),
        },
    )


def search_listings_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search pages for starter homes and a town's active listings, with the featured agent pinned first."""
    return _run_sample_searches(read_table(spark, data_dir, "listings"))


def indexed_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the `search_listings_page` searches on a new search table, with predicate pushdown and no JSON parsing."""
    return _run_sample_searches(
        search_index.refresh_search_table(Warehouse.scratch(spark, data_dir))
    )


def search_listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search raw and canonical fields and return the latest cards, for all agents and for the featured agent."""
    listings = read_table(spark, data_dir, "listings")
    criteria = {
        "city": "velm",
        "min_price": 200_000,
        "max_price": 900_000,
        "bedrooms": 3,
    }
    display_cols = ["list_price", "street_name", "city", "status"]
    pages = {
        name: search.search_cards(
            listings, FEATURED_AGENT, agent_id=agent_id, fields=display_cols, **criteria
        )
        for name, agent_id in {"all": None, "agent": FEATURED_AGENT.id}.items()
    }
    return union_with_source("search", pages).select(
        "search", "position", "id", "listing_key", *display_cols, "is_featured"
    )


def search_priced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second page of a simple search that excludes listings without a valid price."""
    listings = read_table(spark, data_dir, "listings")
    return _select_search_results(
        search.search_priced(
            listings, city="1", state="MA", max_price=800_000, limit=50, offset=50
        )
    )


def load_then_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the listings table from the feed files, then search it for starter homes."""
    listings = rebuild_listings(
        Warehouse.scratch(spark), read_table(spark, data_dir, "feed_files")
    )
    return search.search_page(
        listings, STARTER_HOMES, FEATURED_AGENT.id, limit=50, tie_breaker="listing_key"
    ).select(
        "position",
        "listing_key",
        F.col("listprice").alias("list_price"),
        "city",
        F.col("bedroomstotal").alias("bedrooms"),
        F.col("listingstatus").alias("status"),
        top_level_value(FILE_SOURCE).alias("file_source"),
        "updated_at",
    )


def batch_listing_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total match count and top result for each search in the request log."""
    requests = read_table(spark, data_dir, "api_requests")
    return resolve_search_requests(
        requests, read_table(spark, data_dir, "listings"), FEATURED_AGENT.id
    )


def featured_pinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six featured listings: the featured agent's latest, backfilled with other agents' listings."""
    featured_df = search.get_featured_with_backfill(
        read_table(spark, data_dir, "listings"), FEATURED_AGENT.id
    )
    return featured_df.select(
        "position",
        "id",
        "listing_key",
        "pinned",
        "listprice",
        "listingstatus",
        "updated_at",
    )


def featured_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three home page listings: the latest two that mention the featured agent and the latest that does not."""
    display_cols = ["list_price", "street_name", "list_agent_id"]
    featured_df = search.get_featured_by_quota(
        read_table(spark, data_dir, "listings"), FEATURED_AGENT, fields=display_cols
    )
    return featured_df.select("position", "slot", "id", "listing_key", *display_cols)


def listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each listing into its card display fields."""
    cards = with_card_fields(read_table(spark, data_dir, "listings"), FEATURED_AGENT)
    return cards.select(
        "id", F.col("listing_key").alias("list_no"), *CARD_FIELDS, "is_featured"
    )


def lookup_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each lookup by listing key, including requests with no match."""
    return search.lookup_listings(
        read_table(spark, data_dir, "api_requests"),
        read_table(spark, data_dir, "listings"),
    )


def lookup_written_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `lookup_listings` against the table layout that all jobs write: sorted by key, with Bloom filters."""
    table = Warehouse.scratch(spark, data_dir).table("listings")
    return search.lookup_listings(
        read_table(spark, data_dir, "api_requests"), table.replace(table.read())
    )


def _flag_matched_terms(results_df: DataFrame) -> DataFrame:
    flagged_df = finders.with_match_flags(
        results_df, {"has_agent": Term(FEATURED_AGENT.id)}
    )
    return flagged_df.select(
        "id", "listing_key", "listprice", "listingstatus", *CLUES, "has_agent"
    )


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full-text document search for a missing listing and flag which terms matched."""
    return _flag_matched_terms(
        finders.search_documents(read_table(spark, data_dir, "listings"), CLUES)
    )


def indexed_document_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the `search_documents` query using a newly built trigram index to prune candidate documents."""
    warehouse = Warehouse.scratch(spark, data_dir)
    search_index.refresh_postings(warehouse)
    return _flag_matched_terms(search_index.hunt(warehouse, CLUES))


def refreshed_document_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the `search_documents` query after the day's manual upserts and an incremental trigram index refresh.

    Listings created by the upserts have a null `id` in the result.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    search_index.refresh_postings(warehouse)
    upsert_manual_listings(warehouse, read_table(spark, data_dir, "api_requests"))
    search_index.refresh_postings(warehouse)
    max_stored_id = read_table(spark, data_dir, "listings").agg(F.max("id")).scalar()
    stored_id = F.when(F.col("id") <= max_stored_id, F.col("id"))
    return _flag_matched_terms(search_index.hunt(warehouse, CLUES)).withColumn(
        "id", stored_id
    )


def find_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up two addresses by street and house number, each falling back to a street-only match."""
    results_df = finders.find_by_address(
        read_table(spark, data_dir, "listings"), "quillon", ["27", "9999"]
    )
    return results_df.select(
        "wanted_number",
        "id",
        "tier",
        "listing_key",
        "street_number",
        "street_name",
        "list_price",
        "listingstatus",
    )


def street_or_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that may belong to the featured agent, matching on street name or agent ID."""
    results_df = finders.find_by_street_or_agent(
        read_table(spark, data_dir, "listings"), ["quillon", "wood"], FEATURED_AGENT.id
    )
    return results_df.select(
        "id", "listing_key", "list_agent", "street_name", "list_price"
    )


def price_band_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings in two low price bands, one filtered on the promoted column and one on the document field."""
    listings = read_table(spark, data_dir, "listings")
    bands = {
        "column": finders.filter_by_price_range(
            listings, 6_000, 8_000, F.col("listprice"), status=ACTIVE
        ),
        "document": finders.filter_by_price_range(
            listings, 6_000, 7_000, top_level_value("ListPrice")
        ),
    }
    return union_with_source("band", bands).select(
        "band", "id", "listing_key", "price", "listingstatus", "streetname", "city"
    )
