"""Data quality queries for the listings table, covering duplicates, statuses, JSON documents and agents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.listings import agents, duplicates, finders, profiling, statuses
from hearthline.listings.search import DEFAULT_PAGE_SIZE
from hearthline.plans.site import FEATURED_AGENT
from hearthline.sources.tables import read_table

EXPECTED_LISTINGS_PER_AGENT = 3


def key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each key column for uniqueness and report its duplicate counts."""
    return duplicates.profile_key_uniqueness(
        read_table(spark, data_dir, "listings"), ["id", *duplicates.KEY_COLUMNS]
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate values in the three key columns, with their first and last write timestamps."""
    return duplicates.find_duplicate_keys(read_table(spark, data_dir, "listings"))


def duplicate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most duplicated combinations of street, city and price."""
    return duplicates.find_duplicate_addresses(read_table(spark, data_dir, "listings"))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest groups of rows that match on the listing key and all promoted columns."""
    return duplicates.find_duplicate_rows(
        read_table(spark, data_dir, "listings")
    ).select(
        "position",
        "first_id",
        "listing_key",
        "listprice",
        "listingstatus",
        "modificationtimestamp",
        "row_count",
    )


def duplicate_number_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows for the ten most duplicated listing numbers."""
    members_df = duplicates.get_duplicate_group_members(
        read_table(spark, data_dir, "listings")
    )
    rank_columns = ["field_value", "value_rank", "row_count", "position"]
    return members_df.select(
        "id", *rank_columns, "listing_key", "street_name", "list_agent", "updated_at"
    )


def relisted_property_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row to a property cluster based on shared keys, listing numbers or addresses."""
    return duplicates.cluster_relisted_properties(
        read_table(spark, data_dir, "listings")
    )


def load_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listing writes per second and for the ten busiest minutes to detect duplicate loads."""
    return profiling.detect_load_bursts(read_table(spark, data_dir, "listings"))


def key_prefix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sample, real and other listings, classified by key prefix."""
    return profiling.count_by_key_prefix(read_table(spark, data_dir, "listings"))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten city and state pairs by listing count, excluding test rows."""
    return profiling.get_top_cities(read_table(spark, data_dir, "listings"))


def document_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen most common top-level document keys."""
    return profiling.count_document_keys(read_table(spark, data_dir, "listings"))


def profile_status_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for every column and document key whose name contains "status"."""
    return profiling.profile_fields(read_table(spark, data_dir, "listings"), "status")


def approx_document_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each document key's presence, completeness and approximate cardinality."""
    return profiling.profile_documents(read_table(spark, data_dir, "listings"))


def status_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per status code and report how many are not mapped to a site category."""
    return statuses.compute_status_coverage(read_table(spark, data_dir, "listings"))


def status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of listings per document status."""
    return statuses.compute_status_distribution(read_table(spark, data_dir, "listings"))


def status_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common pairs of column status and document status."""
    return statuses.compute_status_crosstab(read_table(spark, data_dir, "listings"))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per site filter category, separately by column status and document status."""
    status_sources = {
        "column": F.col("listingstatus"),
        "document": statuses.document_status(),
    }
    return statuses.category_counts(
        read_table(spark, data_dir, "listings"), status_sources
    )


def page_status_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per status within and beyond the first page of the unfiltered search."""
    return statuses.page_status_split(
        read_table(spark, data_dir, "listings"),
        FEATURED_AGENT.id,
        [DEFAULT_PAGE_SIZE, 100],
    )


def sold_rank_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sold listings within and beyond the search page limit."""
    return statuses.sold_rank_buckets(
        read_table(spark, data_dir, "listings"),
        FEATURED_AGENT.id,
        [DEFAULT_PAGE_SIZE, 50],
    )


def sold_like_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with any variant of the sold status, with a flag for each match rule."""
    candidates_df = finders.find_sold_candidates(
        read_table(spark, data_dir, "listings")
    )
    flag_columns = ["exact_match", "column_like", "document_like"]
    return candidates_df.select(
        "id",
        "listing_key",
        F.col("listingstatus").alias("column_status"),
        "doc_status",
        *flag_columns
    )


def suspected_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active listings whose low price suggests they are rentals."""
    rentals_df = finders.find_suspected_rentals(read_table(spark, data_dir, "listings"))
    return rentals_df.select(
        "id",
        "listing_key",
        "listprice",
        "price",
        "streetname",
        "city",
        "total",
        "report_position",
    )


def agent_listing_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a formatted address for every synced listing that mentions the featured agent."""
    addresses_df = agents.get_agent_addresses(
        read_table(spark, data_dir, "listings"), FEATURED_AGENT.id
    )
    return addresses_df.select(
        "id", "position", "listing_key", "address", "list_agent", "updated_at"
    )


def agent_keys_by_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of listings that mention the featured agent, grouped by property type."""
    return agents.group_keys_by_property_type(
        read_table(spark, data_dir, "listings"), FEATURED_AGENT.id
    )


def agent_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of stored listings that mention each feed agent with the expected count."""
    expectations_df = agents.build_agent_expectations(
        read_table(spark, data_dir, "feed_rows"), EXPECTED_LISTINGS_PER_AGENT
    )
    return agents.compute_agent_shortfall(
        read_table(spark, data_dir, "listings"), expectations_df
    )
