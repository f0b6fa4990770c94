"""Audit listings that mention an agent anywhere in their document, including the remarks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.functions.ordering import descending_time_key, nulls_last
from hearthline.functions.text import non_empty, null_as_empty, strip
from hearthline.listings.documents import (
    RAW_DATA,
    has_key,
    member_text,
    raw,
    read_keys,
    read_members,
    top,
)
from hearthline.operators.mentions import count_mentions
from hearthline.operators.windows import concat_text_by_group, add_row_number
from hearthline.sources.scratch import materialize


def filter_by_agent_mention(listings: DataFrame, agent_id: str) -> DataFrame:
    """Return the rows whose document contains the agent id (case-sensitive)."""
    return listings.filter(F.col("data").contains(agent_id))


def derive_addresses(listings: DataFrame) -> DataFrame:
    """Filter to rows with a nested document and add a formatted `address` and the `list_agent`.

    Missing address parts appear as placeholders and null parts as 'None', so that an auditor can tell them apart.
    """
    address_parts = [
        member_text("_number", absent=""),
        member_text("_street", absent="Unknown Street"),
        member_text("_city", "_town", absent="Unknown City"),
        member_text("_state", absent="Unknown State"),
        member_text("_zip", absent="Unknown Zip"),
    ]
    keys = {
        "_number": raw("STREET_NUMBER"),
        "_street": raw("STREET_NAME"),
        "_city": raw("CITY"),
        "_town": top("City"),
        "_state": raw("STATE"),
        "_zip": raw("ZIP_CODE"),
        "_agent": raw("LIST_AGENT"),
    }
    columns = {
        "address": strip(
            F.format_string(
                "%s %s, %s, %s %s",
                *(F.coalesce(part, F.lit("None")) for part in address_parts)
            )
        ),
        "list_agent": member_text("_agent", absent="Unknown Agent"),
    }
    return (
        read_members(listings.filter(has_key(RAW_DATA)), **keys)
        .withColumns(columns)
        .drop(*keys)
    )


def get_agent_addresses(listings: DataFrame, agent_id: str) -> DataFrame:
    """Return the addresses of the agent's synced listings, numbered in key order so that duplicates are adjacent."""
    with_addresses = derive_addresses(filter_by_agent_mention(listings, agent_id))
    addresses = materialize(
        with_addresses.select(
            "id", "listing_key", "address", "list_agent", "updated_at"
        ),
        "addresses",
    )
    return add_row_number(
        addresses,
        [],
        [*nulls_last("listing_key"), descending_time_key("updated_at"), "id"],
    )


def group_keys_by_property_type(listings: DataFrame, agent_id: str) -> DataFrame:
    """Return the agent's row count and sorted, comma-separated listing keys for each property type."""
    parsed = read_keys(
        filter_by_agent_mention(listings, agent_id), property_type=raw("PROPERTY_TYPE")
    )
    agent_keys = materialize(
        parsed.select("property_type", "listing_key", "id"), "agent-keys"
    )
    grouped = concat_text_by_group(
        agent_keys, ["property_type"], ["listing_key", "id"], "listing_key", ","
    )
    return grouped.select(
        "property_type",
        "row_count",
        null_as_empty(F.col("listing_key")).alias("listing_keys"),
    )


def compute_agent_shortfall(listings: DataFrame, expectations: DataFrame) -> DataFrame:
    """Given distinct (agent_id, expected) rows, count the listings that mention each agent and the shortfall."""
    terms = expectations.withColumnRenamed("agent_id", "term").filter(
        non_empty(F.col("term"))
    )
    return count_mentions(listings, F.col("data"), terms).select(
        F.col("term").alias("agent_id"),
        F.col("mentions").alias("found"),
        "expected",
        (F.col("expected") - F.col("mentions")).alias("shortfall"),
    )


def build_agent_expectations(feed_rows: DataFrame, expected_count: int) -> DataFrame:
    """Return each distinct agent id in the feeds with the same expected listing count."""
    agents = feed_rows.select(F.col("list_agent").alias("agent_id")).distinct()
    return agents.withColumn("expected", F.lit(expected_count).cast("long"))
