"""Match listings to agent-drawn neighborhood polygons and to the contacts who follow those neighborhoods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.crm.quality import filter_valid_references
from hearthline.functions.status import CATEGORIES
from hearthline.functions.text import parse_coordinate, null_as_false
from hearthline.listings.documents import feed, read_keys
from hearthline.listings.duplicates import current_listings
from hearthline.listings.search import pinned_order
from hearthline.operators.joins import salted_join
from hearthline.operators.paging import top_per_group
from hearthline.operators.spatial import join_points_to_polygons
from hearthline.sources.scratch import materialize


def listings_in_neighborhoods(
    listings: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """Join the latest row of each listing to every neighborhood whose boundary contains it."""
    extracted = read_keys(
        listings, x=feed("LONGITUDE"), y=feed("LATITUDE"), list_agent=feed("LIST_AGENT")
    )
    points = extracted.withColumns(
        {axis: parse_coordinate(F.col(axis)) for axis in ("x", "y")}
    ).select(
        "listing_key",
        "id",
        "updated_at",
        "listingstatus",
        "listprice",
        "list_agent",
        "x",
        "y",
    )
    polygons = neighborhoods.select(
        F.col("id").alias("neighborhood_id"), "name", "geojson"
    )
    return join_points_to_polygons(
        current_listings(points), "x", "y", polygons, "geojson"
    ).drop("x", "y")


def listing_suggestions(
    listings: DataFrame,
    neighborhoods: DataFrame,
    links: DataFrame,
    contacts: DataFrame,
    agent_id: str,
    limit: int = 6,
) -> DataFrame:
    """Return the top for-sale listings for each contact from the neighborhoods they follow.

    Listings in a primary neighborhood rank first, then the agent's own, then the newest. Only a neighborhood's
    top `limit` listings can be suggested through it, so the rest are pruned before the join to `links`.
    """
    matched = listings_in_neighborhoods(listings, neighborhoods)
    for_sale = matched.filter(F.col("listingstatus").isin(*CATEGORIES["For Sale"]))
    listing_cols = ["listing_key", "id", "updated_at", "pinned"]
    flagged = for_sale.withColumn(
        "pinned", null_as_false(F.col("list_agent") == agent_id)
    ).select("neighborhood_id", *listing_cols)
    top_listings = materialize(
        top_per_group(flagged, ["neighborhood_id"], pinned_order(), limit),
        "neighborhood-best",
    )

    valid_links = filter_valid_references(links, "contact_id", contacts)
    joined = salted_join(
        valid_links,
        top_listings,
        ["neighborhood_id"],
        spread_by="contact_id",
        how="inner",
    )
    candidates = joined.groupBy("contact_id", *listing_cols).agg(
        null_as_false(F.bool_or("is_primary")).alias("in_primary")
    )
    suggestions = top_per_group(
        candidates, ["contact_id"], [F.desc("in_primary"), *pinned_order()], limit
    )
    return suggestions.select("contact_id", "position", "listing_key", "in_primary")
