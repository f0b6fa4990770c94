"""Extract the display fields of listing cards from flat or nested documents."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.functions.text import null_as_false
from hearthline.listings.documents import feed, member_text, read_members

# Maps each card field to its source document keys, in order of precedence.
CARD_FIELDS = {
    "list_price": ("LIST_PRICE", "ListPrice"),
    "street_no": ("STREET_NUMBER",),
    "street_name": ("STREET_NAME", "StreetName"),
    "city": ("CITY", "City"),
    "state": ("STATE", "StateOrProvince"),
    "zip_code": ("ZIP_CODE", "PostalCode"),
    "no_bedrooms": ("NO_BEDROOMS", "BedroomsTotal"),
    "no_full_baths": ("NO_FULL_BATHS", "BathroomsFull"),
    "square_feet": ("SQUARE_FEET", "LivingArea"),
    "status": ("STATUS", "ListingStatus"),
    "remarks": ("REMARKS", "PublicRemarks"),
    "latitude": ("LATITUDE", "Latitude"),
    "longitude": ("LONGITUDE", "Longitude"),
    "list_agent_id": ("LIST_AGENT",),
    "list_agent_name": ("LIST_AGENT_NAME",),
}


class Agent(NamedTuple):
    """A site's featured agent. If set, `name` overrides the feed's agent name on cards."""

    id: str
    name: str | None = None


def with_card_fields(
    listings: DataFrame, featured_agent: Agent, fields: Collection[str] = CARD_FIELDS
) -> DataFrame:
    """Add the card fields and `is_featured`. The card's city and coordinates overwrite the promoted columns.

    Fields are read from `_raw_data` if the document has it and from the top level otherwise, never both. The first key
    present is used even if its value is null or empty. A field defaults to '' if none of its keys is present.
    """
    keys, columns = {}, {}
    for name in [*fields, "list_agent_id"]:
        source_keys = {
            f"_{name}_{index}": feed(key) for index, key in enumerate(CARD_FIELDS[name])
        }
        keys |= source_keys
        columns[name] = member_text(*source_keys, absent="")
    columns["is_featured"] = null_as_false(
        columns["list_agent_id"] == featured_agent.id
    )
    if featured_agent.name is not None and "list_agent_name" in columns:
        columns["list_agent_name"] = F.when(
            columns["is_featured"], featured_agent.name
        ).otherwise(columns["list_agent_name"])
    return read_members(listings, **keys).withColumns(columns).drop(*keys)
