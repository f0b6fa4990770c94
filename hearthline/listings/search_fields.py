"""Extract the searchable fields of a listing document as typed columns.

For the listings table, these fields are parsed from the documents. The search table (see jobs.search_index) stores
them as precomputed columns, so the same search skips parsing and its filters are pushed down to the scan.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.functions.text import number
from hearthline.listings.documents import Key, raw, read_keys, top


class NumericField(NamedTuple):
    """A field read from the first of `keys` that holds a valid number, falling back to `default`."""

    keys: list[Key]
    default: int | None = None


TEXT_FIELDS = {
    "doc_city": top("City"),
    "doc_state": top("StateOrProvince"),
    "doc_price": top("ListPrice"),
    "doc_agent": top("LIST_AGENT"),
    "raw_city": raw("CITY"),
    "raw_agent": raw("LIST_AGENT"),
}
NUMBER_FIELDS = {
    "price": NumericField([top("ListPrice")], 0),
    "bedrooms": NumericField([top("BedroomsTotal"), top("NO_BEDROOMS")], 0),
    "bathrooms": NumericField([top("BathroomsTotalInteger"), top("NO_FULL_BATHS")], 0),
    "stated_price": NumericField([top("ListPrice")]),
    "stated_bedrooms": NumericField([top("BedroomsTotal")]),
    "raw_price": NumericField([raw("LIST_PRICE")]),
    "raw_bedrooms": NumericField([raw("NO_BEDROOMS")]),
}
SEARCH_FIELDS = [*TEXT_FIELDS, *NUMBER_FIELDS]


def with_search_fields(listings: DataFrame, *field_names: str) -> DataFrame:
    """Add the requested fields, parsing each document once. This is a no-op if all search fields are present."""
    if set(SEARCH_FIELDS) <= set(listings.columns):
        return listings
    numeric_fields = {
        name: NUMBER_FIELDS[name] for name in field_names if name not in TEXT_FIELDS
    }
    temp_cols = {
        key: f"_{key.level}_{key.name}"
        for field in numeric_fields.values()
        for key in field.keys
    }
    text_fields = {
        name: TEXT_FIELDS[name] for name in field_names if name in TEXT_FIELDS
    }
    parsed = read_keys(
        listings, **text_fields, **{column: key for key, column in temp_cols.items()}
    )
    numeric_exprs = {
        name: F.coalesce(
            *(number(F.col(temp_cols[key])) for key in keys), F.lit(default)
        )
        for name, (keys, default) in numeric_fields.items()
    }
    return parsed.withColumns(numeric_exprs).drop(*temp_cols.values())
