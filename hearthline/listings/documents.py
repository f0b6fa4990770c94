"""Build and parse listing documents, the JSON objects in the `data` column.

A flat document has both the feed fields and the canonical keys at the top level. A nested document has the canonical
keys and source file name at the top level, and the feed fields in `_raw_data`. Keys are case-sensitive (City vs. CITY).
"""

from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType, VariantType

from hearthline.functions.json_text import STRING_MAP_TYPE, upsert_json_members
from hearthline.functions.status import SOLD
from hearthline.functions.text import null_as_false
from hearthline.functions.times import format_utc
from hearthline.operators.rows import with_columns_once
from hearthline.schemas import CANONICAL_FIELDS, PROMOTED

RAW_DATA = "_raw_data"
FILE_SOURCE = "_file_source"
AUTO_SOLD = "auto_marked_sold"
SOLD_AT = "marked_sold_at"

# The US state assigned to all feed listings.
FEED_STATE = "MA"


class DocumentLayout(StrEnum):
    """Supported layouts for a document built from a feed record."""

    FLAT = "flat"
    NESTED = "nested"


def _canonical_values(modified_at: Column) -> dict[str, Column]:
    feed_values = {
        key: F.col("fields")[field] for key, field in CANONICAL_FIELDS.items()
    }
    return feed_values | {
        "StateOrProvince": F.lit(FEED_STATE),
        "ModificationTimestamp": format_utc(modified_at),
    }


def _document(layout: DocumentLayout, canonical: dict[str, Column]) -> Column:
    if DocumentLayout(layout) is DocumentLayout.FLAT:
        feed_fields = F.map_filter("fields", lambda name, _: ~name.isin(*canonical))
        return F.to_json(
            F.map_concat(
                feed_fields,
                F.map_from_arrays(F.lit(list(canonical)), F.array(*canonical.values())),
            )
        )
    members = canonical | {FILE_SOURCE: F.col("file_name"), RAW_DATA: F.col("fields")}
    return F.to_json(
        F.struct(*(value.alias(key) for key, value in members.items())),
        {"ignoreNullFields": "false"},
    )


def to_listings(
    records: DataFrame, layout: DocumentLayout, updated_at: Column, *extra_cols: str
) -> DataFrame:
    """Convert feed records to listings rows without ids. `extra_cols` names record columns to pass through."""
    canonical = _canonical_values(F.col("updated_at"))

    def get_promoted_value(key: str) -> Column:
        if key in canonical:
            return canonical[key]
        return (
            F.col("fields")[key]
            if layout == DocumentLayout.FLAT
            else F.lit(None).cast("string")
        )

    return records.withColumn("updated_at", updated_at).select(
        "listing_key",
        *(get_promoted_value(key).alias(column) for column, key in PROMOTED.items()),
        _document(layout, canonical).alias("data"),
        "updated_at",
        *extra_cols,
    )


def export_documents(records: DataFrame) -> DataFrame:
    """Serialize each feed record to JSON in both layouts, with top-level and nested key counts."""
    canonical = _canonical_values(F.col("landed_at"))
    field_names = F.map_keys("fields")
    key_counts = {
        DocumentLayout.FLAT: (
            F.size(F.array_union(field_names, F.lit(list(canonical)))),
            F.lit(0),
        ),
        DocumentLayout.NESTED: (
            F.lit(len([*canonical, FILE_SOURCE, RAW_DATA])),
            F.size(field_names),
        ),
    }
    layout_structs = [
        F.struct(
            F.lit(layout.value).alias("shape"),
            top_keys.alias("top_keys"),
            raw_keys.alias("raw_keys"),
            _document(layout, canonical).alias("document"),
        )
        for layout, (top_keys, raw_keys) in key_counts.items()
    ]
    return records.select("*", F.inline_outer(F.array(*layout_structs))).select(
        "file_name",
        "record_no",
        "shape",
        "listing_key",
        "top_keys",
        "raw_keys",
        canonical["City"].alias("city"),
        canonical["BedroomsTotal"].alias("bedrooms_total"),
        "document",
    )


class Key(NamedTuple):
    """A document key and the nesting level to read it from."""

    level: str
    name: str


def top(name: str) -> Key:
    """Reference a top-level key."""
    return Key("top", name)


def raw(name: str) -> Key:
    """Reference a key inside `_raw_data`."""
    return Key("raw", name)


def feed(name: str) -> Key:
    """Reference a feed field in either layout: in `_raw_data` if the document has it, otherwise at the top level."""
    return Key("feed", name)


def _extract_keys(
    listings: DataFrame, keys: dict[str, Key], data_type: DataType
) -> DataFrame:
    top_names = sorted({key.name for key in keys.values() if key.level != "raw"})
    raw_names = sorted({key.name for key in keys.values() if key.level != "top"})

    def build_schema(top_fields: list[str], nested_fields: list[str]) -> StructType:
        schema = StructType([StructField(name, data_type) for name in top_fields])
        return (
            schema.add(RAW_DATA, build_schema(nested_fields, []))
            if nested_fields
            else schema
        )

    # Spark resolves field names case-insensitively, so alias the parsed fields to avoid ambiguous references.
    aliases = {
        name: f"k{index}" for index, name in enumerate(sorted({*top_names, *raw_names}))
    }
    aliased_schema = build_schema(
        [aliases[name] for name in top_names], [aliases[name] for name in raw_names]
    )
    parsed = with_columns_once(
        listings,
        _document=F.from_json("data", build_schema(top_names, raw_names)).cast(
            aliased_schema
        ),
    )

    def get_value(key: Key) -> Column:
        nested_path = f"_document.{RAW_DATA}"
        name = aliases[key.name]
        paths = {"raw": f"{nested_path}.{name}", "top": f"_document.{name}"}
        return F.expr(
            paths.get(
                key.level, f"if({nested_path} IS NULL, {paths['top']}, {paths['raw']})"
            )
        )

    return parsed.withColumns(
        {column: get_value(key) for column, key in keys.items()}
    ).drop("_document")


def read_keys(listings: DataFrame, **keys: Key) -> DataFrame:
    """Add a string column for each document key, null where the key is missing or null.

    Each document is parsed once for all keys, and the parser skips values that were not requested.
    """
    return _extract_keys(listings, keys, StringType())


def read_members(listings: DataFrame, **keys: Key) -> DataFrame:
    """Like read_keys, but add variant columns that are null only where the key is missing. See member_text."""
    return _extract_keys(listings, keys, VariantType())


def member_text(*members: str, absent: str) -> Column:
    """Return the first member present as a string (null for a JSON null), or `absent` if all are missing."""
    return F.coalesce(*members, F.lit(absent).cast("variant")).cast("string")


def top_level_value(name: str) -> Column:
    """Extract the value of one top-level key. For several keys, read_keys is cheaper."""
    return F.get_json_object("data", f"$['{name}']")


def top_level_map() -> Column:
    """Parse all top-level keys and values into a map. Use this when the keys are not known in advance."""
    return F.from_json("data", STRING_MAP_TYPE)


def has_key(name: str) -> Column:
    """Return whether the document has the top-level key. Only documents whose text contains the name are parsed."""
    return null_as_false(
        F.col("data").contains(name)
        & F.array_contains(F.json_object_keys("data"), name)
    )


def mark_document_sold(sold_at: Column) -> Column:
    """Set the auto-sold flag and timestamp in the document. Its status field keeps the last value from the feed."""
    return upsert_json_members(
        F.col("data"), **{AUTO_SOLD: F.lit(True), SOLD_AT: format_utc(sold_at)}
    )


def promote_fields(listings: DataFrame) -> DataFrame:
    """Rebuild the promoted columns from the documents, and count the corrected ones in `changed_columns`.

    A listing that was auto-marked as sold stays sold, even though its document still has the status from the feed.
    """
    keys = {f"_{column}": top(key) for column, key in PROMOTED.items()} | {
        "_retired": top(AUTO_SOLD)
    }
    values = {column: F.col(f"_{column}") for column in PROMOTED}
    values["listingstatus"] = F.nvl2("_retired", F.lit(SOLD), values["listingstatus"])
    changed_count = sum(
        (~F.equal_null(column, value)).cast("int") for column, value in values.items()
    )
    return (
        read_keys(listings, **keys)
        .withColumns(values | {"changed_columns": changed_count})
        .drop(*keys)
    )
