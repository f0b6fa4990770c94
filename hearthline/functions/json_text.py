"""Helpers for JSON strings: strict parsing of request bodies and upserting keys into a document."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthline.functions.text import contains_any

STRING_MAP_TYPE = "map<string,string>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_WHITESPACE = " \t\r\n"


def parse_json_object(text: Column) -> Column:
    """Parse a JSON object into a string map, or return null for any other input.

    Spark ignores content after the first value, so the input is wrapped in an array and followed by a sentinel element.
    The sentinel holds the input's hash, so the input cannot forge it, and is the second element only if the object has
    no trailing content. Nested values remain JSON strings.
    """
    checksum = F.md5(text.cast("binary"))
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"seal":"'), checksum, F.lit('"}]')
    )

    def extract_object(parsed: Column) -> Column:
        return F.when(
            (F.size(parsed) == 2) & (F.get(parsed, 1)["seal"] == checksum),
            F.get(parsed, 0),
        )

    return F.transform(
        F.array(
            F.from_json(wrapped_json, f"array<{STRING_MAP_TYPE}>", _STRICT_JSON_OPTIONS)
        ),
        extract_object,
    )[0]


def upsert_json_members(document: Column, **members: Column) -> Column:
    """Add top-level members to a JSON object, replacing existing members with the same names.

    The members are appended to the JSON string after removing any trailing members with those names.
    The document is parsed and reserialized only if one of the names occurs elsewhere in it.
    """
    key_pattern = "|".join(map(re.escape, members))
    pruned = F.regexp_replace(
        document,
        rf'(?:,\s*"(?:{key_pattern})"\s*:\s*(?:\w+|"[^"\\]*")\s*)+(?=}}\s*\z)',
        "",
    )
    other_members = F.map_filter(
        F.from_json(document, "map<string,variant>"), lambda key, _: ~key.isin(*members)
    )
    fast_path = F.when(~contains_any(document, members), document).when(
        ~contains_any(pruned, members), pruned
    )
    trimmed = F.btrim(
        fast_path.otherwise(F.to_json(other_members)), F.lit(_JSON_WHITESPACE)
    )
    object_body = F.btrim(
        F.substr(trimmed, F.lit(2), F.length(trimmed) - 2), F.lit(_JSON_WHITESPACE)
    )
    new_json = F.to_json(
        F.struct(*(value.alias(name) for name, value in members.items())),
        {"ignoreNullFields": "false"},
    )
    return F.concat(
        F.lit("{"),
        F.concat_ws(
            ",", F.nullif(object_body, F.lit("")), F.substr(new_json, F.lit(2))
        ),
    )
