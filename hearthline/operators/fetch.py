"""Fetch rows by key, using predicate pushdown to skip the parts of a stored table that cannot match.

A plain join scans the whole table. Here the keys become a filter that Spark pushes down to the Parquet reader. This
reduces I/O on a table clustered by that key (see sources.layout), and returns the same rows for any other layout.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.operators.joins import bloom_might_contain, salted_join
from hearthline.operators.sizes import is_broadcastable
from hearthline.sources.scratch import materialize

# Up to this many keys are pushed down individually, which skips row groups and pages using min/max statistics.
MAX_SOUGHT_KEYS = 200

# Up to this many keys are pushed down as a single set, which skips row groups using their Bloom filters.
MAX_LISTED_KEYS = 10_000

# Maximum length of an IN list whose values Spark pushes down individually.
SHORT_LIST = 10


def key_filter(keys: DataFrame) -> Column:
    """Build a predicate matching the string or integer values in the single column of `keys`, using its name and type.

    Up to MAX_LISTED_KEYS keys are collected to the driver. Beyond that, the predicate uses a range check and a Bloom
    filter, so it allows a few false positives. Null keys never match.
    """
    [(key_col, key_type)] = keys.dtypes
    distinct_keys = materialize(keys.dropna().distinct(), "keys")
    # Keys come from requests, so hex-encode them to prevent SQL injection.
    hex_keys = distinct_keys.select(F.hex(F.col(key_col).cast("string"))).take(
        MAX_LISTED_KEYS + 1
    )
    if len(hex_keys) > MAX_LISTED_KEYS:
        min_key, max_key = distinct_keys.agg(F.min(key_col), F.max(key_col)).first()
        return F.col(key_col).between(min_key, max_key) & bloom_might_contain(
            F.col(key_col), distinct_keys
        )
    literals = [f"CAST(string(X'{hex_key}') AS {key_type})" for hex_key, in hex_keys]
    chunk_size = SHORT_LIST if len(literals) <= MAX_SOUGHT_KEYS else len(literals)
    in_lists = (
        ", ".join(literals[start : start + chunk_size])
        for start in range(0, len(literals), chunk_size)
    )
    return F.expr(
        " OR ".join(f"`{key_col}` IN ({in_list})" for in_list in in_lists) or "false"
    )


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply `key_filter` to the table, unless it is so small that a full scan is cheaper than building the filter."""
    if is_broadcastable(table):
        return table
    [(key_col, key_type)] = table.select(*keys.columns).dtypes
    return table.filter(key_filter(keys.select(F.col(key_col).try_cast(key_type))))


def rows_with_keys(
    table: DataFrame, keys: DataFrame, spread_by: Column | str
) -> DataFrame:
    """Return exactly the rows that match `keys`. Prefiltering keeps nearly all other rows out of the shuffle."""
    matched = salted_join(
        prefilter_by_keys(table, keys),
        keys.distinct(),
        keys.columns,
        spread_by,
        "left_semi",
    )
    return matched.select(*table.columns)


def split_by_keys(
    table: DataFrame, keys: DataFrame, spread_by: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Split a table into probable matches for the materialized `keys` and the exact set of unmatched rows.

    Keys are shuffled, but very few full rows are. The first result may contain false positives, which also appear
    in the second, so follow it with an exact join.
    """
    [(key_col, key_type)] = table.select(*keys.columns).dtypes
    keys = keys.select(F.col(key_col).try_cast(key_type))
    if is_broadcastable(keys):
        return tuple(
            table.join(keys, key_col, how).select(*table.columns)
            for how in ("left_semi", "left_anti")
        )
    might_match = F.isnotnull(key_col) & bloom_might_contain(F.col(key_col), keys)
    false_positives = materialize(
        table.filter(might_match).select(key_col).subtract(keys), "keys"
    )
    return table.filter(might_match), table.filter(~might_match).union(
        rows_with_keys(table, false_positives, spread_by)
    )
