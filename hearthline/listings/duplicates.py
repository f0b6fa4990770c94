"""Find and remove duplicate listings. The table has no unique constraint, so repeated loads create duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.ordering import descending_int_key, descending_time_key
from hearthline.functions.text import (
    all_of,
    empty_as_null,
    null_as_false,
    non_empty,
    null_as_empty,
    normalize_text,
)
from hearthline.listings.documents import feed, read_keys, top
from hearthline.operators.components import with_clusters
from hearthline.operators.joins import salted_join
from hearthline.operators.paging import largest_groups
from hearthline.operators.rows import last_per_key
from hearthline.operators.windows import add_row_number
from hearthline.schemas import PROMOTED
from hearthline.sources.scratch import materialize

KEY_COLUMNS = ("listing_key", "listingid", "listingkey")
MAX_REPORTED_DUPLICATES = 5


class DuplicateKeyError(ValueError):
    """Raised when a key column has duplicates. `offenders` maps the most frequent duplicate values to their counts."""

    def __init__(self, column: str, duplicate_counts: dict[str | None, int]):
        super().__init__(
            f"{column} is not unique. The most repeated values and their counts: {duplicate_counts}"
        )
        self.offenders = duplicate_counts


def current_listings(listings: DataFrame) -> DataFrame:
    """Return the latest row for each non-null key. Select the columns you need first, as all columns are shuffled."""
    return last_per_key(
        listings.filter(F.isnotnull("listing_key")),
        ["listing_key"],
        ["updated_at", "id"],
    )


def _keep_last(listings: DataFrame, order_by: list[str]) -> DataFrame:
    deduplicated = last_per_key(
        listings, ["listing_key"], order_by, removed=F.count("*") - 1
    )
    return deduplicated.select(*listings.columns, "removed")


def dedup_latest(listings: DataFrame) -> DataFrame:
    """Keep the latest row for each key and count the dropped duplicates in `removed`. Null keys form one group."""
    return _keep_last(listings, ["updated_at", "id"])


def dedup_max_id(listings: DataFrame) -> DataFrame:
    """Like dedup_latest, but keep the last inserted row (highest id), regardless of `updated_at`."""
    return _keep_last(listings, ["id"])


def with_superseded(listings: DataFrame) -> DataFrame:
    """Add the `superseded` and `still_repeated` flags. A row is superseded if its key has a strictly newer row.

    A row is still repeated if it ties with another for its key's latest timestamp. Both flags are false for null keys.
    """
    version_counts = (
        listings.filter(F.isnotnull("listing_key"))
        .groupBy("listing_key", "updated_at")
        .count()
    )
    key_stats = version_counts.groupBy("listing_key").agg(
        F.max("updated_at").alias("_latest"),
        F.max_by("count", "updated_at").alias("_tied"),
        F.sum("count").alias("_rows"),
    )
    joined = salted_join(
        listings, key_stats.filter("_rows > 1"), ["listing_key"], spread_by="id"
    )
    superseded = null_as_false(F.col("updated_at") < F.col("_latest"))
    still_repeated = ~superseded & null_as_false(F.col("_tied") > 1)
    return joined.select(
        *listings.columns,
        superseded.alias("superseded"),
        still_repeated.alias("still_repeated"),
    )


def dedup_latest_with_ties(listings: DataFrame) -> DataFrame:
    """Drop rows superseded by a strictly newer row with the same key, keeping ties."""
    return with_superseded(listings).filter("NOT superseded").drop("superseded")


def _value_counts(
    df: DataFrame, columns: Sequence[str], *aggregations: Column
) -> DataFrame:
    pairs = (
        F.struct(F.lit(name), F.col(name).cast("string").alias("value"))
        for name in columns
    )
    unpivoted = df.select(
        "*", F.inline(F.array(*pairs)).alias("key_column", "key_value")
    )
    return unpivoted.groupBy("key_column", "key_value").agg(
        F.count("*").alias("row_count"), *aggregations
    )


def find_duplicate_keys(
    listings: DataFrame, columns: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Return the duplicate values of each key column, including null, with their earliest and latest `updated_at`."""
    timestamp_aggs = F.min("updated_at").alias("first_seen"), F.max("updated_at").alias(
        "last_seen"
    )
    return _value_counts(listings, columns, *timestamp_aggs).filter("row_count > 1")


def profile_key_uniqueness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of uniqueness metrics per column. Multiple nulls count as duplicates."""
    row_count = F.col("row_count")

    def build_metrics(column: str) -> Column:
        matches_column = F.col("key_column") == column
        duplicate_key_count = F.count_if(matches_column & (row_count > 1))
        return F.struct(
            F.lit(column).alias("key_column"),
            F.zeroifnull(F.sum(F.when(matches_column, row_count))).alias("total_rows"),
            F.count_if(matches_column & F.isnotnull("key_value")).alias(
                "distinct_keys"
            ),
            duplicate_key_count.alias("repeated_keys"),
            F.zeroifnull(F.sum(F.when(matches_column, row_count - 1))).alias(
                "surplus_rows"
            ),
            (duplicate_key_count == 0).alias("is_unique"),
        )

    metrics = _value_counts(df, columns).agg(
        F.array(*map(build_metrics, columns)).alias("verdicts")
    )
    return metrics.select(F.inline_outer("verdicts"))


def check_unique(df: DataFrame, column: str = "listing_key") -> DataFrame:
    """Validate uniqueness before a write: return `df` if the column is unique, otherwise raise DuplicateKeyError."""
    duplicates = _value_counts(df, [column]).filter("row_count > 1")
    top_duplicates = (
        duplicates.orderBy(F.desc("row_count"), F.asc_nulls_last("key_value"))
        .limit(MAX_REPORTED_DUPLICATES)
        .collect()
    )
    if top_duplicates:
        raise DuplicateKeyError(
            column, {row.key_value: row.row_count for row in top_duplicates}
        )
    return df


def find_duplicate_addresses(listings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most frequent duplicate combinations of street, city and price, compared as exact strings."""
    group_cols = ["streetname", "city", "listprice"]
    counts = (
        listings.dropna(subset=["streetname", "city"])
        .groupBy(*group_cols)
        .agg(F.count("*").alias("row_count"))
    )
    return largest_groups(counts.filter("row_count > 1"), group_cols, top_n)


def find_duplicate_rows(listings: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the largest groups of rows with identical keys and promoted columns."""
    groups = listings.groupBy("listing_key", *PROMOTED).agg(
        F.min("id").alias("first_id"), F.count("*").alias("row_count")
    )
    return largest_groups(groups.filter("row_count > 1"), ["first_id"], top_n)


def find_duplicate_field_values(field_values: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most frequent duplicates in the `field_value` column, with their `value_rank`."""
    counts = (
        field_values.groupBy("field_value")
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )
    return largest_groups(counts, ["field_value"], top_n).withColumnRenamed(
        "position", "value_rank"
    )


def get_duplicate_group_members(
    listings: DataFrame, field: str = "MLS_NUMBER", top_n: int = 10
) -> DataFrame:
    """Return all rows in the largest duplicate groups of a top-level document key, numbered newest first per group."""
    parsed = read_keys(
        listings,
        field_value=top(field),
        street_name=top("STREET_NAME"),
        list_agent=top("LIST_AGENT"),
    )
    projected = parsed.select(
        "id", "field_value", "listing_key", "street_name", "list_agent", "updated_at"
    )
    field_values = materialize(projected.dropna(subset="field_value"), "field-values")
    top_duplicates = materialize(
        find_duplicate_field_values(field_values, top_n), "top-values"
    )
    members = field_values.join(F.broadcast(top_duplicates), "field_value")
    return add_row_number(
        members,
        ["value_rank"],
        [descending_time_key("updated_at"), descending_int_key("id")],
    )


def cluster_relisted_properties(listings: DataFrame) -> DataFrame:
    """Cluster rows for the same property, using connected components over shared keys, MLS numbers or addresses."""
    parsed = read_keys(
        listings,
        mls_number=feed("MLS_NUMBER"),
        town=feed("TOWN_NUM"),
        house=feed("STREET_NUMBER"),
        street=feed("STREET_NAME"),
        unit=feed("UNIT_NO"),
    )
    building_cols = [F.col(name) for name in ("town", "house", "street")]
    address = F.to_json(
        F.array(
            *(
                normalize_text(null_as_empty(part))
                for part in (*building_cols, F.col("unit"))
            )
        )
    )
    tokens = F.array(
        F.concat(F.lit("key:"), empty_as_null(F.col("listing_key"))),
        F.concat(F.lit("number:"), empty_as_null(F.col("mls_number"))),
        F.when(all_of(non_empty(F.trim(part)) for part in building_cols), address),
    )
    clustered = with_clusters(
        parsed.select("id", "listing_key", "updated_at", tokens.alias("tokens")),
        cluster_rows=F.count("*"),
        cluster_keys=F.count_distinct("listing_key"),
        latest_id=F.max_by("id", F.struct("updated_at", "id")),
    )
    is_latest = (F.col("id") == F.col("latest_id")).alias("is_latest")
    return clustered.select(
        "id", "listing_key", "cluster_id", "cluster_rows", "cluster_keys", is_latest
    )
