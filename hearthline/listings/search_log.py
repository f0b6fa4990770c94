"""Evaluate a full log of main search requests in one batch job.

Evaluating every search against every listing would require a cross join. Instead, prices are bucketed at the searches'
bounds and listings are pre-aggregated by city and price block (see operators.ranges). Each city term rolls up only the
blocks its searches need, and each search reads the few blocks that cover its price range. The remaining filters are
applied to these aggregates, which have one row per combination of state, status, bedrooms and bathrooms.

Searches with no city, or only wildcards, would match nearly every city, so they use aggregates by city name length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.json_text import parse_json_object
from hearthline.functions.ordering import descending_time_key
from hearthline.functions.status import SOLD
from hearthline.functions.text import (
    all_of,
    empty_as_null,
    null_as_false,
    null_as_empty,
)
from hearthline.listings.search import searchable
from hearthline.operators.joins import salted_join
from hearthline.operators.mentions import matching_terms
from hearthline.operators.ranges import (
    BLOCK_COLUMNS,
    block_widths,
    explode_range_blocks,
    explode_point_blocks,
    slots,
)
from hearthline.operators.rows import with_columns_once
from hearthline.session import run_concurrently
from hearthline.sources.scratch import materialize

_FILTER_COLUMNS = ["doc_state", "listingstatus", "bedrooms", "bathrooms"]


def _min_length_pattern(min_length: Column) -> Column:
    """Build a LIKE pattern for city names of at least `min_length`. -1 yields '', which also matches missing cities."""
    return F.when(
        min_length >= 0, F.concat(F.lit("%"), F.repeat(F.lit("_"), min_length))
    ).otherwise("")


def _parse_search_requests(requests: DataFrame) -> DataFrame:
    """Parse each well-formed listing_search request into a `search` struct, where null marks an omitted criterion.

    The price range is the half-open interval [`start`, `end`), in cents.
    """
    body = F.col("fields")
    city = null_as_empty(F.col("fields")["city"])

    def parse_decimal(key: str) -> Column:
        return body[key].try_cast("decimal(30,4)")

    term = F.when(
        city.rlike(r"^[%_]+\z"), _min_length_pattern(F.regexp_count(city, F.lit("_")))
    ).otherwise(city)
    search = F.struct(
        term.alias("term"),
        F.ceil(parse_decimal("min_price") * 100).cast("double").alias("start"),
        (F.floor(parse_decimal("max_price") * 100) + 1).cast("double").alias("end"),
        empty_as_null(body["state"]).alias("state"),
        empty_as_null(body["status"]).alias("status"),
        F.when(body["exclude_sold"] == "true", True).alias("exclude_sold"),
        parse_decimal("bedrooms").alias("bedrooms"),
        parse_decimal("bathrooms").alias("bathrooms"),
    )
    parsed = with_columns_once(
        requests.filter(F.col("action") == "listing_search"),
        fields=parse_json_object(F.col("body")),
    )
    return parsed.filter(body.isNotNull()).select("seq", search.alias("search"))


def _matches_other_criteria(search: Column) -> Column:
    predicates = {
        "state": F.col("doc_state") == search["state"],
        "status": F.col("listingstatus") == search["status"],
        "exclude_sold": F.col("listingstatus") != SOLD,
        "bedrooms": F.col("bedrooms") >= search["bedrooms"],
        "bathrooms": F.col("bathrooms") >= search["bathrooms"],
    }
    return all_of(
        search[criterion].isNull() | null_as_false(predicate)
        for criterion, predicate in predicates.items()
    )


def _aggregate_matches(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.sum("matches").alias("matches"), F.min("best").alias("best")
    )


def _scope_key(city: Column | None = None, length: Column | None = None) -> Column:
    """Build the grouping key for pre-aggregating listings: either the city name or its length."""
    return F.struct(
        F.lit(city).cast("string").alias("city"),
        F.lit(length).cast("int").alias("length"),
    ).alias("scope")


def _city_length(city: str) -> Column:
    return F.coalesce(F.length(city), F.lit(-1))


def _build_search_candidates(listings: DataFrame, agent_id: str | None) -> DataFrame:
    """Project listings to the columns that searches need. `best` is the sort key for result order."""
    sort_key = F.struct(
        (~F.col("pinned")).alias("unpinned"),
        descending_time_key("updated_at").alias("age"),
        "id",
    )
    price_cents = (F.col("price") * 100).cast("double").alias("point")
    return searchable(listings, agent_id).select(
        "doc_city", price_cents, *_FILTER_COLUMNS, sort_key.alias("best")
    )


def _map_terms_to_scopes(searches: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return (term, scope) rows mapping each city term to the disjoint scopes that cover its listings."""
    cities = candidates.select(F.col("doc_city").alias("value")).distinct()
    terms = (
        searches.select("search.term").filter(F.col("term").rlike("[^%_]")).distinct()
    )
    city_scopes = matching_terms(cities, terms).select(
        "term", _scope_key(city=F.col("value"))
    )
    lengths = cities.select(_city_length("value").alias("length")).distinct()
    min_lengths = lengths.withColumn(
        "least", F.explode(F.sequence(F.lit(-1), "length"))
    )
    return city_scopes.union(
        min_lengths.select(
            _min_length_pattern(F.col("least")), _scope_key(length=F.col("length"))
        )
    )


def _explode_price_blocks(
    searches: DataFrame, price_slots: DataFrame, widths: list[int]
) -> DataFrame:
    """Explode each distinct search, with its `term`, into one row per block of its price range."""
    ranges = searches.select(
        "search", "search.term", "search.start", "search.end"
    ).distinct()
    for bound in ("start", "end"):
        ranges = salted_join(
            ranges,
            price_slots.toDF(bound, f"{bound}_slot"),
            [bound],
            spread_by="search",
        )
    blocks = explode_range_blocks(
        ranges,
        F.zeroifnull("start_slot"),
        F.coalesce("end_slot", F.lit(widths[-1])),
        widths,
    )
    return blocks.select("search", "term", *BLOCK_COLUMNS)


def resolve_search_requests(
    requests: DataFrame, listings: DataFrame, agent_id: str | None
) -> DataFrame:
    """Return the match count (`matches`) and first result's id (`top_id`) for each listing_search request."""
    spark = requests.sparkSession
    search = F.col("search")
    searches, candidates = run_concurrently(
        spark,
        lambda: materialize(_parse_search_requests(requests), "searches"),
        lambda: materialize(_build_search_candidates(listings, agent_id), "offers"),
    )
    bounds = searches.select(
        F.explode(F.array("search.start", "search.end")).alias("point")
    ).dropna()
    price_slots, term_scopes, widths = run_concurrently(
        spark,
        lambda: slots(candidates.select("point"), bounds),
        lambda: materialize(_map_terms_to_scopes(searches, candidates), "term-scopes"),
        lambda: block_widths(bounds.distinct().count()),
    )

    scopes = F.explode(
        F.array(
            _scope_key(city=F.col("doc_city")),
            _scope_key(length=_city_length("doc_city")),
        )
    )
    bucketed = salted_join(
        candidates, price_slots, ["point"], spread_by="best"
    ).withColumn("matches", F.lit(1))
    listing_blocks = explode_point_blocks(
        bucketed.withColumn("scope", scopes), F.col("slot"), widths
    )
    search_blocks, block_aggs = run_concurrently(
        spark,
        lambda: materialize(
            _explode_price_blocks(searches, price_slots, widths), "search-blocks"
        ),
        lambda: materialize(
            _aggregate_matches(
                listing_blocks, "scope", *BLOCK_COLUMNS, *_FILTER_COLUMNS
            ),
            "block-sums",
        ),
    )

    join_keys = ["term", *BLOCK_COLUMNS]
    requested_blocks = (
        search_blocks.select(*join_keys).distinct().join(term_scopes, "term")
    )
    requested_aggs = salted_join(
        block_aggs,
        materialize(requested_blocks, "asked-blocks"),
        ["scope", *BLOCK_COLUMNS],
        spread_by="best",
        how="inner",
    )
    term_aggs = materialize(
        _aggregate_matches(requested_aggs, *join_keys, *_FILTER_COLUMNS), "term-sums"
    )
    partial_aggs = salted_join(
        search_blocks, term_aggs, join_keys, spread_by=search, how="inner"
    )
    results = materialize(
        _aggregate_matches(
            partial_aggs.filter(_matches_other_criteria(search)), "search"
        ),
        "answers",
    )
    responses = salted_join(searches, results, ["search"], spread_by="seq")
    return responses.select(
        "seq",
        F.zeroifnull("matches").alias("matches"),
        F.col("best.id").alias("top_id"),
    )
