"""Listing status audits. Status is stored in a column and in the document, which diverge when a sync marks a row sold."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.status import CATEGORIES, UNKNOWN, is_sold, status_category
from hearthline.functions.text import empty_as_null
from hearthline.listings.documents import top, top_level_value
from hearthline.listings.search import MAX_PAGE, pinned_order, with_pinned
from hearthline.operators.paging import validate_pagination, largest_groups, page
from hearthline.sources.scratch import materialize

_STATUS_COLUMNS = ["column_status", "doc_status"]


def document_status() -> Column:
    """Extract the status from a listing's document."""
    return top_level_value("ListingStatus")


def count_by_status(listings: DataFrame, **statuses: Column) -> DataFrame:
    """Return the `row_count` for each distinct combination of the given statuses, including nulls."""
    grouped = listings.groupBy(
        *(status.alias(name) for name, status in statuses.items())
    )
    return grouped.agg(F.count("*").alias("row_count"))


def compute_status_coverage(listings: DataFrame) -> DataFrame:
    """Return the row count and category of each status code, with totals for mapped and unmapped rows."""
    counts = count_by_status(listings, status=F.col("listingstatus"))
    labelled = counts.select(
        "status", status_category(F.col("status")).alias("category"), "row_count"
    )
    unmapped = F.sum(
        F.when(F.col("category") == UNKNOWN, F.col("row_count")).otherwise(0)
    )
    totals = F.struct(
        (F.sum("row_count") - unmapped).alias("mapped_total"),
        unmapped.alias("unmapped_total"),
    )
    return labelled.withColumn("totals", labelled.agg(totals).scalar()).select(
        *labelled.columns, "totals.*"
    )


def compute_status_distribution(listings: DataFrame) -> DataFrame:
    """Return the row count and percentage per document status, rounded half up using exact integer arithmetic."""
    counts = count_by_status(listings, status=document_status()).withColumn(
        "total", listings.agg(F.count("*")).scalar()
    )
    percent_tenths = F.expr("(2000 * row_count + total) div (2 * total)").cast(
        "decimal(5,0)"
    )
    return counts.select(
        "status",
        F.coalesce(empty_as_null(F.col("status")), F.lit("NULL")).alias("label"),
        "row_count",
        (percent_tenths / 10).cast("decimal(4,1)").alias("percent"),
    )


def compute_status_crosstab(listings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most frequent (column status, document status) pairs, flagging mismatches."""
    pair_counts = count_by_status(
        listings, column_status=F.col("listingstatus"), doc_status=document_status()
    )
    return largest_groups(pair_counts, _STATUS_COLUMNS, top_n).withColumn(
        "differs", ~F.equal_null(*_STATUS_COLUMNS)
    )


def category_counts(listings: DataFrame, sources: Mapping[str, Column]) -> DataFrame:
    """Count rows per category for each named status source in a single scan. Empty categories get a count of 0."""
    count_structs = [
        F.struct(
            F.lit(source).alias("source"),
            F.lit(category).alias("category"),
            F.zeroifnull(
                F.sum(F.when(F.col(source).isin(*codes), F.col("row_count")))
            ).alias("row_count"),
        )
        for source in sources
        for category, codes in CATEGORIES.items()
    ]
    return (
        count_by_status(listings, **sources)
        .agg(F.array(*count_structs).alias("cells"))
        .select(F.inline_outer("cells"))
    )


def _count_page_statuses(
    listings: DataFrame, agent_id: str, limits: Sequence[int]
) -> DataFrame:
    """Count rows `inside` and `beyond` the first page of the unfiltered search, per page limit and status pair.

    Only the rows of the largest page are ranked. The remaining counts are derived by subtraction.
    """
    for limit in limits:
        validate_pagination(limit, max_limit=MAX_PAGE)
    flagged = with_pinned(listings, agent_id, doc_status=top("ListingStatus"))
    projected = flagged.select(
        "id",
        "pinned",
        "updated_at",
        F.col("listingstatus").alias("column_status"),
        "doc_status",
    )
    statuses = materialize(projected, "statuses")
    first_page = page(statuses, pinned_order(), max(limits)).select(
        *_STATUS_COLUMNS, "position"
    )
    combined = (
        statuses.groupBy(*_STATUS_COLUMNS)
        .count()
        .unionByName(first_page, allowMissingColumns=True)
    )
    inside_count = F.count_if(F.col("position") <= F.col("page_limit"))
    per_limit = combined.withColumn(
        "page_limit", F.explode(F.lit(list(limits)))
    ).groupBy("page_limit", *_STATUS_COLUMNS)
    return per_limit.agg(
        inside_count.alias("inside"), (F.sum("count") - inside_count).alias("beyond")
    )


def page_status_split(
    listings: DataFrame, agent_id: str, limits: Sequence[int]
) -> DataFrame:
    """Return status counts on and beyond the first page of the unfiltered search, in long format per page limit."""
    counts = _count_page_statuses(listings, agent_id, limits)
    unpivoted = counts.unpivot(
        ["page_limit", *_STATUS_COLUMNS], ["inside", "beyond"], "side", "row_count"
    )
    return unpivoted.filter("row_count > 0").select(
        "page_limit", "side", *_STATUS_COLUMNS, "row_count"
    )


def sold_rank_buckets(
    listings: DataFrame, agent_id: str, limits: Sequence[int]
) -> DataFrame:
    """Count sold rows within and beyond each page limit, when ranked over 'sold' rows and over 'all' rows."""
    sold_counts = _count_page_statuses(listings, agent_id, limits).filter(
        is_sold(*map(F.col, _STATUS_COLUMNS))
    )
    buckets = []
    for limit in limits:
        inside_count, beyond_count = (
            F.zeroifnull(F.sum(F.when(F.col("page_limit") == limit, F.col(side))))
            for side in ("inside", "beyond")
        )
        total = inside_count + beyond_count
        for rank_over, within_limit in {
            "sold": F.least(total, F.lit(limit)),
            "all": inside_count,
        }.items():
            buckets.append(
                F.struct(
                    F.lit(rank_over), F.lit(limit), within_limit, total - within_limit
                )
            )
    bucket_columns = F.inline_outer("buckets").alias(
        "rank_over", "page_limit", "within_limit", "beyond_limit"
    )
    return sold_counts.agg(F.array(*buckets).alias("buckets")).select(bucket_columns)
