"""Ad-hoc listing queries by free text, address, price and sold status."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.functions.status import ACTIVE, SOLD_SPELLINGS, is_sold
from hearthline.functions.text import any_of, contains_any, null_as_false, number
from hearthline.listings.documents import feed, raw, read_keys, top
from hearthline.operators.paging import page, top_per_group
from hearthline.operators.rows import with_columns_once

RENTAL_PRICE_LIMIT = 10_000


class Term(NamedTuple):
    """A literal substring to match anywhere in a document, including both keys and values."""

    text: str
    ignore_case: bool = False


def with_match_flags(listings: DataFrame, terms: Mapping[str, Term]) -> DataFrame:
    """Add a boolean column per named term indicating whether the document contains it."""
    flags = {
        name: contains_any(F.col("data"), [term.text], term.ignore_case)
        for name, term in terms.items()
    }
    return listings.withColumns(flags)


def search_documents(
    listings: DataFrame, terms: Mapping[str, Term], negate: bool = False
) -> DataFrame:
    """Return rows whose document contains any of the terms (or none, if `negate`), with a match flag per term."""
    return with_match_flags(listings, terms).filter(any_of(map(F.col, terms)) != negate)


def find_by_address(
    listings: DataFrame,
    street: str,
    house_numbers: Sequence[str],
    fallback_limit: int = 5,
) -> DataFrame:
    """Return the first exact match for each house number, or else up to `fallback_limit` listings on the street."""
    keys = {
        "street_number": feed("STREET_NUMBER"),
        "street_name": top("StreetName"),
        "list_price": top("ListPrice"),
    }
    parsed = read_keys(listings, **keys)
    is_exact_match = null_as_false(F.col("street_number") == F.col("wanted_number"))
    street_matches = parsed.filter(
        contains_any(F.col("street_name"), [street], ignore_case=True)
    )
    candidates = street_matches.withColumn(
        "wanted_number", F.explode(F.lit(list(dict.fromkeys(house_numbers))))
    )
    top_matches = top_per_group(
        candidates, ["wanted_number"], [~is_exact_match, "id"], fallback_limit
    )
    tier = F.when(
        F.bool_or(is_exact_match).over(Window.partitionBy("wanted_number")), "exact"
    ).otherwise("street")
    return (
        top_matches.withColumn("tier", tier)
        .filter("tier = 'street' OR position = 1")
        .drop("position")
    )


def find_by_street_or_agent(
    listings: DataFrame, streets: Sequence[str], agent_id: str
) -> DataFrame:
    """Return synced listings that match any of the streets or the listing agent. Flat documents never match."""
    parsed = read_keys(
        listings,
        list_agent=raw("LIST_AGENT"),
        street_name=raw("STREET_NAME"),
        list_price=raw("LIST_PRICE"),
    )
    return parsed.filter(
        contains_any(F.col("street_name"), streets, ignore_case=True)
        | (F.col("list_agent") == agent_id)
    )


def filter_by_price_range(
    listings: DataFrame,
    min_price: int,
    max_price: int,
    price_text: Column,
    status: str | None = None,
) -> DataFrame:
    """Parse `price_text` into a numeric `price` column and filter by the inclusive range and optional status."""
    filtered = listings.filter(F.col("listingstatus") == status) if status else listings
    with_price = (
        with_columns_once(filtered, _price=price_text)
        .withColumn("price", number(F.col("_price")))
        .drop("_price")
    )
    return with_price.filter(F.col("price").between(min_price, max_price))


def find_suspected_rentals(
    listings: DataFrame, threshold: int = RENTAL_PRICE_LIMIT, report_limit: int = 15
) -> DataFrame:
    """Return active listings priced below `threshold` and their `total`. Rank the first `report_limit` by price text."""
    active = listings.filter(F.col("listingstatus") == ACTIVE).withColumn(
        "price", number(F.col("listprice"))
    )
    candidates = active.filter(F.col("price") < threshold)
    report = page(candidates, ["listprice", "id"], report_limit).select(
        "id", F.col("position").alias("report_position")
    )
    return candidates.withColumn("total", candidates.agg(F.count("*")).scalar()).join(
        F.broadcast(report), "id", "left"
    )


def find_sold_candidates(listings: DataFrame) -> DataFrame:
    """Return rows whose status column or document status matches any spelling of sold, with a flag per check."""
    column_status = F.col("listingstatus")
    doc_status = F.col("doc_status")
    flags = {
        "exact_match": is_sold(column_status, doc_status),
        "column_like": contains_any(column_status, SOLD_SPELLINGS, ignore_case=True),
        "document_like": contains_any(doc_status, SOLD_SPELLINGS, ignore_case=True),
    }
    return (
        read_keys(listings, doc_status=top("ListingStatus"))
        .withColumns(flags)
        .filter(any_of(map(F.col, flags)))
    )
