"""Tests for search behavior not covered by the predefined queries: optional criteria, limits and fallbacks."""

import re
from random import Random

import pytest

from hearthline.crm.views import get_contacts_page
from hearthline.listings.cards import Agent
from hearthline.listings.finders import Term, search_documents
from hearthline.listings.search import (
    Criteria,
    search_cards,
    search_page,
    search_priced,
)
from hearthline.listings.search_log import resolve_search_requests
from tests.support import at, create_dataframe, listing, request, values


@pytest.fixture
def listings(spark):
    documents = [
        {
            "ListPrice": "Call",
            "City": "Ashby",
            "BedroomsTotal": "3+",
            "NO_BEDROOMS": "3",
        },
        {"ListPrice": "0", "LIST_AGENT": "A1"},
        {"ListPrice": "500", "_raw_data": {"LIST_PRICE": "900", "LIST_AGENT": "a1"}},
    ]
    statuses = ["ACT", None, "SOLD"]
    rows = [
        listing(n, "k", documents[n], hours=n, listingstatus=statuses[n])
        for n in range(3)
    ]
    return create_dataframe(spark, "listings", rows)


def _collect_ids(df) -> list[int]:
    return [row_id for _, row_id in values(df, "position", "id")]


def test_empty_criteria_are_ignored(listings):
    assert _collect_ids(
        search_page(listings, Criteria(city="", state="", status="", min_price=""))
    ) == [2, 1, 0]
    assert _collect_ids(search_page(listings, agent_id="A1")) == [1, 2, 0]
    assert _collect_ids(
        search_page(listings, Criteria(exclude_sold=True, bedrooms=3))
    ) == [0]


def test_searches_handle_zero_and_missing_prices_differently(listings):
    assert _collect_ids(search_page(listings, Criteria(max_price=0))) == [1, 0]
    assert _collect_ids(search_priced(listings, max_price=0)) == [1]
    assert _collect_ids(search_cards(listings, Agent("A1"), max_price=0, city="")) == [
        2,
        1,
        0,
    ]


def test_card_search_price_bounds_can_match_different_fields(listings):
    assert _collect_ids(
        search_cards(listings, Agent("A1"), min_price=800, max_price=600)
    ) == [2]


@pytest.mark.parametrize(
    "search",
    [
        lambda listings: search_page(listings, limit=0),
        lambda listings: search_page(listings, limit=50_001),
        lambda listings: search_page(listings, offset=-1),
        lambda listings: search_page(listings, Criteria(bathrooms=-1)),
        lambda listings: search_priced(listings, limit=501),
        lambda listings: search_cards(listings, Agent("A1"), limit=101),
    ],
)
def test_limits_and_bounds_are_validated(listings, search):
    with pytest.raises(ValueError):
        search(listings)


def test_city_filter_matches_json_escaped_values(spark):
    escaped_df = create_dataframe(
        spark,
        "listings",
        [listing(1, "k") | {"data": '{"City": "\\u0041shby"}'}, listing(2, "k")],
    )
    assert _collect_ids(search_page(escaped_df, Criteria(city="as_by"))) == [1]


def test_document_search_can_be_negated(listings):
    assert values(
        search_documents(listings, {"agent": Term("A1")}, negate=True), "id"
    ) == [0, 2]


def test_invalid_contact_sort_falls_back_to_newest_first(spark):
    contacts_df = create_dataframe(
        spark,
        "crm_contacts",
        [{"id": 1, "updated_at": at(1)}, {"id": 2, "updated_at": at(2)}, {"id": 3}],
    )
    assert _collect_ids(
        get_contacts_page(contacts_df, sort="notes", direction="sideways")
    ) == [3, 2, 1]
    assert _collect_ids(get_contacts_page(contacts_df, direction="ASC")) == [1, 2, 3]


def test_search_log_results_match_brute_force(spark, large_table_plans):
    rng = Random(0)
    cities = [None, "", "a", "Ab", "bAb", "b_", "aaaaaaaaab"]
    homes = [
        (row_id, rng.choice(cities), rng.randrange(-5, 300), rng.randrange(4))
        for row_id in range(300)
    ]
    choices = {
        "city": [
            "",
            "%",
            "_",
            "%__%",
            "____",
            "a",
            "AB",
            "b_",
            "a%b",
            "aaaaaaaaab",
            "c",
        ],
        "bedrooms": range(4),
    }
    choices |= dict.fromkeys(("min_price", "max_price"), [*range(-9, 320), 10**20])
    searches = [
        {
            key: rng.choice(options)
            for key, options in choices.items()
            if rng.random() < 0.6
        }
        for _ in range(400)
    ]

    def compute_expected_result(search: dict) -> tuple:
        pattern = search.get("city", "").replace("%", ".*").replace("_", ".")
        matching_ids = [
            row_id
            for row_id, city, price, bedrooms in homes
            if not pattern
            or (city is not None and re.search(pattern, city, re.IGNORECASE))
            if search.get("min_price", price) <= price <= search.get("max_price", price)
            if bedrooms >= search.get("bedrooms", 0)
        ]
        return len(matching_ids), min(matching_ids, default=None)

    listing_rows = [
        listing(
            row_id,
            "k",
            {"City": city, "ListPrice": str(price), "BedroomsTotal": str(beds)},
        )
        for row_id, city, price, beds in homes
    ]
    requests_df = create_dataframe(
        spark,
        "api_requests",
        [request(seq, "listing_search", search) for seq, search in enumerate(searches)],
    )
    actual = values(
        resolve_search_requests(
            requests_df, create_dataframe(spark, "listings", listing_rows), None
        ),
        "seq",
        "matches",
        "top_id",
    )
    assert actual == [
        (seq, *compute_expected_result(search)) for seq, search in enumerate(searches)
    ]
