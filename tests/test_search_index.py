"""The search table and trigram index match a full listings scan while reading fewer rows. All data is synthetic."""

import json
from collections import Counter
from random import Random

import pytest

from hearthline.jobs import search_index
from hearthline.listings import finders, search
from hearthline.listings.finders import Term
from hearthline.listings.search import Criteria
from hearthline.listings.search_fields import SEARCH_FIELDS, with_search_fields
from hearthline.operators import trigrams
from hearthline.operators.rows import union_with_source
from hearthline.operators.trigrams import find_candidate_rows, build_trigram_postings
from hearthline.plans.site import FEATURED_AGENT
from hearthline.sources.scratch import materialize
from hearthline.sources.warehouse import Warehouse
from tests.support import (
    create_dataframe,
    listing,
    random_text,
    count_scanned_rows,
    shuffled,
    values,
    write_tables,
)

ROWS = 4_000


@pytest.fixture(scope="module")
def indexed(spark, small_row_groups, tmp_path_factory) -> Warehouse:
    documents = (
        {"ListPrice": str(row_id * 37 % ROWS), "Remarks": f"lot {row_id:x}."}
        for row_id in range(ROWS)
    )
    rows = [
        listing(row_id, f"k{row_id}", document)
        for row_id, document in enumerate(documents)
    ]
    warehouse = Warehouse.scratch(
        spark, write_tables(tmp_path_factory.mktemp("indexed"), listings=rows)
    )
    search_index.refresh_postings(warehouse)
    return warehouse


def _run_searches(listings, **criteria: int):
    return {
        "main": search.search_page(listings, Criteria(**criteria), FEATURED_AGENT.id),
        "priced": search.search_priced(listings, **criteria),
        "cards": search.search_cards(
            listings, FEATURED_AGENT, fields=["list_price"], **criteria
        ),
    }


@pytest.mark.parametrize(
    "criteria", [{}, {"max_price": 300_000}, {"min_price": 1, "city": "1"}]
)
def test_search_table_returns_same_results_as_listings(spark, odd_dir, criteria):
    warehouse = Warehouse.scratch(spark, odd_dir)

    def collect_results(listings) -> list[tuple]:
        pages = {
            name: page_df.select("position", "id")
            for name, page_df in _run_searches(listings, **criteria).items()
        }
        return values(union_with_source("search", pages), "search", "position", "id")

    expected = collect_results(warehouse.table("listings").read())
    assert {name for name, _, _ in expected} == {"main", "priced", "cards"}
    assert collect_results(search_index.refresh_search_table(warehouse)) == expected


def test_price_filter_is_pushed_down(indexed, capsys):
    pages = _run_searches(
        search_index.get_search_source(indexed), min_price=1_000, max_price=1_019
    )
    for name, page_df in pages.items():
        assert len(values(page_df, "id")) == 20
        assert (
            count_scanned_rows(page_df, indexed.table(search_index.SEARCH_TABLE)) <= 200
        )
        page_df.select("id").explain()
        assert name == "cards" or "from_json" not in capsys.readouterr().out


def test_text_search_scans_few_postings_and_documents(indexed, large_table_plans):
    matches_df = search_index.hunt(
        indexed,
        {"exact": Term("lot 3e8."), "any_case": Term("LOT ABC", ignore_case=True)},
    )
    assert values(matches_df, "id", "exact", "any_case") == [
        (0x3E8, True, False),
        (0xABC, False, True),
    ]
    assert (
        count_scanned_rows(matches_df, indexed.table(search_index.SEARCH_TABLE)) <= 200
    )
    postings = indexed.table(search_index.POSTINGS)
    assert (
        count_scanned_rows(
            find_candidate_rows(postings.read(), ["lot 3e8."], "row"), postings
        )
        < 0.1 * postings.read().count()
    )


def test_stale_index_is_bypassed_until_refreshed(spark, warehouse_of):
    warehouse = warehouse_of(listings=[listing(1, "a", {"ListPrice": "5"})])
    terms = {"priced": Term("Price")}
    search_index.refresh_postings(warehouse)
    warehouse.table("listings").append(
        create_dataframe(spark, "listings", [listing(2, "b", {"ListPrice": "6"})])
    )
    for refreshed in (False, True):
        assert (
            "price" in search_index.get_search_source(warehouse).columns
        ) == refreshed
        assert values(search_index.get_search_source(warehouse), "id") == [1, 2]
        assert values(search_index.hunt(warehouse, terms), "id") == [1, 2]
        search_index.refresh_postings(warehouse)
    assert len(warehouse.table(search_index.POSTINGS).writes()) == 2


def _listing_with_remark(row_id: int, remark: str = "plain", **columns: object) -> dict:
    return listing(
        row_id,
        f"k{row_id}",
        {"ListPrice": str(row_id), "Remarks": f"{remark} lot"},
        **columns,
    )


def _assert_index_matches_listings(warehouse: Warehouse, *words: str) -> None:
    """Assert that the search table and an indexed search for the words match querying the listings directly."""
    listings = warehouse.table("listings").read()
    terms = {word: Term(word) for word in words}
    search_df = search_index.get_search_source(warehouse)
    parsed_df = with_search_fields(listings, *SEARCH_FIELDS)
    assert Counter(search_df.collect()) == Counter(
        parsed_df.select(*search_df.columns).collect()
    )
    assert "price" in search_df.columns
    matches = values(search_index.hunt(warehouse, terms), "id", *terms)
    assert matches and matches == values(
        finders.search_documents(listings, terms), "id", *terms
    )


@pytest.mark.parametrize("large", [False, True])
def test_incremental_refresh_indexes_only_changed_rows(
    spark, warehouse_of, request, large
):
    if large:
        request.getfixturevalue("large_table_plans")
    unchanged_rows = [_listing_with_remark(row_id) for row_id in range(10, 300)]
    warehouse = warehouse_of(
        listings=[
            *unchanged_rows,
            _listing_with_remark(1, "old"),
            _listing_with_remark(2, "old"),
            *[_listing_with_remark(3)] * 2,
            _listing_with_remark(4, city="x"),
        ]
    )
    search_index.refresh_postings(warehouse)
    before = set(
        values(warehouse.table(search_index.SEARCH_TABLE).read(), "id", "row_no")
    )

    changed_rows = [
        _listing_with_remark(1, "edited"),
        _listing_with_remark(3),
        _listing_with_remark(4, postalcode="x"),
        _listing_with_remark(5, "old"),
    ]
    warehouse.table("listings").replace(
        create_dataframe(spark, "listings", unchanged_rows + changed_rows)
    )
    search_index.refresh_postings(warehouse)
    renumbered = (
        set(values(warehouse.table(search_index.SEARCH_TABLE).read(), "id", "row_no"))
        - before
    )
    assert sorted(row_id for row_id, _ in renumbered) == [1, 3, 4, 5]
    new_postings_df = warehouse.table(search_index.POSTINGS).written("listings-1")
    assert values(
        find_candidate_rows(new_postings_df, ["lot"], "row"), "row"
    ) == sorted(row_no for _, row_no in renumbered)
    _assert_index_matches_listings(warehouse, "old", "edited")


def test_postings_catch_up_on_missed_refreshes_with_reused_row_numbers(
    spark, warehouse_of
):
    unchanged_rows = [_listing_with_remark(row_id) for row_id in range(20)]
    warehouse = warehouse_of(
        listings=[*unchanged_rows, _listing_with_remark(90, "old")]
    )
    search_index.refresh_postings(warehouse)
    for extra_rows in (
        [],
        [_listing_with_remark(91, "first")],
        [_listing_with_remark(91, "first"), _listing_with_remark(92, "second")],
    ):
        warehouse.table("listings").replace(
            create_dataframe(spark, "listings", unchanged_rows + extra_rows)
        )
        search_index.refresh_search_table(warehouse)
    search_index.refresh_postings(warehouse)
    assert [
        write.mode for write in warehouse.table(search_index.POSTINGS).writes()
    ] == ["replace", "append"]
    _assert_index_matches_listings(warehouse, "old", "first", "second")


def test_index_is_rebuilt_after_many_refreshes_or_large_change(
    spark, warehouse_of, monkeypatch
):
    monkeypatch.setattr(search_index, "REBUILD_EVERY", 2)
    warehouse = warehouse_of(
        listings=[
            _listing_with_remark(row_id, "old" if row_id == 0 else "plain")
            for row_id in range(20)
        ]
    )
    search_index.refresh_postings(warehouse)
    stale_counts = []
    for num_edited in (1, 2, 15):
        rows = [
            _listing_with_remark(row_id, "edited" if row_id < num_edited else "plain")
            for row_id in range(20)
        ]
        warehouse.table("listings").replace(create_dataframe(spark, "listings", rows))
        stale_counts.append(
            find_candidate_rows(
                search_index.refresh_postings(warehouse), ["old"], "row"
            ).count()
        )
    modes = [write.mode for write in warehouse.table(search_index.POSTINGS).writes()]
    assert modes == ["replace", "append", "replace", "replace"] and stale_counts == [
        1,
        0,
        0,
    ]
    _assert_index_matches_listings(warehouse, "old", "edited")


def test_price_filter_is_pushed_down_after_incremental_refresh(
    spark, warehouse_of, small_row_groups, large_table_plans
):
    warehouse = warehouse_of(
        listings=[
            _listing_with_remark(row_id) for row_id in range(1, ROWS) if row_id % 10
        ]
    )
    search_index.refresh_search_table(warehouse)
    warehouse.table("listings").append(
        create_dataframe(
            spark,
            "listings",
            [_listing_with_remark(row_id) for row_id in range(10, ROWS, 10)],
        )
    )
    assert set(
        values(search_index.refresh_search_table(warehouse), "since_version")
    ) == {0, 1}
    page_df = search.search_priced(
        search_index.get_search_source(warehouse), min_price=1_000, max_price=1_019
    )
    assert values(page_df, "id") == list(range(1_000, 1_020))
    assert (
        count_scanned_rows(page_df, warehouse.table(search_index.SEARCH_TABLE)) <= 500
    )


def test_postings_have_no_false_negatives_for_any_term_length(spark):
    rng = Random(0)
    alphabet = "aB?% \néÉİıiſS\N{KELVIN SIGN}k😀"
    texts = [
        "",
        None,
        *("".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(300)),
    ]
    texts.append(json.dumps({"é": 1}))
    documents_df = spark.createDataFrame(
        list(enumerate(texts, -70)), "id long, data string"
    )
    postings_df = materialize(
        build_trigram_postings(documents_df, "data", "id"), "postings"
    )
    substrings = [
        text[-length:]
        for length in (1, 2, 3, 4, 40)
        for text in rng.sample(texts[2:], 3)
    ]
    for substring in ["", "iis", "kB", *substrings]:
        terms = {
            "exact": Term(substring),
            "any_case": Term(substring, ignore_case=True),
        }
        matching_ids = values(finders.search_documents(documents_df, terms), "id")
        candidate_ids = values(
            find_candidate_rows(postings_df, [substring], "id"), "id"
        )
        assert matching_ids and set(matching_ids) <= set(candidate_ids)
        assert len(substring) < 10 or len(candidate_ids) == 1


def test_postings_are_written_without_shuffle_and_pruned_in_each_sorted_run(
    spark, warehouse_of, small_row_groups, monkeypatch
):
    monkeypatch.setattr(trigrams, "RUN_POSTINGS", 5_000)
    warehouse = warehouse_of(
        listings=[
            _listing_with_remark(row_id, random_text(row_id, 20) if row_id else "#42")
            for row_id in range(1_000)
        ]
    )
    search_index.refresh_search_table(warehouse)
    shuffle_stats = shuffled(spark, lambda: search_index.refresh_postings(warehouse))
    num_postings = shuffle_stats.result.count()
    assert shuffle_stats.rows == 0 and num_postings > 3 * trigrams.RUN_POSTINGS
    candidates_df = find_candidate_rows(shuffle_stats.result, ["#42"], "row")
    assert (
        count_scanned_rows(candidates_df, warehouse.table(search_index.POSTINGS))
        < 0.1 * num_postings
    )
    _assert_index_matches_listings(warehouse, "#42", random_text(999, 20))
