"""Batch replay of a day matches sequential processing. All listings and requests are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from hearthline.jobs.replay import FETCH_RESULTS_TABLE, replay_day
from hearthline.listings.documents import has_key, read_keys, top
from hearthline.plans import ingest
from hearthline.sources.warehouse import Warehouse
from tests.one_by_one import replay_listings
from tests.support import (
    assert_same_rows,
    at,
    failing_write,
    feed_file,
    listing,
    random_text,
    request,
    collect_rows,
    shuffled,
    stored_rows,
    values,
    write_tables,
)

INPUTS = "listings", "file_ledger", "feed_files", "api_requests"


def _generate_conflicting_updates(seed: int) -> dict[str, list[dict]]:
    """Generate files and requests that share a few keys, with tied timestamps and documents that reference files."""
    rng, kinds = Random(seed), ["sf", "cc", "rn"]
    keys = [f"k{number}" for number in range(120)]
    sources = [None, *(f"idx_{kind}_a.txt" for kind in kinds)]

    def make_document() -> dict:
        return {
            "ListPrice": str(rng.randrange(1_000)),
            "_file_source": rng.choice(sources),
        }

    def make_file_content() -> str | None:
        statuses = ["ACT", "ACT", "SOLD"]
        sampled_keys = rng.choices(keys, k=9)
        records = [
            f"{key}|{rng.choice(statuses)}|{rng.randrange(1_000)}"
            for key in sampled_keys
        ]
        snapshot = "\n".join(["LIST_NO|STATUS|LIST_PRICE", *records])
        return rng.choice([*[snapshot] * 5, "LIST_NO\nk1", "LIST_NO", None])

    def make_api_request(seq: int) -> dict:
        body = {
            "ListingKey": rng.choice([*keys, *["k0"] * 60, "", None])
        } | make_document()
        action = rng.choice(["listing_put", *["listing_get"] * 11])
        return request(seq, action, body) | {"received_at": at(rng.randrange(16) / 2)}

    def make_stored_listing(row_id: int) -> dict:
        key = rng.choice([*keys[:90], *["k0"] * 40, None])
        status = rng.choice(["ACT", None, "SOLD"])
        columns = {"listprice": str(row_id), "listingstatus": status}
        return listing(
            row_id, key, make_document(), rng.choice([-2, -1, 2, 3]), **columns
        )

    return {
        "listings": [*map(make_stored_listing, range(400))],
        "file_ledger": [],
        "feed_files": [
            feed_file(i, rng.randint(1, 7), rng.choice(kinds), make_file_content())
            for i in range(18)
        ],
        "api_requests": [*map(make_api_request, range(4_000))],
    }


def test_fetches_return_point_in_time_results(spark, data_dir):
    _, expected_responses = replay_listings(
        *(stored_rows(data_dir, name) for name in INPUTS)
    )
    result_df = ingest.replay_listing_day(spark, data_dir)
    assert result_df.columns == list(expected_responses[0])
    assert_same_rows(collect_rows(result_df), expected_responses)


def test_conflicting_updates_match_sequential_replay_after_failed_write(
    spark, tmp_path, large_table_plans
):
    input_dir = write_tables(tmp_path, **_generate_conflicting_updates(seed=1))
    expected_table, expected_responses = replay_listings(
        *(stored_rows(input_dir, name) for name in INPUTS)
    )
    assert {response["written_by"] for response in expected_responses} == {
        "stored",
        "feed",
        "put",
        "retired",
        "not_found",
    }

    warehouse = Warehouse.scratch(spark, input_dir)
    inputs = [warehouse.table(name).read() for name in ("feed_files", "api_requests")]
    with failing_write(FETCH_RESULTS_TABLE), pytest.raises(OSError):
        replay_day(warehouse, *inputs)
    assert not warehouse.table("file_ledger").writes()
    assert_same_rows(
        collect_rows(replay_day(warehouse, *inputs).answers), expected_responses
    )

    keys = {
        "doc_status": top("ListingStatus"),
        "doc_price": top("ListPrice"),
        "file_source": top("_file_source"),
    }
    listings_df = read_keys(warehouse.table("listings").read(), **keys)
    stored_id = F.when(F.col("id") < 400, F.col("id"))
    actual_df = listings_df.withColumns(
        {"stored_id": stored_id, "auto_sold": has_key("auto_marked_sold")}
    )
    assert_same_rows(
        collect_rows(actual_df),
        [
            {name: row[name] for name in row.keys() - {"written_by"}}
            for row in expected_table.rows
        ],
    )
    assert (
        len(set(values(listings_df, "id"))) == len(expected_table.rows)
        and len(warehouse.table("listings").writes()) == 1
    )
    assert (
        dict(values(warehouse.table("file_ledger").read(), "file_name", "hash"))
        == expected_table.hashes
    )


def test_only_final_documents_are_shuffled(spark, warehouse_of, large_table_plans):
    num_keys, text_length = 100, 10_000

    def make_snapshot(hour: int) -> dict:
        records = (
            f"k{key}|{hour}|{random_text((hour, key), text_length)}"
            for key in range(num_keys)
        )
        return feed_file(
            hour,
            hour,
            "sf",
            "\n".join(["LIST_NO|LIST_PRICE|REMARKS", "k1|9|repeated below", *records]),
        )

    warehouse = warehouse_of(
        listings=[
            listing(key, f"k{key}", {"REMARKS": random_text(key, text_length)})
            for key in range(2 * num_keys)
        ],
        feed_files=[*map(make_snapshot, (1, 2, 3))],
        api_requests=[request(150, "listing_get", {"ListingKey": "k1"})],
    )
    inputs = [warehouse.table(name).read() for name in ("feed_files", "api_requests")]
    shuffle_stats = shuffled(spark, lambda: replay_day(warehouse, *inputs))
    assert values(
        shuffle_stats.result.answers, "written_by", "listprice", "doc_price"
    ) == [("feed", "2", "2")]
    assert (
        values(shuffle_stats.result.listings, "listprice")
        == ["3"] * num_keys + [None] * num_keys
    )
    # Without broadcasts, the three files are shuffled twice, and each final document once per join and sort.
    assert shuffle_stats.size < 10.5 * num_keys * text_length
