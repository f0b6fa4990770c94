"""Tests that a sync shuffles little more than the documents it applies. All remarks are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from hearthline.feeds.ledger import download_states, hash_downloads
from hearthline.listings.sync import apply_changes
from hearthline.operators import fetch, joins
from hearthline.sources.scratch import materialize
from hearthline.streaming.archive import FeedArchive
from tests.support import feed_file, listing, random_text, shuffled, values

KEYS, LENGTH = 100, 5_000


def test_overwritten_documents_and_replaced_records_are_not_shuffled(
    spark, warehouse_of, large_table_plans
):
    def make_snapshot(hour: int) -> dict:
        records = (f"k{key}|{random_text((hour, key), LENGTH)}" for key in range(KEYS))
        return feed_file(hour, hour, "sf", "\n".join(["LIST_NO|REMARKS", *records]))

    seed_rows = [
        listing(key, f"k{key}", {"REMARKS": random_text((0, key), LENGTH)})
        for key in range(1, 3 * KEYS)
    ]
    warehouse = warehouse_of(
        listings=seed_rows, feed_files=[*map(make_snapshot, (1, 2, 3))]
    )
    files_df, ledger_df, listings_df = (
        warehouse.table(name).read()
        for name in ("feed_files", "file_ledger", "listings")
    )
    archive = FeedArchive(warehouse, "run")
    states_df = materialize(
        download_states(hash_downloads(files_df), ledger_df), "states"
    )
    archive.add(files_df, states_df)

    metrics = shuffled(
        spark,
        lambda: values(
            apply_changes(listings_df, archive.changes(states_df)),
            "listing_key",
            "data",
        ),
    )
    documents = [(key, json.loads(data)) for key, data in metrics.result]
    assert [
        (key, document.get("_raw_data", document)["REMARKS"])
        for key, document in documents
    ] == sorted(
        (f"k{key}", random_text((3 if key < KEYS else 0, key), LENGTH))
        for key in range(3 * KEYS)
    )
    # The latest records shuffle twice. Without broadcast joins, retained documents shuffle once to join to their file.
    assert metrics.size < 4.5 * KEYS * LENGTH


@pytest.mark.parametrize(
    "words", [1, 8, 1_000], ids=["full filter", "crowded filter", "roomy filter"]
)
def test_split_by_keys_drops_no_rows_on_filter_false_positives(
    spark, large_table_plans, monkeypatch, words
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", words)
    df = spark.range(900).withColumn("key", F.nullif(F.col("id") % 300, F.lit(0)))
    keys_df = spark.createDataFrame(
        [(key,) for key in (None, 3, *range(3, 300, 3))], "key int"
    )
    candidates_df, unmatched_df = fetch.split_by_keys(df, keys_df, "id")
    matching_ids = {row_id for row_id in range(900) if row_id % 3 == 0 and row_id % 300}
    assert matching_ids <= set(values(candidates_df, "id"))
    assert values(unmatched_df, "id") == sorted(set(range(900)) - matching_ids)
