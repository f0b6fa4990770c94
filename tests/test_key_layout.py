"""Test that tables are written sorted by key and that key lookups skip irrelevant row groups."""

from collections import Counter
from itertools import pairwise
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from hearthline.crm.views import lookup_contacts
from hearthline.jobs.load import full_load, reconcile_listings
from hearthline.jobs.sync import sync_drops
from hearthline.listings.search import fetch_listings, lookup_listings
from hearthline.operators import fetch
from hearthline.schemas import SCHEMAS
from hearthline.sources.layout import RangePartitioning
from hearthline.sources.warehouse import Table, Warehouse
from tests.support import (
    feed_file,
    create_dataframe,
    listing,
    request,
    count_scanned_rows,
    session_settings,
    values,
)

ROWS, ROW_GROUP = 18_000, 100
EDGE_CASE_KEYS = ["", " 7", "O'Neil\\", "${spark.app.name}", "é😀"]


@pytest.fixture(scope="module", params=["ranged by Spark", "ranged by the keys"])
def listings(request, spark, small_row_groups, tmp_path_factory) -> Table:
    """Write a listings table from unsorted input, with a few edge-case keys and a hot key on a third of the rows."""
    row_id = F.col("id")
    table = Warehouse(spark, str(tmp_path_factory.mktemp("laid-out"))).table("listings")
    edge_case_key = F.get(F.lit(EDGE_CASE_KEYS), row_id.cast("int"))
    key = (
        F.when(row_id < 9, edge_case_key)
        .when(row_id % 3 == 0, "hot")
        .otherwise(F.md5(row_id.cast("string")))
    )
    df = spark.range(ROWS).select(
        "id", key.alias("listing_key"), F.lit("{}").alias("data")
    )
    if request.param == "ranged by the keys":
        table = table.ranged_like(df)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        table.replace(
            df.withColumn("updated_at", F.timestamp_seconds(-row_id)).to(
                SCHEMAS["listings"]
            )
        )
    return table


def _keys(spark, ids: range):
    return spark.range(ids.start, ids.stop, ids.step).select(
        F.md5(F.col("id").cast("string")).alias("listing_key")
    )


def _file_row_counts(table: Table) -> list[int]:
    """Assert that the latest write is globally sorted and return the row count of each of its files."""
    rows = duckdb.sql(f"""
        SELECT filename, listing_key IS NOT NULL, coalesce(listing_key, ''), id
        FROM read_parquet('{table.writes()[-1].path.removeprefix("file:")}/*.parquet', file_row_number = true)
        ORDER BY filename, file_row_number""").fetchall()
    assert all(previous[1:] < current[1:] for previous, current in pairwise(rows))
    return list(Counter(file for file, *_ in rows).values())


def test_row_groups_have_ordered_key_ranges_and_hot_key_spans_files(listings):
    row_groups = duckdb.sql(f"""
        SELECT stats_min_value, stats_max_value, file_name, bloom_filter_length
        FROM parquet_metadata('{Path(listings.path)}/*/*.parquet') WHERE path_in_schema = 'listing_key'
        ORDER BY file_name, row_group_id""").fetchall()
    assert len(row_groups) >= ROWS // ROW_GROUP and all(
        bloom_length for *_, bloom_length in row_groups
    )
    assert all(previous[1] <= current[0] for previous, current in pairwise(row_groups))
    assert len({file for _, max_key, file, _ in row_groups if max_key == "hot"}) > 1


def test_precomputed_key_ranges_evaluate_rows_once_and_balance_files(spark, listings):
    source_df = listings.read()
    table = Warehouse.scratch(spark).table("listings")
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    table.ranged_like(source_df).replace(
        source_df.mapInArrow(count_rows, source_df.schema)
    )
    row_counts = _file_row_counts(table)
    assert rows_evaluated.value == sum(row_counts) == ROWS
    assert len(row_counts) == 4 and max(row_counts) < 1.4 * ROWS / 4


@pytest.mark.parametrize(
    "keys",
    [[], [None] * 9, ["same"] * 9, EDGE_CASE_KEYS],
    ids=["none", "null", "equal", "odd"],
)
def test_unrepresentative_key_sample_preserves_rows_and_sort_order(
    spark, large_table_plans, keys
):
    rows = [
        listing(row_id, key)
        for row_id, key in enumerate([*EDGE_CASE_KEYS, None, "same", "zebra"] * 3)
    ]
    table = Warehouse.scratch(spark).table("listings")
    sample_df = create_dataframe(spark, "listings", [listing(1, key) for key in keys])
    table.ranged_like(sample_df, sample_df.select("listing_key")).replace(
        create_dataframe(spark, "listings", rows)
    )
    assert sum(_file_row_counts(table)) == len(rows)


@pytest.mark.parametrize("job", [full_load, sync_drops, reconcile_listings])
def test_jobs_balance_files_when_new_keys_exceed_existing_range(
    spark, warehouse_of, large_table_plans, job
):
    warehouse = warehouse_of(
        listings=[listing(row_id, f"MA{row_id}") for row_id in range(20)]
    )
    content = "\n".join(["LIST_NO|STATUS", *(f"new-{i}|ACT" for i in range(380))])
    job(
        warehouse,
        create_dataframe(spark, "feed_files", [feed_file(1, 1, "sf", content)]),
    )
    row_counts = _file_row_counts(warehouse.table("listings"))
    assert sum(row_counts) == 400 and max(row_counts) < 140


@pytest.mark.parametrize("wanted", [1, 5, 25])
def test_fetch_scans_at_most_one_row_group_per_key(
    spark, listings, large_table_plans, wanted
):
    ids = range(10, 10 + 3 * wanted, 3)
    result_df = fetch_listings(listings.read(), _keys(spark, ids))
    assert values(result_df, "id") == list(ids)
    assert count_scanned_rows(result_df, listings) <= wanted * ROW_GROUP


def test_bloom_filters_skip_row_groups_for_missing_keys(
    spark, listings, large_table_plans
):
    result_df = fetch_listings(
        listings.read(), _keys(spark, range(ROWS - 5, ROWS + 3_000, 3))
    )
    assert values(result_df, "id") == [ROWS - 5, ROWS - 2]
    assert count_scanned_rows(result_df, listings) <= 3 * ROW_GROUP


@pytest.mark.parametrize(
    "limits",
    [(200, 200), (2, 200), (2, 2)],
    ids=["sought", "listed", "too many to list"],
)
def test_fetch_strategies_agree_on_edge_case_keys(
    spark, listings, large_table_plans, monkeypatch, limits
):
    monkeypatch.setattr(fetch, "MAX_SOUGHT_KEYS", limits[0])
    monkeypatch.setattr(fetch, "MAX_LISTED_KEYS", limits[1])
    keys = [*EDGE_CASE_KEYS, "hot", "hot", "7", None]
    requests = [
        request(seq, "listing_get", {"ListingKey": key}) for seq, key in enumerate(keys)
    ]
    responses_df = lookup_listings(
        create_dataframe(spark, "api_requests", requests), listings.read()
    )
    assert values(responses_df, "seq", "id") == list(
        enumerate([0, 1, 2, 3, 4, 9, 9, None, None])
    )


def test_fetch_with_no_keys_returns_no_rows(spark, listings, large_table_plans):
    assert fetch_listings(listings.read(), _keys(spark, range(0))).isEmpty()


def test_contact_lookup_by_id_skips_row_groups(
    spark, small_row_groups, large_table_plans
):
    contacts = Warehouse.scratch(spark).table("crm_contacts")
    contacts.replace(
        spark.range(3_000)
        .selectExpr("id * 7 % 3000 - 9 AS id")
        .to(SCHEMAS["crm_contacts"])
    )
    requests = [
        request(seq, "contact_get", contact_id=contact_id)
        for seq, contact_id in enumerate([-3, 2_500, 9_999, None])
    ]
    responses_df = lookup_contacts(
        create_dataframe(spark, "api_requests", requests), contacts.read()
    )
    assert values(responses_df, "seq", "found") == list(
        enumerate([True, True, False, False])
    )
    assert count_scanned_rows(responses_df, contacts) <= 2 * ROW_GROUP


def test_range_boundaries_are_not_sorted_per_row(spark, large_table_plans, capsys):
    df = spark.range(2_000)
    partitioned_df = RangePartitioning.of(df).dealt(df, ["id"])
    partitioned_df.explain("formatted")
    assert "sort_array" not in capsys.readouterr().out
    partition_ids = [
        partition_id
        for _, partition_id in values(
            partitioned_df.withColumn("part", F.spark_partition_id()), "id", "part"
        )
    ]
    assert partition_ids == sorted(partition_ids) and set(partition_ids) == {0, 1, 2, 3}
