"""Streaming results match batch results across out-of-order input, multiple micro-batches and failures."""

from datetime import timedelta
from functools import partial
from glob import glob
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import IllegalArgumentException, StreamingQueryException

from hearthline.jobs import sync
from hearthline.plans import crm_sql, market_sql, operations_sql
from hearthline.sources.folders import FeedFolder
from hearthline.sources.tables import stream_table
from hearthline.sources.warehouse import Warehouse
from hearthline.streaming import archive, batches, contacts, feed_sync, monitors
from tests.support import (
    arrow_table,
    assert_same_rows,
    at,
    failing_write,
    feed_file,
    collect_rows,
    run_sql,
    stored_rows,
    values,
)


def _apply_retention(warehouse: Warehouse) -> None:
    for table in Path(warehouse.root).iterdir():
        for pattern in warehouse.table(table.name).superseded_files():
            for file in glob(pattern.removeprefix("file:")):
                Path(file).unlink()


def _run_stream_with_restarts(
    warehouse: Warehouse,
    input_dir: Path,
    source: str,
    input_batches: list[list[dict]],
    run_stream,
    last_written_table: str,
) -> None:
    """Restart the stream after each input batch arrives, then delete superseded table versions.

    The second run fails once, just before its last write.
    """
    spark = warehouse.spark
    (input_dir / f"{source}.parquet").mkdir(parents=True)
    for batch_index, batch in enumerate(input_batches):
        pq.write_table(
            arrow_table(source, batch),
            input_dir / f"{source}.parquet" / f"{batch_index}.parquet",
        )
        if batch_index == 1:
            with failing_write(last_written_table), pytest.raises(
                StreamingQueryException, match="unreachable"
            ):
                run_stream(stream_table(spark, str(input_dir), source))
        run_stream(stream_table(spark, str(input_dir), source))
        _apply_retention(warehouse)


def _split_into_random_batches(rows: list[dict], seed: int = 0) -> list[list[dict]]:
    Random(seed).shuffle(rows)
    return [rows[start::3] for start in range(3)]


@pytest.mark.parametrize(
    ("start", "source", "table", "statement"),
    [
        (
            monitors.start_price_changes,
            "feed_rows",
            monitors.PRICE_CHANGES,
            market_sql.STREAM_PRICE_CHANGES,
        ),
        (
            monitors.start_feed_arrivals,
            "feed_rows",
            monitors.FEED_ARRIVALS,
            operations_sql.STREAM_FEED_ARRIVALS,
        ),
        (
            monitors.start_run_health,
            "sync_runs",
            monitors.RUN_HEALTH,
            operations_sql.STREAM_RUN_HEALTH,
        ),
        (
            contacts.start_contact_patches,
            "api_requests",
            "crm_contacts",
            crm_sql.STREAM_CONTACT_PATCHES,
        ),
    ],
    ids=["price changes", "feed arrivals", "run health", "contact patches"],
)
def test_stream_matches_batch_with_out_of_order_input_and_restarts(
    spark, odd_dir, tmp_path, monkeypatch, start, source, table, statement
):
    monkeypatch.setattr(batches, "JOURNAL_FOLDERS", 1)
    warehouse = Warehouse.scratch(spark, odd_dir)
    input_batches = _split_into_random_batches(stored_rows(odd_dir, source))
    _run_stream_with_restarts(
        warehouse,
        tmp_path,
        source,
        input_batches,
        lambda stream_df: start(warehouse, stream_df).awaitTermination(),
        table,
    )
    result_df = (
        contacts.read_patched_contacts(warehouse)
        if table == "crm_contacts"
        else warehouse.table(table).read()
    )
    assert_same_rows(collect_rows(result_df), run_sql(odd_dir, statement).to_pylist())


def _corrupt_data_pages(warehouse: Warehouse, table: str) -> None:
    """Corrupt the table's Parquet data pages but keep the footers, so any scan that does not skip them fails."""
    for file in Path(warehouse.root, table).glob("*/*.parquet"):
        content = file.read_bytes()
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        file.write_bytes(
            content[:4] + b"\xff" * (footer_offset - 4) + content[footer_offset:]
        )
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("start", "source", "order", "journal", "table", "statement"),
    [
        (
            monitors.start_price_changes,
            *(
                "feed_rows",
                "snapshot_at",
                monitors.PRICE_JOURNAL,
                monitors.PRICE_CHANGES,
            ),
            market_sql.STREAM_PRICE_CHANGES,
        ),
        (
            monitors.start_feed_arrivals,
            *(
                "feed_rows",
                "received_at",
                monitors.ARRIVAL_JOURNAL,
                monitors.FEED_ARRIVALS,
            ),
            operations_sql.STREAM_FEED_ARRIVALS,
        ),
        (
            contacts.start_contact_patches,
            "api_requests",
            "seq",
            contacts.JOURNAL,
            None,
            crm_sql.STREAM_CONTACT_PATCHES,
        ),
    ],
    ids=["price changes", "feed arrivals", "contact patches"],
)
def test_in_order_batch_does_not_scan_history(
    spark, odd_dir, tmp_path, start, source, order, journal, table, statement
):
    rows = stored_rows(odd_dir, source)
    warehouse = Warehouse.scratch(spark, odd_dir)
    cutoff = sorted(row[order] for row in rows)[len(rows) // 2]
    cutoff = (
        cutoff if order == "seq" else cutoff.replace(minute=0, second=0, microsecond=0)
    )
    (tmp_path / f"{source}.parquet").mkdir()
    for is_second_batch in (False, True):
        batch = arrow_table(
            source, [row for row in rows if (row[order] >= cutoff) == is_second_batch]
        )
        assert len(batch)
        pq.write_table(
            batch, tmp_path / f"{source}.parquet" / f"{is_second_batch}.parquet"
        )
        start(warehouse, stream_table(spark, str(tmp_path), source)).awaitTermination()
        _corrupt_data_pages(warehouse, journal)
    result_df = (
        warehouse.table(table).read()
        if table
        else contacts.read_patched_contacts(warehouse)
    )
    assert_same_rows(collect_rows(result_df), run_sql(odd_dir, statement).to_pylist())


def test_archive_skips_unchanged_file_without_scanning_history(spark, tmp_path):
    warehouse = Warehouse.scratch(spark)
    archived_counts = []
    (tmp_path / "feed_files.parquet").mkdir()
    for hour, key in enumerate("aab"):
        files = arrow_table(
            "feed_files", [feed_file(hour, hour, "sf", f"LIST_NO|STATUS\n{key}|ACT")]
        )
        pq.write_table(files, tmp_path / "feed_files.parquet" / f"{hour}.parquet")
        listings = feed_sync.run_feed_sync(
            warehouse, stream_table(spark, str(tmp_path), "feed_files")
        )
        archive_files = Path(warehouse.root, archive.RECORDS).glob("*/*.parquet")
        archived_counts.append(
            sum(pq.read_metadata(file).num_rows for file in archive_files)
        )
        _corrupt_data_pages(warehouse, archive.RECORDS)
        _corrupt_data_pages(warehouse, sync.DOWNLOAD_LOG)
    assert archived_counts == [1, 1, 2]
    assert values(listings, "listing_key", "listingstatus") == [
        ("a", "SOLD"),
        ("b", "ACT"),
    ]


@pytest.fixture(scope="module")
def at_once(spark, odd_dir) -> Warehouse:
    """Return a warehouse that ingested all feed files in a single batch."""
    warehouse = Warehouse.scratch(spark, odd_dir)
    feed_sync.run_feed_sync(warehouse, stream_table(spark, odd_dir, "feed_files"))
    return warehouse


@pytest.mark.parametrize("arrival", ["shuffled", "in order", "backwards"])
def test_feed_sync_is_independent_of_file_arrival_order(
    spark, odd_dir, tmp_path, at_once, arrival
):
    files = stored_rows(odd_dir, "feed_files")
    ordered_batches = [
        [file for file in files if file["landed_at"] in map(at, hours)]
        for hours in ([1], [2, 3], [4])
    ]
    input_batches = {
        "shuffled": _split_into_random_batches(files),
        "in order": ordered_batches,
        "backwards": ordered_batches[::-1],
    }[arrival]
    incremental_warehouse = Warehouse.scratch(spark, odd_dir)
    _run_stream_with_restarts(
        incremental_warehouse,
        tmp_path,
        "feed_files",
        input_batches,
        partial(feed_sync.run_feed_sync, incremental_warehouse),
        "file_ledger",
    )

    for name in ("listings", "file_ledger"):
        assert_same_rows(
            *(
                collect_rows(warehouse.table(name).read().drop("id"))
                for warehouse in (incremental_warehouse, at_once)
            )
        )
    ids = values(incremental_warehouse.table("listings").read(), "id")
    assert len(ids) == len(set(ids))
    runs_df = (
        incremental_warehouse.table("sync_runs")
        .read()
        .filter("run_id > 1000")
        .orderBy("run_id")
    )
    assert [run["status"] for run in collect_rows(runs_df)] == [
        "success",
        "failed",
        "success",
        "success",
    ]


def test_manual_run_cannot_overlap_scheduled_run(spark, tmp_path):
    def write_feed_file(dir_name: str, key: str) -> None:
        (tmp_path / dir_name).mkdir()
        (tmp_path / dir_name / "idx_sf.txt").write_text(f"LIST_NO|STATUS\n{key}|ACT")

    # The second file is one byte longer than the first, so it exceeds the size limit for whole-file reads.
    warehouse = Warehouse.scratch(spark)
    feed_folder = FeedFolder(str(tmp_path), large_bytes=24)
    write_feed_file("20250414T010000", "first")
    scheduled_query = feed_sync.start_feed_sync(
        warehouse, feed_folder, timedelta(seconds=1)
    )
    try:
        scheduled_query.processAllAvailable()
        with pytest.raises(IllegalArgumentException, match="already active"):
            feed_sync.run_feed_sync(warehouse, feed_folder)
    finally:
        scheduled_query.stop()
    write_feed_file("20250414T020000", "second")
    listings = values(
        feed_sync.run_feed_sync(warehouse, feed_folder),
        "listing_key",
        "listingstatus",
        "updated_at",
    )
    assert listings == [("first", "SOLD", at(2)), ("second", "ACT", at(2))]
    assert values(warehouse.table("sync_runs").read(), "job") == [
        "manual_run",
        "timed_run",
    ]
