"""Test that a download folder gives the same results as feed_files at any file size. The corrupt files are synthetic."""

from hashlib import md5
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrame

from hearthline.feeds.quality import detect_download_drift
from hearthline.jobs import housekeeping, load, sync
from hearthline.sources.folders import FeedFolder, resolve_feed_files
from hearthline.sources.tables import read_table, stream_table
from hearthline.sources.warehouse import Warehouse
from hearthline.streaming.feed_sync import run_feed_sync
from tests.support import (
    assert_same_rows,
    at,
    feed_file,
    listing,
    collect_rows,
    session_settings,
    values,
    write_tables,
)


def _snapshot(
    key_prefix: str, num_rows: int, header: str = "LIST_NO|STATUS|LIST_PRICE"
) -> str:
    return "\r\n".join([header, *(f"{key_prefix}{i}|ACT|100" for i in range(num_rows))])


# File contents per feed type across three drops. None represents an unreadable file.
HISTORIES = {
    "sf": [_snapshot("same", 4) + "\n"] * 3,
    "mf": [
        _snapshot("shrinks", 20),
        _snapshot("shrinks", 3, "LIST_NO|STATUS"),
        _snapshot("shrinks", 4),
    ],
    "cc": [_snapshot("pauses", 2), "", _snapshot("pauses", 2)],
    "rn": [_snapshot("breaks", 2), None, None],
    "bu": [_snapshot("ends", 2), "LIST_NO|STATUS", ""],
    "ld": ["\N{BYTE ORDER MARK}" + _snapshot("marked", 2)],
}
FILES = [
    feed_file(10 * hour + i, hour, feed_type, content)
    for i, (feed_type, contents) in enumerate(HISTORIES.items())
    for hour, content in enumerate(contents, 1)
]


def _write(path: Path, content: bytes | None) -> None:
    path.parent.mkdir(exist_ok=True, parents=True)
    path.write_bytes(_snapshot("never", 3).encode() if content is None else content)
    if content is None:
        # A mismatched checksum in the .crc sidecar makes every read of the file fail.
        path.with_name(f".{path.name}.crc").write_bytes(
            b"crc\x00\x00\x00\x02\x00\x01\x02\x03\x04"
        )


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("downloads")
    for file in FILES:
        _write(
            root
            / "board [1+1%]"
            / f"{file['landed_at']:%Y%m%dT%H%M%S}"
            / file["file_name"],
            file["content"],
        )
    return str(root)


def _collect_results(
    spark, batch_source: DataFrame | FeedFolder, stream_source: DataFrame | FeedFolder
) -> dict[str, list[dict]]:
    batch_warehouse, stream_warehouse, load_warehouse = (
        Warehouse.scratch(spark) for _ in range(3)
    )
    report = sync.sync_drops(batch_warehouse, batch_source)
    files_df = resolve_feed_files(spark, batch_source)
    results = {
        "listings": report.listings,
        "ledger": batch_warehouse.table("file_ledger").read(),
        "summaries": report.summaries,
        "failed files": report.failed_files,
        "still waiting": sync.get_pending_drops(batch_warehouse, batch_source).select(
            "file_name"
        ),
        "streamed listings": run_feed_sync(stream_warehouse, stream_source),
        "streamed ledger": stream_warehouse.table("file_ledger").read(),
        "loaded listings": load.full_load(load_warehouse, batch_source).listings,
        "refreshed ledger": housekeeping.refresh_ledger(load_warehouse, files_df),
        "quality": housekeeping.validate_feeds(load_warehouse, files_df),
        "drift": detect_download_drift(files_df),
        "failed downloads": housekeeping.report_failed_downloads(
            batch_warehouse, files_df
        ),
    }
    return {
        name: collect_rows(df.drop("file_id", "file_path", "error"))
        for name, df in results.items()
    }


@pytest.fixture(scope="module")
def from_table(spark, tmp_path_factory) -> dict[str, list[dict]]:
    data_dir = write_tables(tmp_path_factory.mktemp("tables"), feed_files=FILES)
    return _collect_results(
        spark,
        read_table(spark, data_dir, "feed_files"),
        stream_table(spark, data_dir, "feed_files"),
    )


@pytest.mark.parametrize("large_bytes", [10**6, 1], ids=["small files", "large files"])
def test_folder_source_matches_table_source_for_every_job(
    spark, folder, from_table, large_bytes
):
    source = FeedFolder(folder, large_bytes)
    for name, rows in _collect_results(spark, source, source).items():
        assert bool(rows) == (name != "still waiting"), name
        assert_same_rows(rows, from_table[name])


def test_table_source_produces_expected_results(from_table):
    def select_columns(result_name: str, *columns: str) -> list[tuple]:
        return sorted(
            tuple(row[column] for column in columns) for row in from_table[result_name]
        )

    count_columns = (
        "files_processed",
        "files_skipped",
        "files_failed",
        "created",
        "updated",
        "marked_sold",
    )
    assert select_columns("summaries", "landed_at", *count_columns) == [
        (at(1), 6, 0, 0, 30, 0, 0),
        (at(2), 3, 1, 1, 0, 3, 17),
        (at(3), 3, 1, 1, 0, 6, 0),
    ]
    assert select_columns(
        "drift",
        "landed_at",
        "previous_records",
        "records",
        "shrunken",
        "added_fields",
        "dropped_fields",
    ) == [
        (at(2), 2, 0, True, "", "LIST_PRICE"),
        (at(2), 20, 3, True, "", "LIST_PRICE"),
        (at(3), 3, 4, False, "LIST_PRICE", ""),
    ]
    assert {key[:-1] for key, in select_columns("loaded listings", "listing_key")} == {
        "same",
        "shrinks",
        "pauses",
    }


def test_failed_download_report_includes_consecutive_failures_and_error(
    warehouse_of, folder
):
    listings = [
        listing(row_id, key, {"_file_source": "idx_rn_a.txt"})
        for row_id, key in enumerate(["a", "a", "b", None])
    ]
    ledger = [
        {
            "file_name": "idx_mh_a.txt",
            "hash": "0",
            "processed_at": at(0),
            "file_path": "",
        }
    ]
    report_df = housekeeping.report_failed_downloads(
        warehouse_of(listings=listings, file_ledger=ledger), folder
    )
    assert values(
        report_df,
        "file_name",
        "landed_at",
        "problem",
        "last_good_at",
        "failed_drops",
        "live_listings",
    ) == [
        ("idx_bu_a.txt", at(2), "no_keyed_records", at(1), 1, 0),
        ("idx_bu_a.txt", at(3), "empty", at(1), 2, 0),
        ("idx_cc_a.txt", at(2), "empty", at(1), 1, 0),
        *(
            (
                "idx_ld_a.txt",
                at(hour),
                "missing" if hour > 1 else "no_key_column",
                None,
                hour,
                0,
            )
            for hour in (1, 2, 3)
        ),
        *(("idx_mh_a.txt", at(hour), "missing", None, hour, 0) for hour in (1, 2, 3)),
        *(
            ("idx_rn_a.txt", at(hour), "unreadable", at(1), hour - 1, 2)
            for hour in (2, 3)
        ),
    ]
    errors = values(report_df, "problem", "error")
    assert all(
        "Checksum" in error if problem == "unreadable" else error is None
        for problem, error in errors
    )


def test_large_file_hash_matches_md5_of_raw_bytes(spark, tmp_path):
    rng = Random(0)
    contents = [
        b"\n\n",
        b"ab",
        b"a\r",
        b"\xef\xbb\xbfa",
        b"\xef\xbb\xbf\n",
        b"\xef\xbb\n",
        rng.randbytes(200_000),
    ]
    for i, content in enumerate(contents):
        _write(tmp_path / f"idx_sf_{i}.txt", content)
    small_partition_settings = {
        "spark.sql.files.maxPartitionBytes": "999",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, small_partition_settings):
        hashes = values(
            FeedFolder(str(tmp_path), large_bytes=1).read(spark), "file_name", "hash"
        )
    assert [digest for _, digest in hashes] == [
        md5(content).hexdigest() for content in contents
    ]
