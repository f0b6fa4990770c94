"""Tests for archive pruning on late-arriving batches and for archive compaction in the streaming sync."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hearthline.jobs import sync
from hearthline.plans import ingest
from hearthline.sources.tables import stream_table
from hearthline.sources.warehouse import Warehouse
from hearthline.streaming import archive, retention
from hearthline.streaming.feed_sync import run_feed_sync
from hearthline.streaming.retention import compact_archive
from tests.one_by_one import SyncedTable, sort_feed_files, parse_feed
from tests.support import (
    arrow_table,
    assert_same_rows,
    at,
    failing_write,
    feed_file,
    create_dataframe,
    listing,
    collect_rows,
    stored_rows,
    values,
)

WEEK = 7 * 24
STATE = "listing_key", "listprice", "listingstatus", "updated_at"


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that writes feed files to the streaming source and runs the sync on a warehouse."""

    def run(warehouse: Warehouse, *files: dict, **options: int) -> None:
        (tmp_path / "feed_files.parquet").mkdir(exist_ok=True)
        if files:
            batch_path = tmp_path / "feed_files.parquet" / f"{uuid4()}.parquet"
            pq.write_table(arrow_table("feed_files", list(files)), batch_path)
        run_feed_sync(
            warehouse, stream_table(spark, str(tmp_path), "feed_files"), **options
        )

    return run


def _snapshot(
    file_id: int, hour: float, board: str, keys: list[str] | str, price: int
) -> dict:
    return feed_file(
        file_id,
        hour,
        "sf",
        "\n".join(["LIST_NO|LIST_PRICE", *(f"{key}|{price}" for key in keys)]),
        board,
    )


def _sync_sequentially(
    files: list[dict], listings: list[dict] = (), ledger: list[dict] = ()
) -> SyncedTable:
    table = SyncedTable(listings, ledger)
    for file in sort_feed_files(files):
        table.sync([file])
    return table


def _assert_state(listings_df, expected: SyncedTable) -> None:
    assert_same_rows(
        collect_rows(listings_df),
        [{name: row[name] for name in STATE} for row in expected.rows],
    )


def _corrupt_unmatched_row_groups(
    file: Path, file_ids: set[int], keys: set[str]
) -> int:
    """Make the `fields` column unreadable in row groups with no matching file ID or no matching listing key."""
    parquet = pq.ParquetFile(file)
    content = bytearray(file.read_bytes())
    corrupted_rows = 0
    for index in range(parquet.num_row_groups):
        key_table = parquet.read_row_group(index, ["file_id", "listing_key"])
        group = parquet.metadata.row_group(index)
        if file_ids.isdisjoint(key_table["file_id"].to_pylist()) or keys.isdisjoint(
            key_table["listing_key"].to_pylist()
        ):
            corrupted_rows += group.num_rows
            for column in map(group.column, range(group.num_columns)):
                if column.path_in_schema.startswith("fields"):
                    start = column.dictionary_page_offset or column.data_page_offset
                    size = column.total_compressed_size
                    content[start : start + size] = b"\xff" * size
    file.write_bytes(content)
    file.with_name(f".{file.name}.crc").unlink()
    return corrupted_rows


def test_late_batch_prunes_unneeded_batches_and_row_groups(
    spark, arrive, small_row_groups
):
    warehouse = Warehouse.scratch(spark)
    other_keys = [f"other {i}" for i in range(1_000)]
    older_files = [
        _snapshot(1, 1, "a", ["moves", "goes"], 1),
        _snapshot(2, 1, "b", other_keys, 1),
    ]
    newer_files = [_snapshot(3, 3, "a", ["stays"], 3)]
    newer_files += [
        _snapshot(4, 3, "b", [*other_keys, "moves"], 3),
        _snapshot(5, 4, "b", [*other_keys, "moves"], 4),
    ]
    late_file = _snapshot(6, 2, "a", ["moves", "stays", "brief"], 2)
    arrive(warehouse, *older_files)
    arrive(warehouse, *newer_files)

    first_batch, second_batch = sorted(Path(warehouse.root, archive.RECORDS).iterdir())
    for file in first_batch.glob("*.parquet"):
        file.write_bytes(b"not even a footer")
    assert (
        sum(
            _corrupt_unmatched_row_groups(file, {3, 5}, {"stays", "moves"})
            for file in second_batch.glob("*.parquet")
        )
        > 1_700
    )
    arrive(warehouse, late_file)
    _assert_state(
        warehouse.table("listings").read(),
        _sync_sequentially([*older_files, *newer_files, late_file]),
    )


def test_compaction_report_matches_sequential_sync(spark, data_dir):
    files, listings, ledger = (
        stored_rows(data_dir, name)
        for name in ("feed_files", "listings", "file_ledger")
    )
    expired_files = [file for file in files if file["landed_at"] < at(2)]
    files_by_outcome = {
        "removed": expired_files,
        "kept": [file for file in files if file not in expired_files],
    }
    baseline = _sync_sequentially(files_by_outcome["removed"], listings, ledger)
    counts = {}
    for outcome, outcome_files in files_by_outcome.items():
        counts[f"files_{outcome}"] = Counter(
            file["file_name"] for file in outcome_files
        )
        records = (
            (file["file_name"], record)
            for file in outcome_files
            for record in parse_feed(file["content"])
        )
        counts[f"records_{outcome}"] = Counter(
            name for name, record in records if record.get("LIST_NO")
        )
    for name, table in {
        "baseline_live": baseline,
        "current_live": _sync_sequentially(files, listings, ledger),
    }.items():
        counts[name] = Counter(
            row["file_source"] for row in table.rows if row["listingstatus"] != "SOLD"
        )
    expected = [
        {"file_name": name, "baseline_hash": baseline.hashes.get(name)}
        | {column: counts_by_file[name] for column, counts_by_file in counts.items()}
        for name in {row["file_name"] for row in files + ledger}
    ]
    assert_same_rows(
        collect_rows(ingest.compact_sync_archive(spark, data_dir)), expected
    )


def test_sync_resumes_after_compaction_using_only_retained_data(spark, arrive):
    warehouse = Warehouse.scratch(spark)
    seed_rows = [
        listing(
            1, "z", {"_file_source": "idx_sf_a.txt"}, listprice="0", listingstatus=None
        )
    ]
    seed_rows[0] |= {"streetname": None, "city": None}
    warehouse.table("listings").replace(create_dataframe(spark, "listings", seed_rows))
    # Download 4 is unchanged, so its records are stored under expired download 2. The late file forces it to be reapplied.
    files = [
        _snapshot(1, 1, "a", "pq", 1),
        _snapshot(2, 2, "a", "qr", 2),
        feed_file(3, 2, "cc", None),
    ]
    files.append(_snapshot(4, 5, "a", "qr", 2))
    late_file = _snapshot(5, 3, "a", "qs", 3)
    too_late_file = _snapshot(6, 2.5, "a", "t", 9)
    arrive(warehouse, *files)

    count_columns = "files_removed", "records_removed", "files_kept", "records_kept"
    assert values(compact_archive(warehouse, at(WEEK + 3)), *count_columns) == [
        (1, 0, 0, 0),
        (2, 4, 1, 2),
    ]
    assert values(compact_archive(warehouse, at(WEEK + 3)), *count_columns) == [
        (0, 0, 1, 2)
    ]
    assert values(warehouse.table(retention.REMOVED).read(), "file_id") == [1, 2, 3]
    assert values(
        warehouse.table(archive.RECORDS).read(), "file_id", "listing_key"
    ) == [(4, "q"), (4, "r")]
    for table_dir in Path(warehouse.root).iterdir():
        for pattern in warehouse.table(table_dir.name).superseded_files():
            for file in Path(pattern.removeprefix("file:")).parent.glob("*.parquet"):
                file.unlink()

    arrive(warehouse, late_file, too_late_file)
    assert values(warehouse.table(retention.TOO_LATE).read(), "file_id") == [6]
    _assert_state(
        retention.baseline_listings(warehouse), _sync_sequentially(files[:3], seed_rows)
    )
    for listings_df in (
        warehouse.table("listings").read(),
        retention.rebuild_listings_from_baseline(warehouse),
    ):
        _assert_state(listings_df, _sync_sequentially([*files, late_file], seed_rows))

    compact_archive(warehouse, at(6), keep_days=0)
    _assert_state(
        retention.baseline_listings(warehouse),
        _sync_sequentially([*files, late_file], seed_rows),
    )
    assert warehouse.table(archive.RECORDS).read().isEmpty()
    assert_same_rows(
        collect_rows(retention.get_baseline_ledger(warehouse)),
        collect_rows(warehouse.table("file_ledger").read()),
    )


@pytest.mark.parametrize(
    ("stops_at", "rerun"), [(archive.CONTENTS, False), (retention.BASELINE, True)]
)
def test_interrupted_compaction_completes_on_rerun_or_next_batch(
    spark, arrive, stops_at, rerun
):
    warehouse = Warehouse.scratch(spark)
    files = [
        _snapshot(1, 1, "a", "pq", 1),
        _snapshot(2, 4, "a", "pq", 1),
        _snapshot(3, 3, "a", "pr", 3),
    ]
    arrive(warehouse, *files[:2])
    with failing_write(stops_at), pytest.raises(OSError):
        compact_archive(warehouse, at(WEEK + 2))
    if rerun:
        assert values(
            compact_archive(warehouse, at(WEEK + 2)), "files_removed", "files_kept"
        ) == [(1, 1)]
    arrive(warehouse, files[2])
    assert values(warehouse.table(retention.REMOVED).read(), "file_id") == [1]
    assert values(warehouse.table(sync.DOWNLOAD_LOG).read(), "file_id") == [2, 3]
    _assert_state(warehouse.table("listings").read(), _sync_sequentially(files))


def test_incomplete_batch_blocks_compaction_but_resumed_sync_can_compact(spark, arrive):
    warehouse = Warehouse.scratch(spark)
    now = (datetime.now(UTC) - at(0)) // timedelta(hours=1)
    with failing_write("file_ledger"), pytest.raises(StreamingQueryException):
        arrive(
            warehouse,
            _snapshot(1, now - 2 * WEEK, "a", "p", 1),
            _snapshot(2, now, "a", "q", 2),
        )
    with pytest.raises(retention.SyncInProgressError):
        compact_archive(warehouse, at(now))
    arrive(warehouse, keep_days=7)
    assert values(warehouse.table(archive.RECORDS).read(), "listing_key") == ["q"]
