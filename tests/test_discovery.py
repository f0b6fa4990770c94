"""Tests for incremental file discovery: a sync lists only drops that may have new files, yet finds late and empty files."""

import os
from pathlib import Path

import pytest

from hearthline.jobs import discovery, sync
from hearthline.sources.folders import FeedFolder
from hearthline.sources.warehouse import Warehouse
from hearthline.streaming.feed_sync import run_feed_sync
from tests.support import at, failing_write, values


def _write_feed_file(
    root: Path, hour: int, feed_type: str, *keys: str, arrives: int | None = None
) -> None:
    """Write a feed file to its drop folder and backdate both mtimes. The file is empty if no keys are given."""
    file = root / "board [1]" / f"{at(hour):%Y%m%dT%H%M%S}" / f"idx_{feed_type}.txt"
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text(
        "\n".join(["LIST_NO|LIST_PRICE", *(f"{key}|{hour}" for key in keys)])
        if keys
        else ""
    )
    for path in (file, file.parent):
        os.utime(path, (0, at(arrives or hour).timestamp()))


@pytest.fixture
def listed_hours(monkeypatch) -> set[int]:
    """Record the hour of each drop that is listed or read. A full folder scan is recorded as -1."""
    hours, original_scan = set(), FeedFolder._scan

    def record_scan(folder: FeedFolder, spark):
        hours.update(
            [-1]
            if folder.parts is None
            else (int(part[-6:-4]) for part in folder.parts)
        )
        return original_scan(folder, spark)

    monkeypatch.setattr(FeedFolder, "_scan", record_scan)
    return hours


@pytest.mark.parametrize(
    "run", [sync.sync_drops, run_feed_sync], ids=["batch", "stream"]
)
def test_skips_settled_drops_until_late_file_arrives(
    spark, tmp_path, listed_hours, run
):
    warehouse = Warehouse.scratch(spark)
    folder = FeedFolder(str(tmp_path))
    for hour in (1, 2, 3):
        _write_feed_file(tmp_path, hour, "sf", "moved", f"only {hour}")
        _write_feed_file(tmp_path, hour, "ld")
    run(warehouse, folder)
    _write_feed_file(tmp_path, 4, "sf", "moved")
    run(warehouse, folder)

    listed_hours.clear()
    _write_feed_file(tmp_path, 3, "cc", "moved", "late", arrives=5)
    _write_feed_file(tmp_path, 3, "rn", arrives=5)
    run(warehouse, folder)
    assert listed_hours == {3, 4}
    active_df = warehouse.table("listings").read().filter("listingstatus IS NULL")
    assert values(active_df, "listing_key", "listprice") == [
        ("late", "3"),
        ("moved", "4"),
    ]
    assert len(values(warehouse.table(sync.DOWNLOAD_LOG).read(), "file_id")) == 9


def test_drop_is_settled_only_when_idle_synced_and_without_subfolders(spark, tmp_path):
    warehouse = Warehouse.scratch(spark)
    for hour in (1, 2, 3):
        _write_feed_file(tmp_path, hour, "sf")
    idle_drop, modified_drop, nested_drop = sorted(tmp_path.glob("*/*"))
    (modified_drop / "idx_sf.txt").touch()
    (nested_drop / "more").mkdir()
    os.utime(nested_drop, (0, 0))
    sync.sync_drops(warehouse, str(tmp_path))

    _write_feed_file(tmp_path, 4, "sf", "unsynced")
    with failing_write("listings"), pytest.raises(OSError):
        sync.sync_drops(warehouse, str(tmp_path))
    (nested_drop / "more" / "idx_cc.txt").touch()
    assert values(warehouse.table(discovery.SETTLED_FOLDERS_TABLE).read(), "path") == [
        f"file:{idle_drop}"
    ]
    assert values(sync.get_pending_drops(warehouse, str(tmp_path)), "file_name") == [
        "idx_cc.txt",
        "idx_sf.txt",
    ]
