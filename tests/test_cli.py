import pytest

from hearthline.cli import main
from hearthline.listings.duplicates import DuplicateKeyError
from hearthline.sources.warehouse import Warehouse
from tests.support import data_folder, values


def test_sync_and_search_end_to_end(spark, tmp_path):
    def write_drop(drop: str, *records: str) -> None:
        (tmp_path / "feeds" / drop).mkdir(parents=True)
        (tmp_path / "feeds" / drop / "idx_sf.txt").write_text(
            "\n".join(["LIST_NO|STATUS|LIST_PRICE", *records])
        )

    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    feed_args = ["--feeds", str(tmp_path / "feeds")]
    write_drop("20250414T010000", "1|ACT|100", "2|ACT|200", "3|ACT|300")
    main(["sync", *warehouse_args, *feed_args])
    write_drop("20250414T020000", "1|ACT|100", "3|PCG|250")
    main(["sync", *warehouse_args, *feed_args, "--output", str(tmp_path / "summary")])
    main(
        [
            "search",
            *warehouse_args,
            "--min-price",
            "150",
            "--exclude-sold",
            "--output",
            str(tmp_path / "page"),
        ]
    )
    assert values(
        spark.read.parquet(str(tmp_path / "summary")), "updated", "marked_sold"
    ) == [(2, 1)]
    assert values(
        spark.read.parquet(str(tmp_path / "page")), "listing_key", "price"
    ) == [("3", 250)]

    main(["index", *warehouse_args, "--text"])
    for command in (["fetch", "3", "9"], ["hunt", "pcg", "--ignore-case"]):
        main([*command, *warehouse_args, "--output", str(tmp_path / command[0])])
        assert values(
            spark.read.parquet(str(tmp_path / command[0])), "listing_key"
        ) == ["3"]

    main(["sync", *warehouse_args, *feed_args])
    assert len(Warehouse(spark, warehouse_args[1]).table("listings").writes()) == 2


def test_check_keys_passes_only_after_repair(spark, tmp_path):
    common_args = ["--warehouse", str(tmp_path), "--data", data_folder("sf0.001")]
    with pytest.raises(DuplicateKeyError):
        main(["check-keys", *common_args])
    main(["repair", *common_args])
    main(["check-keys", *common_args])


def test_query_command_prints_named_query_results(spark, capsys):
    main(["query", "category_counts", "--data", data_folder("sf0.001")])
    assert "For Rent" in capsys.readouterr().out
