"""Tests for feed file parsing. All malformed and corrupted content is synthetic."""

import os
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.feeds import parts
from hearthline.feeds.records import RECORDS_PER_CHUNK, parse_feed_records
from hearthline.sources.folders import read_feed_folder
from tests.one_by_one import parse_feed
from tests.support import (
    at,
    feed_file,
    create_dataframe,
    collect_rows,
    session_settings,
    values,
)

_UNQUOTED_CELLS = st.text('ab" \\é�\x1b', max_size=4).filter(
    lambda text: not text.startswith('"')
)
_QUOTED_CELLS = st.text('a"|\n', max_size=5).map(
    lambda text: '"' + text.replace('"', '""') + '"'
)
_LINES = st.lists(
    st.lists(_UNQUOTED_CELLS | _QUOTED_CELLS, max_size=5).map("|".join), max_size=6
)


@st.composite
def _contents(draw) -> bytes:
    text = "\n".join(["LIST_NO|B|C", *draw(_LINES)]).replace(
        "\n", draw(st.sampled_from(["\n", "\r\n"]))
    )
    return text.encode().replace(
        b"b", draw(st.sampled_from([b"b", b"\xffb", b"b\xe2\x82", b"b\xed\xa0\x80"]))
    )


def _parse(spark, *contents: bytes | None) -> list[list[dict]]:
    files_df = create_dataframe(
        spark,
        "feed_files",
        [
            feed_file(file_id, 0, "sf", content)
            for file_id, content in enumerate(contents)
        ],
    )
    records_by_file = [[] for _ in contents]
    for row in collect_rows(parse_feed_records(files_df).orderBy("record_no")):
        records_by_file[row["file_id"]].append(dict(row["fields"]))
        assert row["record_no"] == len(records_by_file[row["file_id"]])
    return records_by_file


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(contents=st.lists(_contents(), min_size=15, max_size=15))
def test_parsed_records_match_stdlib_csv_reader(spark, contents):
    assert _parse(spark, *contents) == [parse_feed(content) for content in contents]


def test_parses_empty_missing_and_extra_fields(spark):
    [records] = _parse(
        spark, b'A|B\r\n|\r\n\r\n1\r\n1|2|3\r\n"x|\r\n""y"""|6" \\ z\xff'
    )
    assert records[:3] == [
        {"A": "", "B": ""},
        {"A": "1", "B": None},
        {"A": "1", "B": "2"},
    ]
    assert records[3:] == [{"A": 'x|\n"y"', "B": '6" \\ z'}]


def test_malformed_files_do_not_fail_the_batch(spark):
    *empty_results, duplicate_column_records, valid_records = _parse(
        spark, None, b"", b"A|B", b"A|A\n1|2", b"A\n1"
    )
    assert empty_results == [[], [], []]
    assert duplicate_column_records[0]["A"] == "2"
    assert valid_records == [{"A": "1"}]
    assert len(_parse(spark, b'A|B\n1|"cut off', bytes(range(256)) * 4)[0]) == 1


def test_large_file_preserves_record_order_and_long_fields(spark):
    remark = 'say ""hi""\n|' * 20_000
    content = (
        "A|B\n"
        + "".join(f"{i}|x\n" for i in range(3 * RECORDS_PER_CHUNK))
        + f'last|"{remark}"'
    )
    assert _parse(spark, content.encode())[0] == [
        *({"A": str(i), "B": "x"} for i in range(3 * RECORDS_PER_CHUNK)),
        {"A": "last", "B": remark.replace('""', '"')},
    ]


def test_folder_source_parses_like_feed_files_table(spark, tmp_path):
    (tmp_path / "20250414T010000").mkdir()
    (tmp_path / "20250414T010000" / "idx_sf_north.txt").write_text(
        "LIST_NO|STATUS\n1|ACT\n"
    )
    (tmp_path / "idx_rn.txt").write_text("STATUS|LIST_NO\nRAC|2\n")
    (tmp_path / "towns.txt").write_text("LIST_NO\n3\n")
    os.utime(tmp_path / "idx_rn.txt", (at(2.5).timestamp(),) * 2)
    records_df = parse_feed_records(read_feed_folder(spark, str(tmp_path)))
    assert values(records_df, "listing_key", "file_name", "feed_type", "landed_at") == [
        ("1", "idx_sf_north.txt", "SF", at(1)),
        ("2", "idx_rn.txt", "RN", at(2)),
    ]


@pytest.mark.parametrize(("split_bytes", "block_lines"), [(7, 100), (300, 4)])
def test_large_file_read_in_blocks_matches_whole_file_parse(
    spark, tmp_path, monkeypatch, split_bytes, block_lines
):
    monkeypatch.setattr(parts, "BLOCK_LINES", block_lines)
    cells = [
        b"",
        b"a\xff",
        b'6"',
        b'""',
        b'"x\n"',
        b'"\r\n|\n""\n\n|"',
        b'"' + b"long\n" * 30 + b'"',
        "é".encode(),
    ]
    rng = Random(split_bytes)
    folder = tmp_path / "drop 1+1%"
    folder.mkdir()
    contents = {
        name: header
        + b"\n".join(
            b"|".join(rng.choices(cells, k=rng.randrange(4))) for _ in range(line_count)
        )
        for name, header, line_count in [
            ("idx_sf.txt", b"A|B\r\n", 30),
            ("idx_cc.txt", b'"B\n2"|C\n', 15),
        ]
    } | {"idx_rn.txt": b"A\n1"}
    for name, content in contents.items():
        (folder / name).write_bytes(content)

    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        records = collect_rows(
            parse_feed_records(read_feed_folder(spark, str(folder), large_bytes=10))
        )
    actual = sorted(
        (row["file_name"], row["record_no"], row["fields"]) for row in records
    )
    assert actual == [
        (name, record_no, list(record.items()))
        for name in sorted(contents)
        for record_no, record in enumerate(parse_feed(contents[name]), 1)
    ]


def test_skips_unreadable_file(spark, tmp_path):
    (tmp_path / "idx_sf.txt").write_text("LIST_NO\n1\n")
    (tmp_path / "idx_cc.txt").write_text("LIST_NO\n2\n")
    # A checksum mismatch in the .crc sidecar makes every read of the file fail.
    (tmp_path / ".idx_cc.txt.crc").write_bytes(
        b"crc\x00\x00\x00\x02\x00\x01\x02\x03\x04"
    )
    assert values(
        parse_feed_records(read_feed_folder(spark, str(tmp_path))), "listing_key"
    ) == ["1"]
