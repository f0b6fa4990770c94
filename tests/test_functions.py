import json
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hearthline.functions.contacts import engagement_score, format_phone, full_name
from hearthline.functions.json_text import parse_json_object, upsert_json_members
from hearthline.functions.ordering import count_leading
from hearthline.functions.text import matches_search, number, positive_number
from hearthline.functions.times import (
    timestamp_literal,
    parse_utc,
    period_start,
    format_utc,
)
from tests.support import at, create_dataframe, collect_rows, values


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against a dict of input strings to expected values."""

    def assert_cases(column_fn, cases: dict) -> None:
        input_df = spark.createDataFrame(
            pa.table({"text": pa.array(list(cases), pa.string())})
        )
        results = collect_rows(input_df.withColumn("result", column_fn(F.col("text"))))
        assert {row["text"]: row["result"] for row in results} == cases

    return assert_cases


def test_number_parsing_accepts_only_plain_decimals(check):
    valid = {
        "450000": 450000,
        " 7.5 ": Decimal("7.5"),
        "-3": -3,
        "0": 0,
        "999999999999.99": Decimal("999999999999.99"),
    }
    invalid = [
        None,
        "",
        "Call",
        "$450,000",
        "3+",
        "1e5",
        "1.234",
        ".5",
        "5.",
        "+5",
        "5\n",
        "\t5",
        "1" * 13,
        "٣",
    ]
    check(number, valid | dict.fromkeys(invalid))
    check(
        positive_number,
        {"0.01": Decimal("0.01"), "0": None, "-3": None, "x": None, None: None},
    )


def test_format_phone_applies_first_matching_rule(check):
    # These phone numbers are synthetic.
    cases = {
        "978.555.0142": "(978) 555-0142",
        "1-978-555-0142": "+1 (978) 555-0142",
        "19785550142.0": "(978) 555-0142",
        "00 978 555 0142": "(978) 555-0142",
        "2 978 555 0142": "(978) 555-0142",
        "+1 978 555 0142": "+19785550142",
        "1-800-FLOWERS": "1800FLOWERS",
        "555-0142": "5550142",
    }
    check(format_phone, cases | dict.fromkeys(["( ) -", "", None]))


def test_full_name_trims_only_surrounding_whitespace(check):
    check(
        lambda first_name: full_name(first_name, F.lit("Lee ")),
        {"\tAnn  May": "Ann  May Lee", "": "Lee", None: "Lee"},
    )
    check(lambda name: full_name(name, name), {None: ""})


def test_search_terms_support_wildcards_but_not_escapes(check):
    text = F.lit("North\\End (Å)\n")
    matches = ["NORTH", "n_rth", "no%nd", "h\\e", "\\", " (å)_"]
    non_matches = ["h\\_x", "south", "n.rth", "[a-z]", "\\w"]
    cases = dict.fromkeys(matches, True) | dict.fromkeys(non_matches, False)
    check(lambda term: matches_search(text, term), cases)
    check(
        lambda _: F.array(*(matches_search(text, term) for term in cases)),
        {"": list(cases.values())},
    )


def test_parse_json_object_rejects_malformed_and_non_object_input(check):
    body = '{"a": {"b": [1, {}]}, "c": "}", "d": null}'
    truncated = [body[:length] for length in range(len(body))]
    with_trailing_data = [f"{body} x", f"{body},{body}", f"{body}]", body * 2]
    invalid_cases = dict.fromkeys(
        [
            *truncated,
            *with_trailing_data,
            None,
            "[]",
            f"[{body}]",
            "null",
            '"text"',
            "{'a': 1}",
        ],
        False,
    )
    check(
        lambda text: parse_json_object(text).isNotNull(),
        invalid_cases | {body: True, " {}\n": True},
    )


def test_upsert_json_members_overwrites_only_top_level_keys(spark):
    documents = [
        {},
        {"a": None},
        {"sold": False, "n": {"sold": 1, "x": None}, "z": None},
        {"remark": "not sold"},
    ]
    padded_json = [
        f" {json.dumps(document, indent=1)}\n"
        for document in [*documents, {"a": 1, "sold": "last year"}]
    ]
    input_df = spark.createDataFrame(pa.table({"text": padded_json}))
    for row in collect_rows(
        input_df.withColumn(
            "merged", upsert_json_members(F.col("text"), sold=F.lit(True))
        )
    ):
        assert json.loads(row["merged"]) == json.loads(row["text"]) | {"sold": True}
        assert [
            key for key, _ in json.loads(row["merged"], object_pairs_hook=list)
        ].count("sold") == 1


def test_timestamps_are_parsed_and_formatted_in_utc(check):
    invalid = [
        "2025-02-30",
        "2025-04-14T24:00:00",
        "2025-4-14",
        "2025-04-14 01:30:00",
        "0000-01-01",
        "",
        None,
    ]
    check(
        parse_utc,
        {"2025-04-14": at(0), "2025-04-14T01:30:00": at(1.5)} | dict.fromkeys(invalid),
    )
    dst_transitions = [
        "2025-03-09T02:30:00",
        "2025-11-02T04:00:00",
        "2025-11-02T05:00:00",
    ]
    check(
        lambda text: format_utc(parse_utc(text)),
        {text: text for text in dst_transitions},
    )
    check(lambda _: timestamp_literal(datetime(2025, 4, 14, 2)), {"": at(2)})


def test_period_start_applies_offset(check):
    cases = {"2025-04-14T01:59:59": at(-22), "2025-04-14T02:00:00": at(2)}
    check(
        lambda text: period_start(
            parse_utc(text), timedelta(days=1), timedelta(hours=2)
        ),
        cases,
    )


def test_engagement_score_covers_full_range(spark):
    engaged_fields = {
        "primary_personal_email": "a@example.com",
        "primary_personal_phone": "1",
        "stage": "Under Contract",
    }
    contacts = [
        {"id": 1, "updated_at": at(0)},
        {"id": 2, "updated_at": at(0), "last_contacted_at": at(-45 * 24)},
        {"id": 3, "updated_at": at(0), "last_contacted_at": at(900), **engaged_fields},
    ]
    scored_df = create_dataframe(spark, "crm_contacts", contacts).withColumn(
        "score", engagement_score()
    )
    assert values(scored_df, "id", "score") == [(1, 0), (2, 25), (3, 100)]


@pytest.mark.parametrize("size", [0, 1, 7, 8])
def test_binary_search_counts_elements_below_target(spark, size):
    sorted_values = [i // 2 * 3 for i in range(size)]
    smaller_count = count_leading(
        F.lit(sorted_values).cast("array<int>"),
        size,
        lambda element: element < F.col("id"),
    )
    actual = values(
        spark.range(-1, 12).withColumn("smaller", smaller_count), "id", "smaller"
    )
    assert actual == [
        (target, sum(element < target for element in sorted_values))
        for target in range(-1, 12)
    ]
