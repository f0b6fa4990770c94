"""Test predefined queries that have no reference SQL against pure Python implementations and exact counts."""

import json
import math
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from hearthline.plans import audits, crm, ingest
from hearthline.plans.crm_sql import APPLY_CONTACT_REQUESTS
from hearthline.schemas import CANONICAL_FIELDS
from tests.one_by_one import (
    SyncedTable,
    group_files_by_drop,
    find_clusters,
    sort_feed_files,
    parse_feed,
    split_feed,
)
from tests.support import assert_same_rows, collect_rows, run_sql, stored_rows

QUERIES = (
    ingest.sync_run_summary,
    ingest.stream_feed_sync,
    ingest.export_feed_documents,
    ingest.feed_download_drift,
    crm.duplicate_contact_clusters,
    audits.relisted_property_clusters,
    crm.rescore_contacts,
    audits.approx_document_profile,
)


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    """Yield a function that returns a query's rows. Queries run concurrently because each leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        futures = {
            query: pool.submit(
                lambda query_fn: collect_rows(query_fn(spark, data_dir)), query
            )
            for query in QUERIES
        }
        yield lambda query: futures[query].result()


def _normalize_text(text: str | None) -> str:
    return re.sub(" +", " ", (text or "").lower().strip(" "))


def _is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_catch_up_sync_summary_matches_per_drop_sync(result_of, data_dir):
    reference_table = SyncedTable(
        stored_rows(data_dir, "listings"), stored_rows(data_dir, "file_ledger")
    )
    expected = [
        reference_table.sync(drop)
        for drop in group_files_by_drop(stored_rows(data_dir, "feed_files"))
    ]
    assert_same_rows(result_of(ingest.sync_run_summary), expected)


def test_streaming_sync_matches_sequential_file_sync(result_of, data_dir):
    reference_table = SyncedTable(
        stored_rows(data_dir, "listings"), stored_rows(data_dir, "file_ledger")
    )
    for file in sort_feed_files(stored_rows(data_dir, "feed_files")):
        reference_table.sync([file])
    assert_same_rows(result_of(ingest.stream_feed_sync), reference_table.rows)


def test_exported_documents_round_trip_to_source_records(result_of, data_dir):
    expected = {}
    for name, file in {
        file["file_name"]: file
        for file in sort_feed_files(stored_rows(data_dir, "feed_files"))
    }.items():
        for record_no, record in enumerate(parse_feed(file["content"]), 1):
            canonical = {
                key: record.get(field) for key, field in CANONICAL_FIELDS.items()
            }
            canonical |= {
                "StateOrProvince": "MA",
                "ModificationTimestamp": f"{file['landed_at']:%Y-%m-%dT%H:%M:%S}",
            }
            if canonical["ListingKey"]:
                expected[name, record_no, "flat"] = record | canonical
                expected[name, record_no, "nested"] = canonical | {
                    "_file_source": name,
                    "_raw_data": record,
                }

    exported_rows = result_of(ingest.export_feed_documents)
    assert len(exported_rows) == len(expected)
    for row in exported_rows:
        document = expected[row["file_name"], row["record_no"], row["shape"]]
        assert json.loads(row["document"]) == document
        assert (row["top_keys"], row["raw_keys"]) == (
            len(document),
            len(document.get("_raw_data", ())),
        )
        extracted_fields = (row["listing_key"], row["city"], row["bedrooms_total"])
        assert extracted_fields == (
            document["ListingKey"],
            document["City"],
            document["BedroomsTotal"],
        )


def test_download_drift_compares_each_file_with_previous_version(result_of, data_dir):
    previous_by_name, expected = {}, []
    for file in sort_feed_files(stored_rows(data_dir, "feed_files")):
        fields = set(split_feed(file["content"])[0])
        record_count = len(parse_feed(file["content"]))
        if "LIST_NO" in fields:
            previous_fields, previous_count = previous_by_name.get(
                file["file_name"], (fields, record_count)
            )
            previous_by_name[file["file_name"]] = fields, record_count
            drift = {
                "shrunken": record_count < 0.6 * previous_count,
                "added_fields": ",".join(sorted(fields - previous_fields)),
                "dropped_fields": ",".join(sorted(previous_fields - fields)),
            }
            if any(drift.values()):
                expected.append(
                    {
                        "file_id": file["file_id"],
                        "previous_records": previous_count,
                        "records": record_count,
                    }
                )
                expected[-1] |= drift
    assert expected
    assert_same_rows(result_of(ingest.feed_download_drift), expected)


def test_contact_clusters_match_graph_traversal(result_of, data_dir):
    contacts = {row["id"]: row for row in stored_rows(data_dir, "crm_contacts")}

    def get_match_keys(contact: dict) -> set:
        email = (contact["primary_personal_email"] or "").strip(" ").lower()
        digits = re.sub("[-.() ]", "", contact["primary_personal_phone"] or "")
        phone_match = re.fullmatch("1(9[0-9]{9})[0-9]", digits) or re.fullmatch(
            "[0-9]*([0-9]{10})", digits
        )
        return {
            ("email", email),
            ("phone", phone_match[1] if phone_match else "0" * 10),
        } - {("email", ""), ("phone", "0" * 10)}

    def get_recency_key(contact_id: int) -> tuple:
        updated_at = contacts[contact_id]["updated_at"]
        return updated_at.timestamp() if updated_at else -math.inf, contact_id

    expected = [
        {
            "id": row_id,
            "cluster_id": min(ids),
            "cluster_size": len(ids),
            "survivor_id": max(ids, key=get_recency_key),
        }
        for row_id, ids in find_clusters(
            {row_id: get_match_keys(row) for row_id, row in contacts.items()}
        ).items()
    ]
    assert_same_rows(result_of(crm.duplicate_contact_clusters), expected)


def test_property_clusters_match_graph_traversal(result_of, data_dir):
    listings = {row["id"]: row for row in stored_rows(data_dir, "listings")}

    def get_match_keys(row: dict) -> set:
        document = json.loads(row["data"])
        fields = document.get("_raw_data", document)
        address = tuple(
            _normalize_text(fields.get(name))
            for name in ("TOWN_NUM", "STREET_NUMBER", "STREET_NAME", "UNIT_NO")
        )
        match_keys = {
            "key": row["listing_key"],
            "number": fields.get("MLS_NUMBER"),
            "address": all(address[:3]) and address,
        }
        return {(key_type, value) for key_type, value in match_keys.items() if value}

    expected = [
        {
            "id": row_id,
            "listing_key": listings[row_id]["listing_key"],
            "cluster_id": min(ids),
            "cluster_rows": len(ids),
            "cluster_keys": len(
                {listings[member_id]["listing_key"] for member_id in ids} - {None}
            ),
            "is_latest": row_id
            == max(
                ids,
                key=lambda member_id: (listings[member_id]["updated_at"], member_id),
            ),
        }
        for row_id, ids in find_clusters(
            {row_id: get_match_keys(row) for row_id, row in listings.items()}
        ).items()
    ]
    assert_same_rows(result_of(audits.relisted_property_clusters), expected)


def test_only_created_and_updated_contacts_are_rescored(result_of, data_dir):
    original_contacts = {
        row["id"]: row for row in stored_rows(data_dir, "crm_contacts")
    }
    expected_contacts = {
        (row["origin"], row["ref"]): row
        for row in run_sql(data_dir, APPLY_CONTACT_REQUESTS).to_pylist()
    }
    scored_rows = result_of(crm.rescore_contacts)
    assert sorted((row["origin"], row["ref"]) for row in scored_rows) == sorted(
        expected_contacts
    )
    for row in scored_rows:
        original = original_contacts[row["ref"]] if row["origin"] == "stored" else {}
        assert row["rescored"] == (
            expected_contacts[row["origin"], row["ref"]]["updated_at"]
            != original.get("updated_at")
        )
        assert row["previous_score"] == original.get("health_score")
        assert (
            0 <= row["health_score"] <= 100
            if row["rescored"]
            else row["health_score"] == row["previous_score"]
        )


def test_document_profile_is_close_to_exact_counts(result_of, data_dir):
    values_by_field = defaultdict(list)
    for row in stored_rows(data_dir, "listings"):
        document = json.loads(row["data"])
        for level, fields in {
            "raw": document.pop("_raw_data", {}),
            "top": document,
        }.items():
            for key, value in fields.items():
                values_by_field[level, key].append(value)
    profile = result_of(audits.approx_document_profile)
    assert len(profile) == len(values_by_field)
    for row in profile:
        field_values = values_by_field[row["level"], row["document_key"]]
        non_empty_values = [value for value in field_values if value not in (None, "")]
        assert (row["present"], row["filled"]) == (
            len(field_values),
            len(non_empty_values),
        )
        assert _is_close_count(row["distinct_values"], len(set(non_empty_values)))
