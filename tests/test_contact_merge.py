"""Tests for merging duplicate contacts. All contact data is synthetic."""

import pytest

from hearthline.jobs.repair import merge_contacts
from hearthline.plans.crm import merge_duplicate_contacts
from tests.support import at, failing_write, stored_rows, values

EMAIL = "primary_personal_email"
PHONE = "primary_personal_phone"

TABLES = {
    "crm_contacts": [
        {
            "id": 1,
            EMAIL: "a@example.org",
            "updated_at": at(3),
            "first_name": "",
            "last_name": "Lee",
            "title": "",
        },
        {
            "id": 2,
            EMAIL: "A@example.org",
            PHONE: "555-010-0001",
            "updated_at": at(2),
            "first_name": "Al",
            "notes": "x",
        },
        {
            "id": 3,
            PHONE: "5550100001",
            "first_name": "Old",
            "health_score": 7,
            "notes": "z",
        },
        {
            "id": 4,
            PHONE: "5550100001",
            "updated_at": at(2),
            "first_name": " Ann",
            "notes": "x",
            "full_name": "stale",
        },
        {"id": 5, "first_name": "", "notes": ""},
    ],
    "crm_contact_neighborhoods": [
        {
            "contact_id": contact_id,
            "neighborhood_id": neighborhood_id,
            "is_primary": is_primary,
            "created_at": at(-contact_id),
        }
        for contact_id, neighborhood_id, is_primary in [
            *[(1, 7, None), (3, 7, True), (2, 9, True), (2, 8, True)],
            *[(5, 1, True), (5, 2, True), (99, 1, None)],
        ]
    ],
    "crm_timeline_events": [
        {"id": row_id, "contact_id": row_id, "created_at": at(0)}
        for row_id in (1, 3, 5, 99)
    ],
    "crm_tasks": [{"id": 1, "contact_id": 4, "title": "Call", "created_at": at(0)}],
}


@pytest.mark.parametrize("stops_at", ["crm_tasks", "crm_contacts"])
def test_merge_retried_after_failure_moves_all_data_to_survivor(warehouse_of, stops_at):
    warehouse = warehouse_of(**TABLES)
    with failing_write(stops_at), pytest.raises(OSError):
        merge_contacts(warehouse)
    assert [values(merge_contacts(warehouse), "members") for _ in range(2)] == [
        [1, 4],
        [1, 1],
    ]

    def read_values(table_name: str, *columns: str) -> list:
        return values(warehouse.table(table_name).read(), *columns)

    assert read_values(
        "crm_contacts",
        "id",
        "first_name",
        "full_name",
        PHONE,
        "health_score",
        "title",
        "notes",
    ) == [
        (1, " Ann", "Ann Lee", "5550100001", 7, "", "x\n\nx\n\nz"),
        (5, "", None, None, None, None, ""),
    ]
    assert read_values(
        "crm_contact_neighborhoods",
        "contact_id",
        "neighborhood_id",
        "is_primary",
        "created_at",
    ) == [
        *[(1, 7, False, at(-3)), (1, 8, True, at(-2)), (1, 9, False, at(-2))],
        *[(5, 1, True, at(-5)), (5, 2, True, at(-5)), (99, 1, None, at(-99))],
    ]
    assert read_values("crm_timeline_events", "id", "contact_id") == [
        (1, 1),
        (3, 1),
        (5, 5),
        (99, 99),
    ]
    assert read_values("crm_tasks", "id", "contact_id", "title") == [(1, 1, "Call")]
    assert read_values("merged_contacts", "id", "first_name", "survivor_id") == [
        (2, "Al", 1),
        (3, "Old", 1),
        (4, " Ann", 1),
    ]


def test_merge_accounts_for_all_contacts_events_and_tasks(spark, data_dir):
    contact_ids = {row["id"] for row in stored_rows(data_dir, "crm_contacts")}
    child_tables = [
        stored_rows(data_dir, name) for name in ("crm_timeline_events", "crm_tasks")
    ]
    merged = values(
        merge_duplicate_contacts(spark, data_dir), "members", "events", "tasks"
    )
    assert len(merged) < len(contact_ids)
    assert [*map(sum, zip(*merged))] == [
        len(contact_ids),
        *(
            sum(row["contact_id"] in contact_ids for row in rows)
            for rows in child_tables
        ),
    ]
