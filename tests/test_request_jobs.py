"""Tests for applying request logs to the CRM tables. All contacts and notes are synthetic."""

import json
from functools import partial

import pytest
from pyspark.sql import functions as F

from hearthline.crm.contacts import ADD_NOTE, DELETE, UPDATE
from hearthline.crm.quality import audit_integrity
from hearthline.jobs import requests as jobs
from hearthline.jobs.repair import remove_orphans
from hearthline.sources.warehouse import Warehouse
from tests.one_by_one import replay_contacts, replay_links
from tests.support import (
    assert_same_rows,
    at,
    failing_write,
    create_dataframe,
    request,
    collect_rows,
    stored_rows,
    values,
)


def _create_requests_df(spark, *requests: dict):
    return create_dataframe(spark, "api_requests", list(requests))


def _read_quarantined_requests(warehouse) -> list[tuple]:
    return values(
        warehouse.table(jobs.QUARANTINE_TABLE).read(), "seq", "reason", "code"
    )


@pytest.mark.parametrize(
    ("table", "job", "replay"),
    [
        ("crm_contact_neighborhoods", jobs.update_links, replay_links),
        (
            "crm_contacts",
            partial(jobs.update_contacts, actions=(UPDATE, ADD_NOTE, DELETE)),
            replay_contacts,
        ),
    ],
    ids=["links", "contacts"],
)
def test_batch_results_match_sequential_replay(
    spark, odd_dir, large_table_plans, table, job, replay
):
    warehouse = Warehouse.scratch(spark, odd_dir)
    job(warehouse, warehouse.table("api_requests").read())
    expected_rows, rejected_seqs = replay(
        stored_rows(odd_dir, table), stored_rows(odd_dir, "api_requests")
    )
    assert_same_rows(collect_rows(warehouse.table(table).read()), expected_rows)
    assert [seq for seq, _, _ in _read_quarantined_requests(warehouse)] == rejected_seqs


def test_contact_requests_are_applied_in_sequence_order(spark, warehouse_of):
    base_contact = {
        "first_name": "Ann",
        "last_name": "Lee",
        "health_score": 1,
        "stage": "Lead",
    }
    warehouse = warehouse_of(
        crm_contacts=[base_contact | {"id": row_id} for row_id in (1, 2, 3)]
    )
    requests_df = _create_requests_df(
        spark,
        request(7, "contact_update", {"first_name": "Late"}, contact_id=3),
        request(1, "note_add", {"content": "lost"}, contact_id=1),
        request(
            2,
            "contact_update",
            {"first_name": None, "notes": "fresh", "stage": "ignored"},
            contact_id=1,
        ),
        request(3, "note_add", {"content": "kept"}, contact_id=1),
        request(4, "contact_update", {"stage": "x"}, contact_id=2),
        request(5, "contact_create", {}),
        request(6, "contact_delete", contact_id=3),
        request(8, "contact_delete", contact_id=4),
    )
    jobs.update_contacts(warehouse, requests_df, score=F.length("full_name"))
    assert values(
        warehouse.table("crm_contacts").read(),
        "id",
        "full_name",
        "notes",
        "stage",
        "health_score",
    ) == [
        (1, "Lee", "fresh\n\n[2025-04-14 00:03:00] kept", "Lead", 3),
        (2, None, None, "Lead", 1),
        (5, "", None, None, 0),
    ]
    assert _read_quarantined_requests(warehouse) == [
        (4, "no_fields", 400),
        (7, "not_found", 404),
        (8, "not_found", 404),
    ]


def test_new_contact_does_not_inherit_tasks_of_deleted_contact(spark, warehouse_of):
    tasks = [
        {"id": 1, "contact_id": 2, "created_at": at(-1)},
        {"id": 2, "contact_id": 2**63 - 1, "created_at": at(-1)},
    ]
    warehouse = warehouse_of(crm_contacts=[{"id": 1}], crm_tasks=tasks)
    assert values(
        jobs.update_contacts(
            warehouse, _create_requests_df(spark, request(9, "contact_create", {}))
        ),
        "id",
    ) == [1, 3]


def test_incremental_runs_apply_requests_exactly_once_after_failed_write(
    spark, warehouse_of
):
    warehouse = warehouse_of(crm_contacts=[{"id": 1}])
    notes = [
        request(seq, "note_add", {"content": text}, contact_id=1)
        for seq, text in enumerate(["a", "", "b", "c"])
    ]
    with failing_write("crm_contacts"), pytest.raises(OSError):
        jobs.update_contacts(warehouse, _create_requests_df(spark, *notes[:2]))
    for length in (3, 4, 4, 2):
        jobs.update_contacts(warehouse, _create_requests_df(spark, *notes[:length]))
    [text] = values(warehouse.table("crm_contacts").read(), "notes")
    assert [entry[-1] for entry in text.split("\n\n")] == ["a", "b", "c"]
    assert _read_quarantined_requests(warehouse) == [(1, "empty_note", 400)]


def test_late_arriving_event_is_appended(spark, warehouse_of):
    warehouse = warehouse_of()
    event = {"occurred_at": "2025-01-01", "type": "CALL"}
    for seqs in ([1, 3], [1, 2, 3, 4]):
        log = [
            request(seq, "event_create", event | {"title": str(seq)}, contact_id=9)
            for seq in seqs
        ]
        jobs.append_events(warehouse, _create_requests_df(spark, *log))
    events = dict(values(warehouse.table("crm_timeline_events").read(), "id", "title"))
    assert (
        sorted(events.values()) == ["1", "2", "3", "4"]
        and _read_quarantined_requests(warehouse) == []
    )


def test_late_arriving_update_is_applied_unless_superseded(spark, warehouse_of):
    warehouse = warehouse_of(crm_notes=[{"id": 1}, {"id": 2}])
    log = [
        request(seq, "note_update", {"content": str(seq)}, note_id=note_id)
        for seq, note_id in enumerate([1, 2, 1])
    ]
    for batch in (log[2:], log, log):
        jobs.update_notes(warehouse, _create_requests_df(spark, *batch))
    assert values(warehouse.table("crm_notes").read(), "id", "content") == [
        (1, "2"),
        (2, "1"),
    ]
    assert _read_quarantined_requests(warehouse) == [(0, "out_of_order", 409)]


def test_checkpoint_size_scales_with_sequence_gaps_not_log_length(spark, warehouse_of):
    warehouse = warehouse_of(crm_notes=[{"id": 1}])
    checkpoints = []
    actions = "contact_get", "note_update"
    log = [
        request(seq, actions[seq % 2], {"content": str(seq)}, note_id=1)
        for seq in range(900)
    ]
    for batch in (log[:300], log[:401] + log[402:600], log):
        jobs.update_notes(warehouse, _create_requests_df(spark, *batch))
        checkpoints.append(
            values(
                warehouse.table("seen_note_delete.note_update").read(), "low", "high"
            )
        )
    assert checkpoints == [[(0, 299)], [(0, 400), (402, 599)], [(0, 899)]]
    assert values(
        warehouse.table("latest_note_delete.note_update").read(), "record", "latest"
    ) == [("1", 899)]
    assert _read_quarantined_requests(warehouse) == [(401, "out_of_order", 409)]


def test_failed_checkpoint_write_does_not_duplicate_quarantined_requests(
    spark, warehouse_of
):
    warehouse = warehouse_of()
    log = [request(seq, "note_delete", note_id=seq) for seq in (1, 2)]
    with failing_write("seen_note_delete.note_update"), pytest.raises(OSError):
        jobs.update_notes(warehouse, _create_requests_df(spark, log[0]))
    jobs.update_notes(warehouse, _create_requests_df(spark, *log))
    assert _read_quarantined_requests(warehouse) == [
        (1, "not_found", 404),
        (2, "not_found", 404),
    ]


def test_body_with_trailing_text_is_rejected(spark, warehouse_of):
    warehouse = warehouse_of(crm_contacts=[{"id": 1}])
    suffixes = [" \n", "]}", "] junk {}", ',{"seal":""}] {}', ",{}"]
    log = [
        request(seq, "note_add", '{"content":"x"}' + suffix, contact_id=1)
        for seq, suffix in enumerate(suffixes)
    ]
    rejected = values(
        jobs.screen_contact_requests(warehouse, _create_requests_df(spark, *log)),
        "seq",
        "reason",
    )
    assert rejected == [(seq, "bad_body") for seq in range(1, 5)]


def test_events_are_appended_once_with_their_metadata(spark, warehouse_of):
    warehouse = warehouse_of(
        crm_timeline_events=[
            {"id": 50, "contact_id": 1, "created_at": at(-1), "metadata": "{}"}
        ]
    )
    event = {"occurred_at": "2025-01-01", "type": "CALL", "title": "Intro"}
    requests_df = _create_requests_df(
        spark,
        request(
            1,
            "event_create",
            event | {"metadata": {"seconds": 5, "tags": ["a"]}},
            contact_id=9,
        ),
        request(2, "event_create", event),
        request(3, "event_create", event | {"title": None}, contact_id=9),
    )
    jobs.append_events(warehouse, requests_df)
    jobs.append_events(warehouse, requests_df)
    events = values(warehouse.table("crm_timeline_events").read(), "id", "metadata")
    assert [(row_id, json.loads(text)) for row_id, text in events] == [
        (50, {}),
        (51, {"seconds": 5, "tags": ["a"]}),
    ]
    assert _read_quarantined_requests(warehouse) == [
        (2, "no_target", 400),
        (3, "missing_field", 422),
    ]


def test_invalid_task_requests_are_quarantined_with_reason(spark, warehouse_of):
    warehouse = warehouse_of(
        crm_tasks=[{"id": 1, "contact_id": 1, "title": "Call", "created_at": at(-1)}]
    )
    requests_df = _create_requests_df(
        spark,
        request(
            1, "task_update", {"title": "Lost", "due_date": "2025-02-30"}, task_id=1
        ),
        request(2, "task_update", {"colour": "red"}, task_id=1),
        request(3, "task_create", {"title": "Visit", "status": None}, contact_id=1),
        request(4, "task_create", "{", contact_id=1),
        request(5, "task_delete", task_id=2),
        request(
            6, "task_create", {"title": "Visit", "due_date": "2025-04-15"}, contact_id=1
        ),
    )
    jobs.update_tasks(warehouse, requests_df)
    assert values(
        warehouse.table("crm_tasks").read(),
        "id",
        "title",
        "due_at",
        "status",
        "priority",
    ) == [
        (1, "Call", None, None, None),
        (2, "Visit", at(24), "pending", "medium"),
    ]
    reasons = ["bad_due_date", "no_fields", "missing_field", "bad_body", "not_found"]
    assert [reason for _, reason, _ in _read_quarantined_requests(warehouse)] == reasons


def test_links_are_removed_and_demoted_in_order(spark, warehouse_of):
    existing_links = [
        {
            "contact_id": 1,
            "neighborhood_id": neighborhood_id,
            "is_primary": None,
            "created_at": at(-1),
        }
        for neighborhood_id in (1, 2)
    ]
    warehouse = warehouse_of(crm_contact_neighborhoods=existing_links)
    steps = [
        ("remove", 1, None),
        ("remove", 1, None),
        ("add", 3, {"is_primary": True}),
        ("remove", 3, None),
    ]
    steps += [
        ("add", 1, {"is_primary": None}),
        ("remove", 4, None),
        ("add", 0, {}),
        ("remove", None, None),
    ]
    log = [
        request(
            seq, f"link_{action}", body, contact_id=1, neighborhood_id=neighborhood_id
        )
        for seq, (action, neighborhood_id, body) in enumerate(steps)
    ]
    links_df = jobs.update_links(warehouse, _create_requests_df(spark, *log))
    assert values(links_df, "neighborhood_id", "is_primary", "created_at") == [
        (1, None, at(4 / 60)),
        (2, False, at(-1)),
    ]
    assert _read_quarantined_requests(warehouse) == sorted(
        [(6, "no_target", 400), *((seq, "not_found", 404) for seq in (1, 5, 7))]
    )


def test_requests_for_deleted_records_are_rejected(spark, warehouse_of):
    warehouse = warehouse_of(
        crm_notes=[{"id": 1}], crm_neighborhoods=[{"id": 1, "created_at": at(-1)}]
    )
    requests_df = _create_requests_df(
        spark,
        request(1, "note_update", {"content": " "}, note_id=1),
        request(2, "note_delete", note_id=1),
        request(3, "note_update", {"content": "late"}, note_id=1),
        request(4, "neighborhood_delete", neighborhood_id=1),
        request(5, "neighborhood_delete", neighborhood_id=1),
        request(6, "neighborhood_create", {"geojson": ""}),
    )
    assert (
        jobs.update_notes(warehouse, requests_df).isEmpty()
        and jobs.update_neighborhoods(warehouse, requests_df).isEmpty()
    )
    assert _read_quarantined_requests(warehouse) == [
        (3, "not_found", 404),
        (5, "not_found", 404),
        (6, "missing_field", 422),
    ]


def test_removing_orphans_after_full_log_resolves_all_integrity_violations(
    spark, odd_dir
):
    warehouse = Warehouse.scratch(spark, odd_dir)
    table_names = (
        "crm_contacts",
        "crm_contact_neighborhoods",
        "crm_neighborhoods",
        "crm_timeline_events",
        "crm_tasks",
    )

    def find_violations() -> set[str]:
        return set(
            values(
                audit_integrity(
                    *(warehouse.table(name).read() for name in table_names)
                ),
                "problem",
            )
        )

    jobs.update_all_tables(warehouse, warehouse.table("api_requests").read())
    assert len(find_violations()) == 5
    remove_orphans(warehouse)
    assert not find_violations()
