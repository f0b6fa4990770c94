"""Apply requests to tasks, neighborhoods, standalone notes and timeline events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.crm.requests import (
    ApplyResult,
    accepted,
    validate_targets,
    build_new_records,
    has_any_field,
    is_action,
    parse_requests,
    build_patch,
    patch_records,
    get_rejected_requests,
    sent,
    validate,
)
from hearthline.functions.text import any_of, non_empty
from hearthline.functions.times import parse_utc

# Writable task columns mapped to their request body keys, followed by the defaults for new tasks.
TASK_FIELDS = {
    "title": "title",
    "due_at": "due_date",
    "notes": "description",
    "status": "status",
    "priority": "priority",
}
TASK_DEFAULTS = {"status": "pending", "priority": "medium"}

NEIGHBORHOOD_FIELDS = ("name", "geojson", "share_link")
REQUIRED_EVENT_FIELDS = ("occurred_at", "type", "title")

TASK_ACTIONS = ("task_create", "task_update", "task_delete")
NEIGHBORHOOD_ACTIONS = (
    "neighborhood_create",
    "neighborhood_update",
    "neighborhood_delete",
)
NOTE_ACTIONS = ("note_update", "note_delete")
EVENT_CREATE = "event_create"


def apply_task_requests(tasks: DataFrame, requests: DataFrame) -> ApplyResult:
    """Create, update and delete tasks. A request with an invalid due date is rejected entirely."""
    create, update, delete = actions = TASK_ACTIONS
    values = {column: sent(key) for column, key in TASK_FIELDS.items()} | {
        "due_at": parse_utc(sent("due_date"))
    }
    with_defaults = {
        key: sent(key, absent=value) for key, value in TASK_DEFAULTS.items()
    }
    validated = validate(
        parse_requests(requests, actions),
        bad_body=~is_action(delete) & F.isnull("fields"),
        bad_due_date=~is_action(delete)
        & sent("due_date").isNotNull()
        & values["due_at"].isNull(),
        no_target=is_action(create) & F.isnull("contact_id"),
        missing_field=is_action(create)
        & any_of(value.isNull() for value in (sent("title"), *with_defaults.values())),
        no_fields=is_action(update) & ~has_any_field(TASK_FIELDS.values()),
    )
    patches = {
        column: build_patch(key, values[column]) for column, key in TASK_FIELDS.items()
    }
    patched = patch_records(
        tasks,
        accepted(validated, update, delete),
        "task_id",
        is_action(delete),
        patches,
    )
    created = build_new_records(
        tasks,
        accepted(validated, create),
        contact_id=F.col("contact_id"),
        **(values | with_defaults)
    )
    rejected = get_rejected_requests(
        validate_targets(
            validated, tasks, "task_id", is_action(delete), is_action(create)
        )
    )
    return ApplyResult(patched.unionByName(created, allowMissingColumns=True), rejected)


def apply_neighborhood_requests(
    neighborhoods: DataFrame, requests: DataFrame, reserved: DataFrame | None = None
) -> ApplyResult:
    """Create, update and delete neighborhoods. GeoJSON boundaries are stored as is, without parsing."""
    create, update, delete = actions = NEIGHBORHOOD_ACTIONS
    validated = validate(
        parse_requests(requests, actions),
        bad_body=~is_action(delete) & F.isnull("fields"),
        missing_field=is_action(create) & sent("name").isNull(),
        no_fields=is_action(update) & ~has_any_field(NEIGHBORHOOD_FIELDS),
    )
    id_column = "neighborhood_id"
    patches = {field: build_patch(field) for field in NEIGHBORHOOD_FIELDS}
    patched = patch_records(
        neighborhoods,
        accepted(validated, update, delete),
        id_column,
        is_action(delete),
        patches,
    )
    values = {field: sent(field) for field in NEIGHBORHOOD_FIELDS}
    created = build_new_records(
        neighborhoods, accepted(validated, create), reserved, **values
    )
    rejected = get_rejected_requests(
        validate_targets(
            validated, neighborhoods, id_column, is_action(delete), is_action(create)
        )
    )
    return ApplyResult(patched.unionByName(created, allowMissingColumns=True), rejected)


def apply_note_requests(notes: DataFrame, requests: DataFrame) -> ApplyResult:
    """Update and delete standalone notes, counting each remaining note's updates in `edits`."""
    update, delete = actions = NOTE_ACTIONS
    validated = validate(
        parse_requests(requests, actions),
        bad_body=is_action(update) & F.isnull("fields"),
        empty_note=is_action(update) & ~non_empty(sent("content")),
    )
    valid_requests = accepted(validated, *actions)
    patches = {"content": build_patch("content")}
    patched = patch_records(
        notes, valid_requests, "note_id", is_action(delete), patches, edits=F.count("*")
    )
    rejected = get_rejected_requests(
        validate_targets(
            validated, notes, "note_id", is_action(delete), creates=F.lit(False)
        )
    )
    return ApplyResult(patched.fillna({"edits": 0}), rejected)


def new_timeline_events(events: DataFrame, requests: DataFrame) -> ApplyResult:
    """Build the rows to append to the events table, timestamped by request arrival rather than `occurred_at`."""
    create = EVENT_CREATE
    validated = validate(
        parse_requests(requests, [create]),
        bad_body=F.isnull("fields"),
        no_target=F.isnull("contact_id"),
        missing_field=any_of(sent(field).isNull() for field in REQUIRED_EVENT_FIELDS),
    )
    metadata_json = F.when(
        sent("metadata").isNotNull(),
        F.to_json(F.from_json("body", "metadata variant")["metadata"]),
    )
    created = build_new_records(
        events,
        accepted(validated, create),
        contact_id=F.col("contact_id"),
        event_type=sent("type"),
        title=sent("title"),
        description=sent("body"),
        metadata=F.when(has_any_field(["metadata"]), metadata_json).otherwise("{}"),
    )
    return ApplyResult(created, get_rejected_requests(validated))
