"""Apply create, partial update, add-note and delete requests to the contacts table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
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
from hearthline.functions.contacts import full_name
from hearthline.functions.text import empty_as_null, null_as_false, non_empty
from hearthline.functions.times import format_utc
from hearthline.operators.joins import salted_join
from hearthline.operators.windows import concat_text_by_group
from hearthline.sources.scratch import materialize

CREATE = "contact_create"
UPDATE = "contact_update"
DELETE = "contact_delete"
ADD_NOTE = "note_add"
CONTACT_ACTIONS = (CREATE, UPDATE, DELETE, ADD_NOTE)

# The fields that a request may set.
CONTACT_FIELDS = (
    "first_name",
    "last_name",
    "primary_personal_email",
    "primary_personal_phone",
    "mailing_address_line_1",
    "mailing_address_line_2",
    "mailing_city",
    "mailing_state",
    "mailing_zip_code",
    "lead_source",
    "notes",
)

NOTE_SEPARATOR = "\n\n"


def validate_contact_requests(
    requests: DataFrame, actions: Sequence[str] = CONTACT_ACTIONS
) -> DataFrame:
    """Parse requests for the given actions and set a rejection `reason` on those with an invalid body."""
    return validate(
        parse_requests(requests, actions),
        bad_body=~is_action(DELETE) & F.isnull("fields"),
        no_fields=is_action(UPDATE) & ~has_any_field(CONTACT_FIELDS),
        empty_note=is_action(ADD_NOTE) & ~non_empty(sent("content")),
    )


def rejected_requests(contacts: DataFrame, validated: DataFrame) -> DataFrame:
    """Return the rejected requests, each with the first applicable rejection reason."""
    return get_rejected_requests(
        validate_targets(
            validated, contacts, "contact_id", is_action(DELETE), is_action(CREATE)
        )
    )


def patch_contacts(contacts: DataFrame, validated: DataFrame) -> DataFrame:
    """Apply accepted updates and deletes and return the remaining contacts. New notes are not appended here.

    `applied` counts a contact's accepted requests, and `edited` is true if any of them was an update.
    """
    requests = accepted(validated, UPDATE, DELETE, ADD_NOTE)
    patched = patch_records(
        contacts,
        requests.withColumn("fields", F.when(is_action(UPDATE), F.col("fields"))),
        "contact_id",
        is_action(DELETE),
        {field: build_patch(field) for field in CONTACT_FIELDS},
        applied=F.count("*"),
        edited=F.bool_or(is_action(UPDATE)),
        _renamed=F.bool_or(has_any_field(["first_name", "last_name"])),
        _touched_at=F.max_by("received_at", "seq"),
    )
    rebuilt_name = full_name(F.col("first_name"), F.col("last_name"))
    return patched.withColumns(
        {
            "full_name": F.when(F.col("_renamed"), rebuilt_name).otherwise(
                F.col("full_name")
            ),
            "updated_at": F.coalesce("_touched_at", "updated_at"),
            "applied": F.zeroifnull("applied"),
            "edited": null_as_false(F.col("edited")),
        }
    ).drop("_renamed", "_touched_at")


def append_notes(patched: DataFrame, validated: DataFrame) -> DataFrame:
    """Append accepted notes to the patched contacts, skipping notes overwritten by a later update to `notes`."""
    overwrites = accepted(validated, UPDATE).filter(has_any_field(["notes"]))
    latest_overwrites = overwrites.groupBy("contact_id").agg(
        F.max("seq").alias("rewritten_by")
    )
    note_requests = salted_join(
        accepted(validated, ADD_NOTE),
        latest_overwrites,
        ["contact_id"],
        spread_by="seq",
    )
    entry = F.concat(
        F.lit("["),
        format_utc(F.col("received_at"), separator=" "),
        F.lit("] "),
        sent("content"),
    )
    to_append = note_requests.filter(
        F.isnotnull("contact_id") & ~null_as_false(F.col("seq") < F.col("rewritten_by"))
    )
    entries = materialize(
        to_append.select(F.col("contact_id").alias("id"), "seq", entry.alias("_added")),
        "notes",
    )
    new_notes = concat_text_by_group(
        entries, ["id"], ["seq"], "_added", NOTE_SEPARATOR
    ).drop("row_count")
    notes = F.when(
        F.isnotnull("_added"),
        F.concat_ws(NOTE_SEPARATOR, empty_as_null(F.col("notes")), "_added"),
    )
    return (
        patched.join(new_notes, "id", "left")
        .withColumn("notes", F.coalesce(notes, "notes"))
        .drop("_added")
    )


def build_new_contacts(
    contacts: DataFrame, validated: DataFrame, reserved: DataFrame | None = None
) -> DataFrame:
    """Build one contact per accepted create request, including empty and duplicate requests."""
    created = build_new_records(
        contacts,
        accepted(validated, CREATE),
        reserved,
        **{field: sent(field) for field in CONTACT_FIELDS},
        full_name=full_name(sent("first_name"), sent("last_name")),
        updated_at=F.col("received_at"),
    )
    return created.withColumns({"applied": F.lit(1), "edited": F.lit(True)})


def rescore_contacts(
    contacts: DataFrame, condition: Column, score: Column
) -> DataFrame:
    """Set `health_score` to the `score` expression where `condition` is true, saving the old value as `previous_score`."""
    old_score = F.col("health_score")
    return contacts.withColumns(
        {
            "health_score": F.when(condition, score.cast("int")).otherwise(old_score),
            "previous_score": old_score,
        }
    )


def apply_contact_requests(
    contacts: DataFrame,
    requests: DataFrame,
    actions: Sequence[str] = CONTACT_ACTIONS,
    score: Column | None = None,
    reserved: DataFrame | None = None,
) -> ApplyResult:
    """Apply requests for the given actions in `seq` order. New contacts get ids greater than the `reserved` ids.

    If `score` is given, the health score of created and updated contacts is recomputed from their final values.
    The output adds `applied` and `edited` to the table's columns, plus `request_seq` for created rows.
    """
    validated = validate_contact_requests(requests, actions)
    result = patch_contacts(contacts, validated)
    if ADD_NOTE in actions:
        result = append_notes(result, validated)
    if CREATE in actions:
        result = result.unionByName(
            build_new_contacts(contacts, validated, reserved), allowMissingColumns=True
        )
    if score is not None:
        result = rescore_contacts(result, F.col("edited"), score)
    return ApplyResult(result, rejected_requests(contacts, validated))
