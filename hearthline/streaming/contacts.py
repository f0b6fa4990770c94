"""Maintain the contacts table from a stream of updates, new notes and deletions that may arrive out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthline.crm.contacts import (
    ADD_NOTE,
    DELETE,
    UPDATE,
    append_notes,
    validate_contact_requests,
    patch_contacts,
)
from hearthline.crm.requests import accepted
from hearthline.operators.joins import salted_join
from hearthline.operators.rows import upsert_by_key
from hearthline.sources.scratch import materialize
from hearthline.sources.warehouse import Warehouse
from hearthline.streaming.batches import compact_journal_if_needed, start_stream

# State tables: all accepted requests, each contact's row before its first request, and per-contact progress.
JOURNAL = "contact_journal"
ORIGINALS = "contact_originals"
PROGRESS = "contact_progress"

_ACTIONS = (UPDATE, ADD_NOTE, DELETE)


def start_contact_patches(
    warehouse: Warehouse, requests: DataFrame, interval: timedelta | None = None
) -> StreamingQuery:
    """Apply a stream of requests to crm_contacts. Once the stream modifies a contact, it must be its only writer.

    In-order requests are applied to the current row. A contact with a late request is rebuilt by replaying
    all of its requests on its original row.
    """
    contacts, journal, originals, progress = map(
        warehouse.table, ("crm_contacts", JOURNAL, ORIGINALS, PROGRESS)
    )

    def apply_batch(batch: DataFrame, label: str) -> None:
        pending = journal.append(batch, label)
        base_df = contacts.read(before=label)
        batch_progress = pending.selectExpr(
            "contact_id AS id", "seq AS last_seq", "1L AS applied"
        )
        prior_progress = progress.read(before=label, like=batch_progress)
        first_seqs = batch_progress.groupBy("id").agg(
            F.min("last_seq").alias("first_seq")
        )
        affected_contacts = materialize(
            first_seqs.join(prior_progress, "id", "left"), "touched-contacts"
        )
        originals.append(
            base_df.join(
                affected_contacts.filter(F.isnull("last_seq")), "id", "left_semi"
            ),
            label,
        )
        agg_exprs = F.max("last_seq").alias("last_seq"), F.sum("applied").alias(
            "applied"
        )
        progress.replace(
            prior_progress.unionByName(batch_progress).groupBy("id").agg(*agg_exprs),
            label,
        )

        replay_ids = affected_contacts.filter("first_seq < last_seq").select("id")
        if not replay_ids.isEmpty():
            base_df = upsert_by_key(
                base_df,
                replay_ids,
                originals.read().join(replay_ids, "id", "left_semi"),
            )
            history = journal.read(before=label)
            pending = pending.unionByName(
                salted_join(
                    history,
                    replay_ids.toDF("contact_id"),
                    ["contact_id"],
                    "seq",
                    "left_semi",
                )
            )
        contacts.replace(
            append_notes(patch_contacts(base_df, pending), pending).drop(
                "applied", "edited"
            ),
            label,
        )
        compact_journal_if_needed(journal)

    valid_df = accepted(
        validate_contact_requests(requests, _ACTIONS), *_ACTIONS
    ).filter(F.isnotnull("contact_id"))
    entries = valid_df.select(
        "contact_id", "seq", "received_at", "action", "fields", "reason"
    )
    return start_stream(entries, warehouse, "contact-patches", apply_batch, interval)


def read_patched_contacts(warehouse: Warehouse) -> DataFrame:
    """Return the current contacts with an `applied` column counting the requests the stream has applied to each."""
    counts = warehouse.table(PROGRESS).read().select("id", "applied")
    return (
        warehouse.table("crm_contacts")
        .read()
        .join(counts, "id", "left")
        .fillna({"applied": 0})
    )
