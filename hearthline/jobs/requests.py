"""Apply an API request log to the warehouse tables and quarantine rejected requests.

Each run writes a checkpoint under its label: the `seq` values seen so far, as merged intervals, and the latest `seq`
per record. A checkpoint is committed once the job's table has the same label. The same log, or an extended one, can
therefore be reprocessed without applying or rejecting a request twice. The number of intervals grows with the gaps in
the log rather than its length. A late-arriving request is still applied, unless a later request for the same record
has been processed, in which case it is rejected as out_of_order.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.crm import contacts, links, records
from hearthline.crm.requests import (
    ApplyResult,
    is_action,
    get_rejected_requests,
    validate,
)
from hearthline.functions.json_text import parse_json_object
from hearthline.functions.text import non_empty
from hearthline.listings.changes import get_latest_manual_entries, upsert_listings
from hearthline.operators.intervals import outside, to_intervals
from hearthline.operators.joins import salted_join
from hearthline.operators.rows import union_all
from hearthline.session import run_concurrently
from hearthline.sources.scratch import materialize, temporary_scratch
from hearthline.sources.warehouse import Table, Warehouse

QUARANTINE_TABLE = "rejected_requests"

_LINKS_TABLE = "crm_contact_neighborhoods"


class _RequestJob(NamedTuple):
    """Configuration for applying a set of request actions to a table."""

    table: str
    actions: Sequence[str]
    record: Column  # Record key within which requests must stay ordered; null if order does not matter.
    apply: Callable[[DataFrame, DataFrame], ApplyResult]
    write: Callable[[Table, DataFrame, str], DataFrame] = Table.replace


def _null_if_create(column: str) -> Column:
    return F.when(~F.col("action").endswith("_create"), F.col(column))


def _get_referenced_ids(
    warehouse: Warehouse, requests: DataFrame, column: str, *table_names: str
) -> DataFrame:
    """Return the ids referenced by the requests or the given tables.

    Deletes do not cascade, so a new record reusing one of these ids would inherit orphaned rows.
    """
    sources = [requests, *(warehouse.table(name).read() for name in table_names)]
    return union_all(df.select(F.col(column).alias("id")) for df in sources)


def _get_last_run_number(job_name: str, *tables: Table) -> int:
    """Return the number of the job's last run that wrote to any of the tables, or 0 if there is none."""
    label_parts = (
        label.rpartition("-") for table in tables for label in table.labels()
    )
    return max(
        (
            int(run_number)
            for prefix, _, run_number in label_parts
            if prefix == job_name
        ),
        default=0,
    )


@temporary_scratch()
def _run_job(warehouse: Warehouse, job: _RequestJob, requests: DataFrame) -> DataFrame:
    name = ".".join(sorted(job.actions))
    table, quarantine, seen_seqs, latest_seqs = map(
        warehouse.table, (job.table, QUARANTINE_TABLE, f"seen_{name}", f"latest_{name}")
    )
    committed_run = _get_last_run_number(name, table)
    label = (
        f"{name}-{_get_last_run_number(name, quarantine, seen_seqs, latest_seqs) + 1}"
    )

    # Mark requests of all actions as seen; otherwise other jobs' requests would leave gaps in the intervals.
    intervals = seen_seqs.written(f"{name}-{committed_run}") if committed_run else None
    unseen = outside(requests, "seq", intervals) if committed_run else requests
    pending = unseen.filter(is_action(*job.actions)).withColumn(
        "record", job.record.cast("string")
    )
    record_seqs, late_rejections = (
        pending.select("record", F.col("seq").alias("latest")),
        [],
    )
    if committed_run:
        high_watermarks = latest_seqs.written(f"{name}-{committed_run}")
        joined = salted_join(pending, high_watermarks, ["record"], spread_by="seq")
        validated = materialize(
            validate(joined, out_of_order=F.col("seq") < F.col("latest")), "requests"
        )
        if (min_seq := validated.agg(F.min("seq")).first()[0]) is None:
            return table.read() if job.write is Table.replace else table.read().limit(0)
        pending, late_rejections = validated.filter(F.isnull("reason")), [
            get_rejected_requests(validated)
        ]
        record_seqs = high_watermarks.union(validated.select("record", "seq"))

    def apply_and_quarantine() -> DataFrame:
        result = job.apply(table.read(), pending.select(*requests.columns))
        rejected = union_all([result.rejected, *late_rejections])
        # Rejections depend on the pre-update table, so write them first. Skip any written by an interrupted run.
        quarantined = quarantine.read(like=rejected).filter(
            F.col("seq") >= min_seq if committed_run else F.lit(True)
        )
        quarantine.append(rejected.join(quarantined, "seq", "left_anti"), label)
        return result.rows

    rows, *_ = run_concurrently(
        warehouse.spark,
        apply_and_quarantine,
        lambda: seen_seqs.replace(to_intervals(unseen.select("seq"), intervals), label),
        lambda: latest_seqs.replace(
            record_seqs.dropna().groupBy("record").agg(F.max("latest").alias("latest")),
            label,
        ),
    )
    return job.write(table, rows, label)


def update_contacts(
    warehouse: Warehouse,
    requests: DataFrame,
    actions: Sequence[str] = contacts.CONTACT_ACTIONS,
    score: Column | None = None,
) -> DataFrame:
    """Apply the given contact actions, rescoring created and updated contacts if a `score` expression is provided.

    Each set of actions has its own checkpoint, so do not run overlapping sets against the same warehouse.
    """
    reserved_ids = _get_referenced_ids(
        warehouse,
        requests,
        "contact_id",
        _LINKS_TABLE,
        "crm_tasks",
        "crm_timeline_events",
    )
    apply_fn = partial(
        contacts.apply_contact_requests,
        actions=actions,
        score=score,
        reserved=reserved_ids,
    )
    return _run_job(
        warehouse,
        _RequestJob("crm_contacts", actions, _null_if_create("contact_id"), apply_fn),
        requests,
    )


def update_tasks(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Create, update and delete tasks."""
    job = _RequestJob(
        "crm_tasks",
        records.TASK_ACTIONS,
        _null_if_create("task_id"),
        records.apply_task_requests,
    )
    return _run_job(warehouse, job, requests)


def update_neighborhoods(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Create, update and delete neighborhoods."""
    reserved_ids = _get_referenced_ids(
        warehouse, requests, "neighborhood_id", _LINKS_TABLE
    )
    apply_fn = partial(records.apply_neighborhood_requests, reserved=reserved_ids)
    job = _RequestJob(
        "crm_neighborhoods",
        records.NEIGHBORHOOD_ACTIONS,
        _null_if_create("neighborhood_id"),
        apply_fn,
    )
    return _run_job(warehouse, job, requests)


def update_links(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Add and remove links between contacts and neighborhoods."""
    job = _RequestJob(
        _LINKS_TABLE,
        (links.ADD, links.REMOVE),
        F.col("contact_id"),
        links.assign_neighborhoods,
    )
    return _run_job(warehouse, job, requests)


def update_notes(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Update and delete standalone notes."""
    job = _RequestJob(
        "crm_notes", records.NOTE_ACTIONS, F.col("note_id"), records.apply_note_requests
    )
    return _run_job(warehouse, job, requests)


def append_events(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Append new timeline events without rewriting existing ones, and return the new events."""
    job = _RequestJob(
        "crm_timeline_events",
        [records.EVENT_CREATE],
        F.lit(None),
        records.new_timeline_events,
        Table.append,
    )
    return _run_job(warehouse, job, requests)


def upsert_manual_listings(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Upsert manually entered listing documents, leaving the promoted columns unchanged."""
    body = parse_json_object(F.col("body"))

    def apply_puts(listings: DataFrame, put_requests: DataFrame) -> ApplyResult:
        validated = validate(
            put_requests,
            bad_body=body.isNull(),
            missing_field=~non_empty(body["ListingKey"]),
        )
        return ApplyResult(
            upsert_listings(listings, get_latest_manual_entries(put_requests)),
            get_rejected_requests(validated),
        )

    return _run_job(
        warehouse,
        _RequestJob("listings", ["listing_put"], body["ListingKey"], apply_puts),
        requests,
    )


def update_all_tables(
    warehouse: Warehouse, requests: DataFrame, score: Column | None = None
) -> None:
    """Apply a request log to all target tables."""
    update_contacts(warehouse, requests, score=score)
    for job in (
        update_neighborhoods,
        update_links,
        update_tasks,
        update_notes,
        append_events,
        upsert_manual_listings,
    ):
        job(warehouse, requests)


def screen_contact_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Dry-run contact requests, quarantining those that would be rejected without modifying any contacts."""
    validated = contacts.validate_contact_requests(requests)
    rejected = contacts.rejected_requests(
        warehouse.table("crm_contacts").read(), validated
    )
    return warehouse.table("quarantined_contact_requests").replace(rejected)
