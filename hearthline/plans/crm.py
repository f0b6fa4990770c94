"""Queries that apply the request log to the CRM tables, report on them and audit them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.crm import follow_ups, quality, views
from hearthline.crm.contacts import ADD_NOTE, CONTACT_FIELDS, CREATE, DELETE, UPDATE
from hearthline.functions.contacts import engagement_score
from hearthline.functions.json_text import parse_json_object
from hearthline.jobs import requests as jobs
from hearthline.jobs.repair import remove_orphans, merge_contacts
from hearthline.operators.rows import with_columns_once, union_with_source
from hearthline.plans.site import TABLES_AS_OF
from hearthline.sources.tables import read_table, stream_table
from hearthline.sources.warehouse import Warehouse
from hearthline.streaming.contacts import read_patched_contacts, start_contact_patches

_LINKS = "crm_contact_neighborhoods"
_NAMES = ["first_name", "last_name", "full_name"]
_CONTACT_ROW = [
    *_NAMES,
    *(field for field in CONTACT_FIELDS if field not in _NAMES),
    "created_at",
    "updated_at",
]


def _run_request_job(
    spark: SparkSession, data_dir: str, job: Callable[..., DataFrame], **options: object
) -> DataFrame:
    return job(
        Warehouse.scratch(spark, data_dir),
        read_table(spark, data_dir, "api_requests"),
        **options
    )


def _select_with_origin(df: DataFrame, *columns: str) -> DataFrame:
    """Select `origin`, `ref` and `columns`, where `ref` is `id` for stored rows and `request_seq` for created rows."""
    origin = F.when(F.isnull("request_seq"), "stored").otherwise("created")
    return df.select(
        origin.alias("origin"), F.coalesce("request_seq", "id").alias("ref"), *columns
    )


def _read_related_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = (
        "crm_contacts",
        _LINKS,
        "crm_neighborhoods",
        "crm_timeline_events",
        "crm_tasks",
    )
    return [read_table(spark, data_dir, name) for name in table_names]


def apply_contact_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts after applying create, partial update and delete requests."""
    contacts_df = _run_request_job(
        spark,
        data_dir,
        jobs.update_contacts,
        actions=(CREATE, UPDATE, DELETE),
        score=engagement_score(),
    )
    return _select_with_origin(contacts_df, *_CONTACT_ROW)


def append_contact_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's notes after appending timestamped entries from the request log."""
    contacts_df = _run_request_job(
        spark, data_dir, jobs.update_contacts, actions=(ADD_NOTE,)
    )
    return contacts_df.select(
        "id", "notes", F.col("applied").alias("added"), "updated_at"
    )


def replay_contact_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts after replaying all four request types, applying notes and updates in log order."""
    return _select_with_origin(
        _run_request_job(spark, data_dir, jobs.update_contacts),
        *_CONTACT_ROW,
        "applied"
    )


def rescore_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return health scores before and after applying the log. Only created and updated contacts are rescored."""
    contacts_df = _run_request_job(
        spark,
        data_dir,
        jobs.update_contacts,
        actions=(CREATE, UPDATE, DELETE),
        score=engagement_score(),
    )
    return _select_with_origin(
        contacts_df.withColumnRenamed("edited", "rescored"),
        "rescored",
        "previous_score",
        "health_score",
    )


def rejected_contact_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contact requests that fail validation, with the rejection reason and status code."""
    return _run_request_job(spark, data_dir, jobs.screen_contact_requests).select(
        "seq", "action", "contact_id", "reason", "code"
    )


def apply_task_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tasks after applying create, partial update and delete requests."""
    tasks_df = _run_request_job(spark, data_dir, jobs.update_tasks)
    return _select_with_origin(
        tasks_df,
        "contact_id",
        "title",
        "due_at",
        "notes",
        "status",
        "priority",
        "created_at",
    )


def apply_neighborhood_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighborhoods after applying create, partial update and delete requests."""
    return _select_with_origin(
        _run_request_job(spark, data_dir, jobs.update_neighborhoods),
        "name",
        "geojson",
        "share_link",
        "created_at",
    )


def apply_link_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contact-neighborhood links after applying add and remove requests."""
    return _run_request_job(spark, data_dir, jobs.update_links)


def apply_note_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standalone notes after applying update and delete requests."""
    return _run_request_job(spark, data_dir, jobs.update_notes)


def append_timeline_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timeline events after appending valid new events from the request log."""
    existing_df = read_table(spark, data_dir, "crm_timeline_events")
    events_df = existing_df.unionByName(
        _run_request_job(spark, data_dir, jobs.append_events), allowMissingColumns=True
    )
    metadata_map = F.col("members")
    enriched_df = with_columns_once(
        events_df, members=parse_json_object(F.col("metadata"))
    ).withColumns(
        {
            "metadata_keys": F.array_size(F.map_keys(metadata_map)),
            "listing_key": metadata_map["listing_key"],
        }
    )
    return _select_with_origin(
        enriched_df,
        "contact_id",
        "event_type",
        "title",
        "description",
        "metadata_keys",
        "listing_key",
        "created_at",
    )


def stream_contact_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts after applying update, note and delete requests as a stream."""
    warehouse = Warehouse.scratch(spark, data_dir)
    start_contact_patches(
        warehouse, stream_table(spark, data_dir, "api_requests")
    ).awaitTermination()
    detail_columns = [
        "primary_personal_email",
        "primary_personal_phone",
        "mailing_city",
        "lead_source",
        "notes",
    ]
    return read_patched_contacts(warehouse).select(
        "id", *_NAMES, *detail_columns, "updated_at", "applied"
    )


def search_contacts_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two contact searches, returning page 1 by most recent update and page 2 by ascending health score."""
    contacts_df = read_table(spark, data_dir, "crm_contacts")
    low_score_page_df = views.get_contacts_page(
        contacts_df, "1", sort="health_score", direction="asc", offset=25
    )
    return union_with_source(
        "search",
        {
            "recent": views.get_contacts_page(contacts_df, "MAR"),
            "weakest": low_score_page_df,
        },
    )


def lookup_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of every contact lookup request, including unmatched requests."""
    requests_df = read_table(spark, data_dir, "api_requests")
    return views.lookup_contacts(
        requests_df, read_table(spark, data_dir, "crm_contacts")
    )


def lookup_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored neighborhood for every request with a `neighborhood_id`, keeping unmatched requests."""
    requests_df = read_table(spark, data_dir, "api_requests").filter(
        F.isnotnull("neighborhood_id")
    )
    return views.lookup_by_key(
        requests_df, read_table(spark, data_dir, "crm_neighborhoods"), "neighborhood_id"
    )


def contact_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's neighborhoods, ranked primary first and then by name."""
    links_df = read_table(spark, data_dir, _LINKS)
    neighborhoods_df = read_table(spark, data_dir, "crm_neighborhoods")
    return views.get_contact_neighborhoods(links_df, neighborhoods_df).select(
        "contact_id",
        F.col("position").cast("int"),
        "neighborhood_id",
        "name",
        "share_link",
        "is_primary",
    )


def contact_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's full timeline, ranked newest event first."""
    events_df = views.get_contact_timeline(
        read_table(spark, data_dir, "crm_timeline_events")
    )
    return events_df.select(
        "id",
        "contact_id",
        "position",
        "event_type",
        "title",
        "description",
        "created_at",
    )


def contact_task_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each contact's tasks by due time, both overall and among pending tasks."""
    tasks_df = views.get_contact_tasks(read_table(spark, data_dir, "crm_tasks"))
    position_columns = "position", F.col("status_position").alias("pending_position")
    return tasks_df.select(
        "id",
        "contact_id",
        *position_columns,
        "title",
        "due_at",
        "status",
        "priority",
        "created_at"
    )


def contact_note_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's notes text as a note record."""
    return views.get_contact_notes(read_table(spark, data_dir, "crm_contacts"))


def neighborhood_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all neighborhoods ranked by name, with their linked contact counts."""
    table_names = ("crm_neighborhoods", _LINKS, "crm_contacts")
    directory_df = views.build_neighborhood_directory(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
    return directory_df.withColumn("position", F.col("position").cast("int"))


def contact_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per contact: primary neighborhood, latest activity, and pending and overdue tasks."""
    return views.build_contact_overview(
        *_read_related_tables(spark, data_dir), TABLES_AS_OF
    )


def clean_contact_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's normalized phone number and rebuilt full name."""
    return quality.clean_contact_fields(read_table(spark, data_dir, "crm_contacts"))


def duplicate_contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each contact to a duplicate cluster based on shared emails or phone numbers."""
    return quality.find_duplicate_contacts(read_table(spark, data_dir, "crm_contacts"))


def merge_duplicate_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each cluster of duplicates and return the surviving contacts with their link, event and task counts."""
    warehouse = Warehouse.scratch(spark, data_dir)
    detail_columns = [
        "primary_personal_email",
        "primary_personal_phone",
        "mailing_city",
        "lead_source",
        "health_score",
    ]
    merged_df = merge_contacts(warehouse).select(
        "id", "members", *_NAMES, *detail_columns, "notes", "updated_at"
    )
    child_tables = {
        "links": _LINKS,
        "events": "crm_timeline_events",
        "tasks": "crm_tasks",
    }
    references_df = union_with_source(
        "kind",
        {
            kind: warehouse.table(name).read().select("contact_id")
            for kind, name in child_tables.items()
        },
    )
    contact_key = F.col("contact_id").alias("id")
    counts_df = references_df.groupBy(contact_key).agg(
        *(F.count_if(F.col("kind") == kind).alias(kind) for kind in child_tables)
    )
    primary_links_by_contact = (
        warehouse.table(_LINKS).read().filter("is_primary").groupBy(contact_key)
    )
    primary_neighborhood_df = primary_links_by_contact.agg(
        F.min("neighborhood_id").alias("primary_neighborhood_id")
    )
    return (
        merged_df.join(counts_df, "id", "left")
        .fillna(0, list(child_tables))
        .join(primary_neighborhood_df, "id", "left")
    )


def viewed_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listing in a contact's timeline has sold or changed price since they last viewed it."""
    table_names = ("crm_timeline_events", "crm_contacts", "feed_rows", "listings")
    return follow_ups.get_viewed_listing_changes(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def crm_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows orphaned by non-cascading deletes and contacts with multiple primary neighborhoods."""
    return quality.audit_integrity(*_read_related_tables(spark, data_dir))


def repair_crm_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair integrity violations in links, events and tasks, returning counts of rows kept, removed and demoted."""
    return remove_orphans(Warehouse.scratch(spark, data_dir))
