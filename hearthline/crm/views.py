"""Views for the contact screens, computed for all contacts at once. Filter the inputs to compute a subset."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.crm.quality import filter_valid_references
from hearthline.functions.contacts import format_phone
from hearthline.functions.ordering import (
    descending_int_key,
    descending_time_key,
    nulls_last,
)
from hearthline.functions.text import (
    any_of,
    null_as_false,
    matches_search,
    non_empty,
    null_as_empty,
)
from hearthline.functions.times import timestamp_literal
from hearthline.operators.fetch import prefilter_by_keys
from hearthline.operators.joins import salted_join
from hearthline.operators.paging import page
from hearthline.operators.windows import add_row_number, running_sums

PENDING = "pending"

# Columns that a contact search matches against, and columns that its results can be sorted by.
SEARCHABLE_COLUMNS = ("full_name", "primary_personal_email", "primary_personal_phone")
SORTABLE_COLUMNS = (
    "id",
    "first_name",
    "last_name",
    "full_name",
    "primary_personal_email",
    "primary_personal_phone",
    "mailing_city",
    "mailing_state",
    "health_score",
    "last_contacted_at",
    "created_at",
    "updated_at",
)
DEFAULT_SORT = "updated_at"


def _tags() -> Column:
    return null_as_empty(F.col("custom_tags")).alias("tags")


def search_contacts(contacts: DataFrame, term: str | None = None) -> DataFrame:
    """Return contacts whose name, email or raw phone contains `term` (case-insensitive), or all if no term is given."""
    if not term:
        return contacts
    return contacts.filter(
        any_of(matches_search(F.col(column), term) for column in SEARCHABLE_COLUMNS)
    )


def get_contacts_page(
    contacts: DataFrame,
    term: str | None = None,
    sort: str = DEFAULT_SORT,
    direction: str = "desc",
    limit: int = 25,
    offset: int = 0,
) -> DataFrame:
    """Return one page of contact search results, with formatted phone numbers and the `total` match count.

    Nulls sort as the greatest value. An unknown sort column defaults to updated_at, an unknown direction to descending.
    """
    sort_col = sort if sort in SORTABLE_COLUMNS else DEFAULT_SORT
    order_by = (
        F.asc_nulls_last(sort_col)
        if direction.lower() == "asc"
        else F.desc_nulls_first(sort_col)
    )
    matches = search_contacts(contacts, term)
    raw_phone = F.col("primary_personal_phone")
    phone = (
        F.when(non_empty(raw_phone), format_phone(raw_phone))
        .otherwise(raw_phone)
        .alias("phone")
    )
    return page(matches, [order_by, "id"], limit, offset).select(
        "position",
        matches.agg(F.count("*")).scalar().alias("total"),
        *(
            phone if name == "primary_personal_phone" else name
            for name in SORTABLE_COLUMNS
        ),
        _tags(),
        "owner_user_id",
        "assignee_user_id",
    )


def lookup_by_key(requests: DataFrame, table: DataFrame, target_col: str) -> DataFrame:
    """Join each request to its target record by id. Unmatched requests get `found` false and null record columns."""
    value_cols = [name for name in table.columns if name != "id"]
    records = table.select(
        F.col("id").alias(target_col), F.lit(True).alias("found"), *value_cols
    )
    prefiltered = prefilter_by_keys(records, requests.select(target_col))
    joined = salted_join(
        requests.select("seq", target_col), prefiltered, [target_col], spread_by="seq"
    )
    return joined.select(
        "seq", target_col, null_as_false(F.col("found")).alias("found"), *value_cols
    )


def lookup_contacts(requests: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return the full contact record for each contact_get request."""
    details = contacts.select(
        *(_tags() if name == "custom_tags" else name for name in contacts.columns)
    )
    return lookup_by_key(
        requests.filter(F.col("action") == "contact_get"), details, "contact_id"
    )


def get_contact_notes(contacts: DataFrame) -> DataFrame:
    """Convert each contact's non-empty `notes` text to a note record for the activity screen."""
    return contacts.filter(non_empty(F.col("notes"))).select(
        F.col("id").alias("contact_id"),
        F.concat(F.lit("contact_"), F.col("id").cast("string"), F.lit("_notes")).alias(
            "note_key"
        ),
        F.col("notes").alias("content"),
        F.col("notes").alias("body"),
        F.lit("Contact Notes").alias("title"),
        F.lit("NOTE").alias("type"),
        F.lit("System").alias("author"),
        F.lit("System").alias("actor"),
        "created_at",
        F.col("created_at").alias("occurred_at"),
    )


def _with_neighborhoods(links: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    neighborhood_lookup = neighborhoods.select(
        F.col("id").alias("neighborhood_id"), "name", "share_link"
    )
    return salted_join(
        links,
        neighborhood_lookup,
        ["neighborhood_id"],
        spread_by="contact_id",
        how="inner",
    )


def get_contact_neighborhoods(links: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Return each contact's existing neighborhoods, numbered by `is_primary` (null, true, false) and then by name."""
    order_by = [~F.col("is_primary"), *nulls_last("name"), "neighborhood_id"]
    return add_row_number(
        _with_neighborhoods(links, neighborhoods), ["contact_id"], order_by
    )


def get_contact_timeline(events: DataFrame) -> DataFrame:
    """Return each contact's events, numbered from newest to oldest."""
    return add_row_number(
        events,
        ["contact_id"],
        [descending_time_key("created_at"), descending_int_key("id")],
    )


def get_contact_tasks(tasks: DataFrame, status: str = PENDING) -> DataFrame:
    """Return each contact's tasks, numbered by `due_at` with nulls last.

    `status_position` numbers only the tasks with the given status, and is null for the others.
    """
    has_status = null_as_false(F.col("status") == status)
    order_by = [*nulls_last("due_at"), descending_time_key("created_at"), "id"]
    numbered = running_sums(
        tasks,
        ["contact_id"],
        order_by,
        position=F.lit(1),
        status_position=has_status.cast("int"),
    )
    return numbered.withColumn(
        "status_position", F.when(has_status, F.col("status_position"))
    )


def build_neighborhood_directory(
    neighborhoods: DataFrame, links: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return all neighborhoods numbered by name, with counts of their total and primary links to existing contacts."""
    grouped_links = filter_valid_references(links, "contact_id", contacts).groupBy(
        F.col("neighborhood_id").alias("id")
    )
    counts = grouped_links.agg(
        F.count("*").alias("contacts"),
        F.count_if("is_primary").alias("primary_contacts"),
    )
    numbered = add_row_number(neighborhoods, [], [*nulls_last("name"), "id"]).select(
        "id", "position", "name", "share_link"
    )
    return numbered.join(counts, "id", "left").fillna(
        {"contacts": 0, "primary_contacts": 0}
    )


def build_contact_overview(
    contacts: DataFrame,
    links: DataFrame,
    neighborhoods: DataFrame,
    events: DataFrame,
    tasks: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return one row per contact with its primary neighborhood, latest activity, and pending and overdue task counts.

    Each table is aggregated to one row per contact before joining to avoid join fan-out.
    """
    due_at = F.col("due_at")
    now = timestamp_literal(as_of)
    contact_neighborhoods = _with_neighborhoods(links, neighborhoods)
    pending_tasks = tasks.filter(F.col("status") == PENDING)
    summaries = [
        contact_neighborhoods.groupBy("contact_id").agg(
            F.count("*").alias("neighborhoods"),
            F.min_by(
                "name", F.when(F.col("is_primary"), F.col("neighborhood_id"))
            ).alias("primary_neighborhood"),
        ),
        events.groupBy("contact_id").agg(
            F.count("*").alias("events"),
            F.max("created_at").alias("last_event_at"),
            F.max_by("event_type", F.struct("created_at", "id")).alias(
                "last_event_type"
            ),
        ),
        pending_tasks.groupBy("contact_id").agg(
            F.count("*").alias("pending_tasks"),
            F.count_if(due_at < now).alias("overdue_tasks"),
            F.min(F.when(due_at >= now, due_at)).alias("next_due_at"),
        ),
    ]
    overview = contacts.select("id")
    for summary in summaries:
        overview = overview.join(
            summary.withColumnRenamed("contact_id", "id"), "id", "left"
        )
    return overview.fillna(
        0, ["neighborhoods", "events", "pending_tasks", "overdue_tasks"]
    )
