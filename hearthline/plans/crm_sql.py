"""DuckDB SQL equivalents of the CRM queries."""

from collections.abc import Iterable, Mapping

from hearthline.crm.contacts import CONTACT_FIELDS
from hearthline.plans.common_sql import (
    APPEARANCES_CTE,
    CURRENT_LISTINGS_CTE,
    REQUESTS_CTE,
    has,
    parse_positive_number,
    strip,
    top,
)


def _payload_field(key: str) -> str:
    return top(key, "sent")


def _payload_has_any(keys: Iterable[str]) -> str:
    return "(" + " OR ".join(has(key, "sent") for key in keys) + ")"


def _patch_column(column: str, key: str, value_expr: str) -> str:
    """Build SQL that patches `column` of row `t` from its latest update containing `key`, if any."""
    matching_updates = f"FROM updates WHERE target = t.id AND {has(key, 'sent')}"
    return f"if(EXISTS ({matching_updates}), (SELECT last({value_expr} ORDER BY seq) {matching_updates}), t.{column}) AS {column}"


def _patch_columns_from_payload(column_to_key: Mapping[str, str]) -> str:
    return ", ".join(
        _patch_column(column, key, _payload_field(key))
        for column, key in column_to_key.items()
    )


def _not_deleted(entity: str) -> str:
    return f"NOT EXISTS (FROM requests r WHERE action = '{entity}_delete' AND r.{entity}_id = t.id)"


_FULL_NAME = strip("coalesce(first_name, '') || ' ' || coalesce(last_name, '')")
_DETAIL_COLUMNS = ", ".join(CONTACT_FIELDS[2:])
_NOTE_ENTRY = f"strftime(received_at AT TIME ZONE 'UTC', '[%Y-%m-%d %H:%M:%S] ') || {_payload_field('content')}"


def _build_contact_replay_query(*actions: str) -> str:
    """Build a query that returns the contacts after replaying requests with the given actions."""
    return rf"""
    WITH {REQUESTS_CTE.replace("FROM api_requests", f"FROM api_requests WHERE list_contains({list(actions)}, action)")},
    updates AS (
        SELECT contact_id AS target, * FROM requests WHERE action = 'contact_update' AND {_payload_has_any(CONTACT_FIELDS)}),
    added AS (SELECT contact_id AS target, * FROM requests WHERE action = 'note_add' AND {_payload_field('content')} <> ''),
    touches AS (FROM updates UNION ALL FROM added),
    patched AS (
        SELECT id, {_patch_columns_from_payload({name: name for name in CONTACT_FIELDS})}, full_name, created_at,
            EXISTS (FROM updates WHERE target = t.id AND {_payload_has_any(['first_name', 'last_name'])}) AS renamed,
            coalesce((SELECT arg_max(received_at, seq) FROM touches WHERE target = t.id), updated_at) AS updated_at,
            (SELECT count(*) FROM touches WHERE target = t.id) AS applied,
            (SELECT string_agg({_NOTE_ENTRY}, e'\n\n' ORDER BY seq) FROM added a WHERE target = t.id AND NOT EXISTS (
                FROM updates u WHERE u.target = a.target AND u.seq > a.seq AND {has('notes', 'u.sent')})) AS entries
        FROM crm_contacts t WHERE {_not_deleted('contact')}),
    noted AS (
        SELECT * REPLACE (
            CASE WHEN entries IS NULL THEN notes WHEN notes <> '' THEN notes || e'\n\n' || entries ELSE entries END
                AS notes)
        FROM patched),
    created AS (
        SELECT seq, received_at, {", ".join(f"{_payload_field(name)} AS {name}" for name in CONTACT_FIELDS)}
        FROM requests WHERE action = 'contact_create' AND sent IS NOT NULL)
    SELECT 'stored' AS origin, id AS ref, first_name, last_name, if(renamed, {_FULL_NAME}, full_name) AS full_name,
        {_DETAIL_COLUMNS}, created_at, updated_at, applied
    FROM noted
    UNION ALL
    SELECT 'created', seq, first_name, last_name, {_FULL_NAME}, {_DETAIL_COLUMNS}, received_at, received_at, 1 FROM created"""


APPLY_CONTACT_REQUESTS = f"""
SELECT * EXCLUDE (applied) FROM ({_build_contact_replay_query('contact_create', 'contact_update', 'contact_delete')})
"""

APPEND_CONTACT_NOTES = f"SELECT ref AS id, notes, applied AS added, updated_at FROM ({_build_contact_replay_query('note_add')})"

REPLAY_CONTACT_LOG = _build_contact_replay_query(
    "contact_create", "contact_update", "contact_delete", "note_add"
)

STREAM_CONTACT_PATCHES = f"""
SELECT ref AS id, first_name, last_name, full_name, primary_personal_email, primary_personal_phone, mailing_city,
    lead_source, notes, updated_at, applied
FROM ({_build_contact_replay_query('contact_update', 'contact_delete', 'note_add')})
"""

REJECTED_CONTACT_REQUESTS = f"""
WITH {REQUESTS_CTE},
screened AS (
    SELECT seq, action, contact_id, CASE
        WHEN action <> 'contact_delete' AND sent IS NULL THEN 'bad_body'
        WHEN action = 'contact_update' AND NOT {_payload_has_any(CONTACT_FIELDS)} THEN 'no_fields'
        WHEN action = 'note_add' AND coalesce({_payload_field('content')}, '') = '' THEN 'empty_note'
        WHEN action <> 'contact_create' AND (NOT EXISTS (FROM crm_contacts WHERE id = r.contact_id) OR EXISTS (
            FROM requests d WHERE d.action = 'contact_delete' AND d.contact_id = r.contact_id AND d.seq < r.seq))
        THEN 'not_found' END AS reason
    FROM requests r WHERE action IN ('contact_create', 'contact_update', 'contact_delete', 'note_add'))
SELECT *, CASE reason WHEN 'bad_body' THEN 422 WHEN 'not_found' THEN 404 ELSE 400 END AS code
FROM screened WHERE reason IS NOT NULL
"""

APPLY_TASK_REQUESTS = rf"""
WITH {REQUESTS_CTE},
dated AS (
    SELECT *, {_payload_field('due_date')} AS due_date,
        CASE WHEN regexp_full_match(due_date, '\d{{4}}-\d\d-\d\d(T\d\d:\d\d:\d\d)?')
            THEN try_strptime(due_date, ['%Y-%m-%d', '%Y-%m-%dT%H:%M:%S']) AT TIME ZONE 'UTC' END AS due
    FROM requests WHERE sent IS NOT NULL AND (due_date IS NULL OR due IS NOT NULL)),
updates AS (SELECT task_id AS target, * FROM dated WHERE action = 'task_update')
SELECT 'stored' AS origin, id AS ref, contact_id, {_patch_columns_from_payload({'title': 'title'})},
    {_patch_column('due_at', 'due_date', 'due')},
    {_patch_columns_from_payload({'notes': 'description', 'status': 'status', 'priority': 'priority'})}, created_at
FROM crm_tasks t WHERE {_not_deleted('task')}
UNION ALL
SELECT 'created', seq, contact_id, {_payload_field('title')} AS title, due, {_payload_field('description')},
    if({has('status', 'sent')}, {_payload_field('status')}, 'pending') AS status,
    if({has('priority', 'sent')}, {_payload_field('priority')}, 'medium') AS priority, received_at
FROM dated
WHERE action = 'task_create' AND contact_id IS NOT NULL AND title IS NOT NULL AND status IS NOT NULL
    AND priority IS NOT NULL
"""

APPLY_NEIGHBORHOOD_REQUESTS = f"""
WITH {REQUESTS_CTE},
updates AS (SELECT neighborhood_id AS target, * FROM requests WHERE action = 'neighborhood_update')
SELECT 'stored' AS origin, id AS ref,
    {_patch_columns_from_payload({'name': 'name', 'geojson': 'geojson', 'share_link': 'share_link'})}, created_at
FROM crm_neighborhoods t WHERE {_not_deleted('neighborhood')}
UNION ALL
SELECT 'created', seq, {_payload_field('name')} AS name, {_payload_field('geojson')}, {_payload_field('share_link')}, received_at
FROM requests WHERE action = 'neighborhood_create' AND name IS NOT NULL
"""

APPLY_LINK_REQUESTS = f"""
WITH {REQUESTS_CTE},
adds AS (
    SELECT contact_id, neighborhood_id, is_primary, created_at, NULL::BIGINT AS seq FROM crm_contact_neighborhoods
    UNION ALL
    SELECT contact_id, neighborhood_id, if({has('is_primary', 'sent')}, {_payload_field('is_primary')} = 'true', false),
        received_at, seq
    FROM requests WHERE action = 'link_add' AND sent IS NOT NULL AND contact_id IS NOT NULL AND neighborhood_id <> 0),
standing AS (
    SELECT *, EXISTS (
        FROM adds p WHERE p.contact_id = a.contact_id AND p.is_primary AND p.seq > coalesce(a.seq, p.seq - 1)
    ) AS demoted
    FROM adds a
    WHERE NOT EXISTS (
        FROM requests r WHERE action = 'link_remove' AND r.contact_id = a.contact_id
            AND r.neighborhood_id = a.neighborhood_id AND r.seq > coalesce(a.seq, r.seq - 1)))
SELECT contact_id, neighborhood_id, last(if(demoted, false, is_primary) ORDER BY seq NULLS FIRST) AS is_primary,
    first(created_at ORDER BY seq NULLS FIRST) AS created_at
FROM standing GROUP BY contact_id, neighborhood_id
"""

APPLY_NOTE_REQUESTS = f"""
WITH {REQUESTS_CTE},
updates AS (SELECT note_id AS target, * FROM requests WHERE action = 'note_update' AND {_payload_field('content')} <> '')
SELECT id, {_patch_columns_from_payload({'content': 'content'})}, (SELECT count(*) FROM updates WHERE target = t.id) AS edits
FROM crm_notes t WHERE {_not_deleted('note')}
"""

APPEND_TIMELINE_EVENTS = f"""
WITH {REQUESTS_CTE},
timeline AS (
    SELECT 'stored' AS origin, id AS ref, contact_id, event_type, title, description, metadata, created_at
    FROM crm_timeline_events
    UNION ALL
    SELECT 'created', seq, contact_id, {_payload_field('type')}, {_payload_field('title')}, {_payload_field('body')},
        if({has('metadata', 'sent')}, json_extract(sent, '$.metadata')::VARCHAR, '{{}}'), received_at
    FROM requests
    WHERE action = 'event_create' AND contact_id IS NOT NULL AND {_payload_field('occurred_at')} IS NOT NULL
        AND {_payload_field('type')} IS NOT NULL AND {_payload_field('title')} IS NOT NULL),
parsed AS (
    SELECT *, CASE WHEN json_valid(metadata) THEN CASE WHEN json_type(metadata) = 'OBJECT' THEN metadata END END AS held
    FROM timeline)
SELECT origin, ref, contact_id, event_type, title, description, len(json_keys(held))::INT AS metadata_keys,
    {top('listing_key', 'held')} AS listing_key, created_at
FROM parsed
"""

_PHONE_DIGITS = "regexp_replace(primary_personal_phone, '[-.() ]', '', 'g')"
_NORMALIZED_PHONE = rf"""CASE
    WHEN regexp_full_match({_PHONE_DIGITS}, '1\d{{10}}') THEN regexp_replace({_PHONE_DIGITS}, '1(...)(...)(....)', '+1 (\1) \2-\3')
    WHEN regexp_full_match({_PHONE_DIGITS}, '19\d{{10}}') THEN regexp_replace({_PHONE_DIGITS}, '1(...)(...)(....).', '(\1) \2-\3')
    WHEN regexp_full_match({_PHONE_DIGITS}, '\d{{10,}}') THEN regexp_replace({_PHONE_DIGITS}, '.*(...)(...)(....)', '(\1) \2-\3')
    ELSE nullif({_PHONE_DIGITS}, '') END"""


def _build_contacts_page_query(
    search: str, term: str, order_by: str, offset: int
) -> str:
    return f"""
    SELECT '{search}' AS search, (row_number() OVER (ORDER BY {order_by}, id))::INT AS position, count(*) OVER () AS total,
        id, first_name, last_name, full_name, primary_personal_email,
        if(primary_personal_phone = '', '', {_NORMALIZED_PHONE}) AS phone, mailing_city, mailing_state, health_score,
        last_contacted_at, created_at, updated_at, coalesce(custom_tags, '') AS tags, owner_user_id, assignee_user_id
    FROM crm_contacts
    WHERE full_name ILIKE '%{term}%' OR primary_personal_email ILIKE '%{term}%'
        OR primary_personal_phone ILIKE '%{term}%'
    QUALIFY position BETWEEN {offset + 1} AND {offset + 25}"""


SEARCH_CONTACTS_PAGE = f"""
({_build_contacts_page_query('recent', 'MAR', 'updated_at DESC NULLS FIRST', 0)})
UNION ALL ({_build_contacts_page_query('weakest', '1', 'health_score NULLS LAST', 25)})
"""

LOOKUP_CONTACTS = """
SELECT seq, contact_id, id IS NOT NULL AS found, c.* EXCLUDE (id) RENAME (custom_tags AS tags)
FROM api_requests
    LEFT JOIN (SELECT * REPLACE (coalesce(custom_tags, '') AS custom_tags) FROM crm_contacts) c ON id = contact_id
WHERE action = 'contact_get'
"""

LOOKUP_NEIGHBORHOODS = """
SELECT seq, neighborhood_id, id IS NOT NULL AS found, name, geojson, share_link, created_at
FROM api_requests LEFT JOIN crm_neighborhoods ON id = neighborhood_id WHERE neighborhood_id IS NOT NULL
"""

CONTACT_NEIGHBORHOODS = """
SELECT contact_id,
    (row_number() OVER (
        PARTITION BY contact_id ORDER BY is_primary DESC NULLS FIRST, name NULLS LAST, neighborhood_id
    ))::INT AS position,
    neighborhood_id, name, share_link, is_primary
FROM crm_contact_neighborhoods JOIN crm_neighborhoods ON id = neighborhood_id
"""

CONTACT_TIMELINES = """
SELECT id, contact_id, row_number() OVER (PARTITION BY contact_id ORDER BY created_at DESC, id DESC) AS position,
    event_type, title, description, created_at
FROM crm_timeline_events
"""

CONTACT_TASK_LISTS = """
SELECT id, contact_id,
    row_number() OVER (PARTITION BY contact_id ORDER BY due_at NULLS LAST, created_at DESC, id) AS position,
    CASE WHEN status = 'pending' THEN
        row_number() OVER (PARTITION BY contact_id, status ORDER BY due_at NULLS LAST, created_at DESC, id)
    END AS pending_position,
    title, due_at, status, priority, created_at
FROM crm_tasks
"""

CONTACT_NOTE_RECORDS = """
SELECT id AS contact_id, 'contact_' || id || '_notes' AS note_key, notes AS content, notes AS body,
    'Contact Notes' AS title, 'NOTE' AS type, 'System' AS author, 'System' AS actor, created_at,
    created_at AS occurred_at
FROM crm_contacts WHERE notes <> ''
"""

NEIGHBORHOOD_DIRECTORY = """
WITH links AS (FROM crm_contact_neighborhoods WHERE contact_id IN (SELECT id FROM crm_contacts))
SELECT id, (row_number() OVER (ORDER BY name NULLS LAST, id))::INT AS position, name, share_link,
    (SELECT count(*) FROM links WHERE neighborhood_id = id) AS contacts,
    (SELECT count(*) FROM links WHERE neighborhood_id = id AND is_primary) AS primary_contacts
FROM crm_neighborhoods
"""

CONTACT_OVERVIEW = """
WITH followed AS (
    SELECT contact_id, neighborhood_id, is_primary, name
    FROM crm_contact_neighborhoods JOIN crm_neighborhoods ON id = neighborhood_id),
pending AS (
    SELECT contact_id, due_at, due_at < TIMESTAMPTZ '2025-04-14 00:00:00+00' AS overdue
    FROM crm_tasks WHERE status = 'pending')
SELECT id, (SELECT count(*) FROM followed WHERE contact_id = c.id) AS neighborhoods,
    (SELECT first(name ORDER BY neighborhood_id) FROM followed WHERE contact_id = c.id AND is_primary)
        AS primary_neighborhood,
    (SELECT count(*) FROM crm_timeline_events WHERE contact_id = c.id) AS events,
    (SELECT max(e.created_at) FROM crm_timeline_events e WHERE contact_id = c.id) AS last_event_at,
    (SELECT last(event_type ORDER BY e.created_at, e.id) FROM crm_timeline_events e WHERE contact_id = c.id)
        AS last_event_type,
    (SELECT count(*) FROM pending WHERE contact_id = c.id) AS pending_tasks,
    (SELECT count(*) FROM pending WHERE contact_id = c.id AND overdue) AS overdue_tasks,
    (SELECT min(due_at) FROM pending WHERE contact_id = c.id AND NOT overdue) AS next_due_at
FROM crm_contacts c
"""

CLEAN_CONTACT_FIELDS = f"""
SELECT id, {_NORMALIZED_PHONE} AS phone, {_FULL_NAME} AS full_name, {_FULL_NAME} IS DISTINCT FROM c.full_name AS name_changed
FROM crm_contacts c
"""

CRM_INTEGRITY_AUDIT = """
WITH pointers AS (
    SELECT 'link_without_contact' AS problem, contact_id AS ref_id FROM crm_contact_neighborhoods
    UNION ALL SELECT 'event_without_contact', contact_id FROM crm_timeline_events
    UNION ALL SELECT 'task_without_contact', contact_id FROM crm_tasks)
SELECT problem, ref_id, count(*) AS row_count
FROM pointers WHERE ref_id NOT IN (SELECT id FROM crm_contacts) GROUP BY ALL
UNION ALL
SELECT 'link_without_neighborhood', neighborhood_id, count(*) FROM crm_contact_neighborhoods
WHERE neighborhood_id NOT IN (SELECT id FROM crm_neighborhoods) GROUP BY neighborhood_id
UNION ALL
SELECT 'several_primaries', contact_id, count(*) FROM crm_contact_neighborhoods
WHERE is_primary GROUP BY contact_id HAVING count(*) > 1
"""

REPAIR_CRM_INTEGRITY = """
WITH pointers AS (
    SELECT 'crm_contact_neighborhoods' AS table_name, contact_id, is_primary,
        neighborhood_id IN (SELECT id FROM crm_neighborhoods) AS located
    FROM crm_contact_neighborhoods
    UNION ALL SELECT 'crm_timeline_events', contact_id, false, true FROM crm_timeline_events
    UNION ALL SELECT 'crm_tasks', contact_id, false, true FROM crm_tasks),
flagged AS (SELECT *, located AND contact_id IN (SELECT id FROM crm_contacts) AS sound FROM pointers)
SELECT table_name, count(*) FILTER (sound) AS kept, count(*) FILTER (NOT sound) AS removed,
    count(*) FILTER (sound AND is_primary) - count(DISTINCT contact_id) FILTER (sound AND is_primary) AS demoted
FROM (SELECT unnest(['crm_contact_neighborhoods', 'crm_timeline_events', 'crm_tasks']) AS table_name)
    LEFT JOIN flagged USING (table_name)
GROUP BY table_name
"""

VIEWED_LISTING_CHANGES = f"""
WITH {CURRENT_LISTINGS_CTE}, {APPEARANCES_CTE},
seen AS (
    SELECT contact_id, if(json_valid(metadata), {top('listing_key', 'metadata')}, NULL) AS listing_key,
        count(*) AS events, max(created_at) AS last_seen_at
    FROM crm_timeline_events WHERE contact_id IN (SELECT id FROM crm_contacts) AND listing_key <> '' GROUP BY ALL)
SELECT contact_id, listing_key, events, last_seen_at, {parse_positive_number('list_price')} AS seen_price,
    {parse_positive_number('listprice')} AS current_price, listingstatus,
    CASE WHEN id IS NULL THEN 'not_stored' WHEN listingstatus = 'SOLD' THEN 'sold'
        WHEN seen_price IS NULL OR current_price IS NULL THEN 'unknown' WHEN current_price < seen_price THEN 'price_cut'
        WHEN current_price > seen_price THEN 'price_rise' ELSE 'unchanged' END AS change
FROM seen ASOF LEFT JOIN appearances ON listing_key = list_no AND last_seen_at >= snapshot_at
LEFT JOIN current_listings USING (listing_key)
"""
