"""DuckDB SQL equivalents of the feed, load, sync and repair queries."""

from hearthline.plans.common_sql import (
    CURRENT_LISTINGS_CTE,
    LATEST_RECORDS_CTE,
    REQUESTS_CTE,
    SNAPSHOT_CTE,
    field,
    has,
    number,
    build_feed_records_query,
    strip,
    top,
)
from hearthline.plans.ingest import EXPORTED_FIELDS
from hearthline.schemas import PROMOTED

READ_FEED_FILES = f"""
SELECT file_id, record_no, file_name, {", ".join(f"{field(name)} AS {name.lower()}" for name in EXPORTED_FIELDS)}
FROM ({build_feed_records_query('feed_files')})
"""

FEED_QUALITY_REPORT = rf"""
WITH files AS (
    SELECT *, CASE WHEN content IS NULL THEN 'failed' WHEN octet_length(content) = 0 THEN 'empty'
        WHEN regexp_matches(decode(content, 'ignore'), '^([^\n]*\|)?(LIST_NO|"LIST_NO")(\||\r?\n|$)') THEN 'ok'
        ELSE 'no_key_column' END AS state
    FROM feed_files),
good_files AS (FROM files WHERE state = 'ok'),
records AS ({build_feed_records_query('good_files')})
SELECT file_id, files.file_name, state, count(record_no) AS records,
    count(*) FILTER (len(cells) < len(header)) AS short_records,
    count(*) FILTER (len(cells) > len(header)) AS long_records,
    count(record_no) FILTER (coalesce(listing_key, '') = '') AS keyless,
    count(nullif(listing_key, '')) - count(DISTINCT nullif(listing_key, '')) AS repeats,
    count(*) FILTER ({field('LIST_PRICE')} <> '' AND {number(field('LIST_PRICE'))} IS NULL) AS bad_prices
FROM files LEFT JOIN records USING (file_id) GROUP BY ALL
"""

REFRESH_FILE_LEDGER = """
WITH files AS (
    SELECT file_name, md5(content) AS new_hash, landed_at FROM feed_files WHERE content IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at, file_id DESC) = 1)
SELECT file_name,
    CASE WHEN new_hash IS NULL THEN 'not_seen' WHEN l.hash IS NULL THEN 'new'
        WHEN l.hash = new_hash THEN 'unchanged' ELSE 'changed' END AS state,
    coalesce(new_hash, l.hash) AS hash, if(state IN ('new', 'changed'), landed_at, processed_at) AS processed_at
FROM file_ledger l FULL JOIN files USING (file_name)
"""

FEED_REPEATED_KEYS = """
SELECT snapshot_at, list_no, count(DISTINCT row_id) AS copies,
    first(file_name ORDER BY row_id) AS first_file, first(list_price ORDER BY row_id) AS first_price,
    last(file_name ORDER BY row_id) AS last_file, last(list_price ORDER BY row_id) AS last_price,
    first_price IS DISTINCT FROM last_price AS prices_differ
FROM feed_rows WHERE list_no <> '' GROUP BY snapshot_at, list_no HAVING copies > 1
"""

EXPIRE_OLD_FEEDS = """
WITH dated AS (
    SELECT snapshot_at, file_name,
        max(received_at) OVER (PARTITION BY snapshot_at, file_name) < TIMESTAMPTZ '2025-04-07 02:00:00+00' AS expired
    FROM feed_rows)
SELECT snapshot_at,
    count(DISTINCT file_name) FILTER (expired) AS files_removed,
    count(DISTINCT file_name) FILTER (NOT expired) AS files_kept,
    count(*) FILTER (expired) AS rows_removed, count(*) FILTER (NOT expired) AS rows_kept
FROM dated GROUP BY snapshot_at
"""


def _select_feed_or_stored(**fields: str) -> str:
    return ", ".join(
        f"if(fed, {field(name)}, {column}) AS {column}"
        for column, name in fields.items()
    )


FULL_LOAD_LISTINGS = f"""
WITH {LATEST_RECORDS_CTE},
firsts AS (FROM newest_records QUALIFY row_number() OVER (PARTITION BY listing_key ORDER BY feed_order) = 1),
merged AS (SELECT *, file_id IS NOT NULL AS fed FROM listings FULL JOIN firsts USING (listing_key))
SELECT id AS stored_id, listing_key,
    CASE WHEN id IS NULL THEN 'created' WHEN fed THEN 'updated' ELSE 'untouched' END AS outcome,
    {_select_feed_or_stored(listingkey='LIST_NO', listprice='LIST_PRICE', streetname='STREET_NAME', city='TOWN_NUM')},
    if(fed, 'MA', stateorprovince) AS stateorprovince,
    {_select_feed_or_stored(postalcode='ZIP_CODE', bedroomstotal='NO_BEDROOMS', livingarea='SQUARE_FEET')},
    {_select_feed_or_stored(latitude='Latitude', listingstatus='STATUS')},
    if(fed, {field('REMARKS')}, {top('REMARKS')}) AS remarks,
    if(fed, (SELECT max(landed_at) FROM feed_files), updated_at) AS updated_at
FROM merged
"""

_SYNC_STATE = f"""
    CASE WHEN fed THEN {field('STATUS')} WHEN sold THEN 'SOLD' ELSE listingstatus END AS listingstatus,
    if(fed, {field('STATUS')}, {top('ListingStatus')}) AS doc_status,
    if(fed, file_name, {top('_file_source')}) AS file_source,
    NOT fed AND (sold OR {has('auto_marked_sold')}) AS auto_sold"""

_SYNC_OUTCOME = """
    CASE WHEN id IS NULL THEN 'created' WHEN fed THEN 'updated' WHEN sold THEN 'marked_sold' ELSE 'untouched' END"""

SYNC_FEED_DROP = f"""
WITH first_drop AS (
    FROM feed_files WHERE landed_at = (SELECT min(landed_at) FROM feed_files)
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY file_id DESC) = 1),
changed AS (
    SELECT first_drop.* FROM first_drop LEFT JOIN file_ledger USING (file_name)
    WHERE content IS NOT NULL AND md5(content) IS DISTINCT FROM hash),
records AS (FROM ({build_feed_records_query('changed')}) WHERE listing_key <> ''),
lasts AS (FROM records QUALIFY row_number() OVER (PARTITION BY listing_key ORDER BY feed_order DESC) = 1),
merged AS (
    SELECT *, file_id IS NOT NULL AS fed,
        listing_key IS NOT NULL AND listingstatus IS DISTINCT FROM 'SOLD'
            AND coalesce({top('_file_source')} IN (SELECT file_name FROM records), false) AS sold
    FROM listings FULL JOIN lasts USING (listing_key))
SELECT id AS stored_id, listing_key, {_SYNC_OUTCOME} AS outcome, listingkey,
    {_select_feed_or_stored(listprice='LIST_PRICE', streetname='STREET_NAME', city='TOWN_NUM', postalcode='ZIP_CODE')},
    {_SYNC_STATE}, if(fed OR sold, (SELECT min(landed_at) FROM feed_files), updated_at) AS updated_at
FROM merged
"""


def _field_changed(doc_key: str, feed_field: str) -> str:
    stored_value = f"if({has(doc_key)}, coalesce({top(doc_key)}, 'None'), '')"
    feed_value = f"coalesce({field(feed_field)}, 'None')"
    return f"{strip(stored_value)} <> {strip(feed_value)}"


_PRICE_OR_STATUS_CHANGED = f"{_field_changed('ListPrice', 'LIST_PRICE')} OR {_field_changed('ListingStatus', 'STATUS')}"

SNAPSHOT_CHANGE_SET = f"""
WITH {SNAPSHOT_CTE}, {CURRENT_LISTINGS_CTE}
SELECT listing_key,
    CASE WHEN id IS NULL THEN 'create' WHEN file_id IS NULL THEN 'vanished'
        WHEN {_PRICE_OR_STATUS_CHANGED} THEN 'update' ELSE 'unchanged' END AS change,
    {top('ListPrice')} AS old_price, {top('ListingStatus')} AS old_status,
    {field('LIST_PRICE')} AS new_price, {field('STATUS')} AS new_status
FROM current_listings FULL JOIN snapshot USING (listing_key)
"""

RECONCILE_LISTINGS = f"""
WITH {SNAPSHOT_CTE}, {CURRENT_LISTINGS_CTE},
stale AS (
    SELECT listing_key FROM current_listings JOIN snapshot USING (listing_key)
    WHERE {_PRICE_OR_STATUS_CHANGED} OR {has('auto_marked_sold')} OR {top('_file_source')} IS DISTINCT FROM file_name),
sources AS (SELECT listing_key, {top('_file_source')} AS file_name FROM listings WHERE file_name IS NOT NULL),
silent_files AS (FROM feed_files ANTI JOIN newest_records USING (file_name)),
spared AS (
    SELECT listing_key FROM sources ANTI JOIN newest_records USING (file_name)
    UNION SELECT listing_key FROM ({build_feed_records_query('silent_files')}) ANTI JOIN sources USING (listing_key)),
merged AS (
    SELECT *, id IS NULL OR coalesce(listing_key IN (FROM stale), false) AS fed,
        file_id IS NULL AND listing_key IS NOT NULL AND listingstatus IS DISTINCT FROM 'SOLD'
            AND EXISTS (FROM snapshot) AND NOT coalesce(listing_key IN (FROM spared), false) AS sold
    FROM listings FULL JOIN snapshot USING (listing_key))
SELECT id AS stored_id, listing_key, {_SYNC_OUTCOME} AS outcome, {_select_feed_or_stored(listprice='LIST_PRICE')},
    {_SYNC_STATE},
    CASE WHEN fed THEN landed_at WHEN sold THEN (SELECT max(landed_at) FROM snapshot) ELSE updated_at END AS updated_at
FROM merged
"""

UPSERT_MANUAL_LISTINGS = f"""
WITH {REQUESTS_CTE},
puts AS (
    SELECT {top('ListingKey', 'sent')} AS listing_key, sent, received_at FROM requests
    WHERE action = 'listing_put' AND listing_key <> ''
    QUALIFY row_number() OVER (PARTITION BY listing_key ORDER BY seq DESC) = 1),
merged AS (SELECT *, coalesce(sent, data) AS document FROM listings FULL JOIN puts USING (listing_key))
SELECT id AS stored_id, listing_key,
    CASE WHEN id IS NULL THEN 'created' WHEN sent IS NULL THEN 'untouched' ELSE 'updated' END AS outcome,
    listprice, listingstatus, {top('ListPrice', 'document')} AS doc_price, {top('City', 'document')} AS doc_city,
    {top('ListingStatus', 'document')} AS doc_status, coalesce(received_at, updated_at) AS updated_at
FROM merged
"""

REPAIR_DUPLICATE_LISTINGS = """
SELECT id, listing_key, listprice, listingstatus, updated_at, count(*) OVER (PARTITION BY listing_key) - 1 AS removed
FROM listings QUALIFY row_number() OVER (PARTITION BY listing_key ORDER BY updated_at DESC, id DESC) = 1
"""

DEDUP_LISTINGS_HIGHEST_ID = """
SELECT id, listing_key, listprice, listingstatus, updated_at, count(*) OVER (PARTITION BY listing_key) - 1 AS removed
FROM listings QUALIFY id = max(id) OVER (PARTITION BY listing_key)
"""

PRUNE_OLDER_DUPLICATES = """
SELECT id, listing_key, listprice, listingstatus, updated_at,
    count(listing_key) OVER (PARTITION BY listing_key) > 1 AS still_repeated
FROM listings l WHERE NOT EXISTS (FROM listings n WHERE n.listing_key = l.listing_key AND n.updated_at > l.updated_at)
"""

_BACKFILL_EXPRS = {column: top(key) for column, key in PROMOTED.items()}
_BACKFILL_EXPRS["listingstatus"] = (
    f"if({has('auto_marked_sold')}, 'SOLD', {top('ListingStatus')})"
)

BACKFILL_PROMOTED_COLUMNS = f"""
SELECT id, listing_key, {", ".join(f"{value} AS {column}" for column, value in _BACKFILL_EXPRS.items())},
    {" + ".join(f"({value} IS DISTINCT FROM l.{column})::INT" for column, value in _BACKFILL_EXPRS.items())} AS changed_columns
FROM listings l
"""

FAILED_DOWNLOAD_REPORT = rf"""
WITH counting AS (
    FROM feed_files QUALIFY row_number() OVER (PARTITION BY landed_at, file_name ORDER BY file_id DESC) = 1),
good AS (SELECT DISTINCT file_id, true AS is_good FROM ({build_feed_records_query('counting')}) WHERE listing_key <> ''),
seen AS (
    SELECT file_name, landed_at AS since FROM feed_files UNION SELECT file_name, TIMESTAMPTZ '-infinity' FROM file_ledger),
expected AS (
    SELECT DISTINCT landed_at, file_name FROM (SELECT DISTINCT landed_at FROM feed_files) JOIN seen ON since <= landed_at),
judged AS (
    SELECT *, max(if(is_good, landed_at, NULL)) OVER (PARTITION BY file_name ORDER BY landed_at) AS last_good_at
    FROM expected LEFT JOIN counting USING (landed_at, file_name) LEFT JOIN good USING (file_id)),
live AS (
    SELECT {top('_file_source')} AS file_name, count(DISTINCT listing_key) AS keys FROM listings
    WHERE listingstatus IS DISTINCT FROM 'SOLD' GROUP BY ALL)
SELECT landed_at, file_name, file_id,
    CASE WHEN file_id IS NULL THEN 'missing' WHEN content IS NULL THEN 'unreadable'
        WHEN octet_length(content) = 0 THEN 'empty'
        WHEN regexp_matches(decode(content, 'ignore'), '^([^\n]*\|)?(LIST_NO|"LIST_NO")(\||\r?\n|$)')
            THEN 'no_keyed_records'
        ELSE 'no_key_column' END AS problem,
    last_good_at, row_number() OVER (PARTITION BY file_name, last_good_at ORDER BY landed_at) AS failed_drops,
    coalesce(keys, 0) AS live_listings
FROM judged LEFT JOIN live USING (file_name) WHERE is_good IS NULL
"""
