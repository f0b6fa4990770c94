"""DuckDB SQL equivalents of the listing audit queries."""

from hearthline.plans.common_sql import (
    FEATURED_AGENT_ID,
    SEARCH_ORDER,
    category,
    has,
    number,
    raw,
    strip,
    top,
)
from hearthline.schemas import PROMOTED

_DOC_STATUS = top("ListingStatus")

_KEY_VALUES_CTE = """
key_values AS (
    SELECT unnest(['id', 'listing_key', 'listingid', 'listingkey']) AS key_column,
        unnest([id::VARCHAR, listing_key, listingid, listingkey]) AS key_value, updated_at
    FROM listings),
groups AS (
    SELECT key_column, key_value, count(*) AS row_count, min(updated_at) AS first_seen, max(updated_at) AS last_seen
    FROM key_values GROUP BY ALL)"""

KEY_UNIQUENESS_CHECK = f"""
WITH {_KEY_VALUES_CTE}
SELECT key_column, coalesce(sum(row_count), 0)::BIGINT AS total_rows, count(key_value) AS distinct_keys,
    count(*) FILTER (row_count > 1) AS repeated_keys, coalesce(sum(row_count - 1), 0)::BIGINT AS surplus_rows,
    repeated_keys = 0 AS is_unique
FROM (SELECT unnest(['id', 'listing_key', 'listingid', 'listingkey']) AS key_column) LEFT JOIN groups USING (key_column)
GROUP BY key_column
"""

DUPLICATE_KEYS = (
    f"WITH {_KEY_VALUES_CTE} FROM groups WHERE key_column <> 'id' AND row_count > 1"
)

DUPLICATE_ADDRESSES = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, streetname, city, listprice NULLS LAST))::INT AS position,
    streetname, city, listprice, count(*) AS row_count
FROM listings WHERE streetname IS NOT NULL AND city IS NOT NULL
GROUP BY streetname, city, listprice HAVING row_count > 1 QUALIFY position <= 10
"""

DUPLICATE_ROWS = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, min(id)))::INT AS position, min(id) AS first_id,
    listing_key, listprice, listingstatus, modificationtimestamp, count(*) AS row_count
FROM listings GROUP BY listing_key, {", ".join(PROMOTED)} HAVING row_count > 1 QUALIFY position <= 5
"""

DUPLICATE_NUMBER_MEMBERS = f"""
WITH numbered AS (SELECT *, {top('MLS_NUMBER')} AS field_value FROM listings WHERE field_value IS NOT NULL),
repeated AS (
    SELECT field_value, (row_number() OVER (ORDER BY count(*) DESC, field_value))::INT AS value_rank,
        count(*) AS row_count
    FROM numbered GROUP BY field_value HAVING row_count > 1 QUALIFY value_rank <= 10)
SELECT id, field_value, value_rank, row_count,
    row_number() OVER (PARTITION BY field_value ORDER BY updated_at DESC, id DESC) AS position,
    listing_key, {top('STREET_NAME')} AS street_name, {top('LIST_AGENT')} AS list_agent, updated_at
FROM numbered JOIN repeated USING (field_value)
"""

LOAD_BURSTS = """
(SELECT 'minute' AS unit, date_trunc('minute', updated_at) AS bucket, count(*) AS row_count
 FROM listings GROUP BY bucket ORDER BY row_count DESC, bucket LIMIT 10)
UNION ALL
SELECT 'second', date_trunc('second', updated_at) AS bucket, count(*) FROM listings GROUP BY bucket
"""

KEY_PREFIX_COUNTS = """
SELECT CASE WHEN listing_key LIKE 'TEST%' THEN 'Sample Data' WHEN listing_key LIKE 'MA%' THEN 'Real Data'
    ELSE 'Other' END AS data_type, count(*) AS row_count
FROM listings GROUP BY data_type
"""

TOP_CITIES = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, city NULLS LAST, stateorprovince NULLS LAST))::INT AS position,
    city, stateorprovince, count(*) AS row_count
FROM listings WHERE listing_key NOT LIKE 'TEST%' GROUP BY city, stateorprovince QUALIFY position <= 10
"""

DOCUMENT_KEY_COUNTS = """
SELECT (row_number() OVER (ORDER BY count(DISTINCT id) DESC, document_key))::INT AS position,
    document_key, count(DISTINCT id) AS documents
FROM (SELECT id, unnest(json_keys(data)) AS document_key FROM listings WHERE listing_key NOT LIKE 'TEST%')
GROUP BY document_key QUALIFY position <= 15
"""

PROFILE_STATUS_FIELDS = """
WITH found AS (
    SELECT 'column' AS location, 'listingstatus' AS field, listingstatus AS value FROM listings
    UNION ALL
    SELECT 'document', field, json_extract_string(data, '$."' || field || '"')
    FROM (SELECT data, unnest(json_keys(data)) AS field FROM listings) WHERE field ILIKE '%status%')
SELECT location, field, value, count(*) AS row_count FROM found WHERE value IS NOT NULL GROUP BY ALL
"""

STATUS_COVERAGE = f"""
WITH counts AS (
    SELECT listingstatus AS status, {category('listingstatus')} AS category, count(*) AS row_count
    FROM listings GROUP BY ALL)
SELECT *, (sum(if(category = 'Unknown', 0, row_count)) OVER ())::BIGINT AS mapped_total,
    (sum(if(category = 'Unknown', row_count, 0)) OVER ())::BIGINT AS unmapped_total
FROM counts
"""

STATUS_SHARES = f"""
WITH counts AS (SELECT {_DOC_STATUS} AS status, count(*) AS row_count FROM listings GROUP BY status)
SELECT status, if(status <> '', status, 'NULL') AS label, row_count,
    ((10000 * row_count // (SELECT count(*) FROM listings) + 5) // 10 * 0.1)::DECIMAL(4, 1) AS percent
FROM counts
"""

STATUS_DRIFT = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, column_status NULLS LAST, doc_status NULLS LAST))::INT AS position,
    column_status, doc_status, count(*) AS row_count, column_status IS DISTINCT FROM doc_status AS differs
FROM (SELECT listingstatus AS column_status, {_DOC_STATUS} AS doc_status FROM listings)
GROUP BY column_status, doc_status QUALIFY position <= 10
"""

CATEGORY_COUNTS = f"""
WITH labelled AS (
    SELECT 'column' AS source, {category('listingstatus')} AS category, id FROM listings
    UNION ALL SELECT 'document', {category(_DOC_STATUS)}, id FROM listings)
SELECT source, category, count(id) AS row_count
FROM (VALUES ('column'), ('document')) sources(source)
    CROSS JOIN (VALUES ('For Sale'), ('For Rent'), ('Sold')) categories(category)
    LEFT JOIN labelled USING (source, category)
GROUP BY ALL
"""

_RANKED_CTE = f"""
ranked AS (
    SELECT listingstatus AS column_status, {_DOC_STATUS} AS doc_status,
        row_number() OVER (ORDER BY {SEARCH_ORDER}) AS rank
    FROM listings)"""

PAGE_STATUS_SPLIT = f"""
WITH {_RANKED_CTE}
SELECT page_limit, if(rank <= page_limit, 'inside', 'beyond') AS side, column_status, doc_status, count(*) AS row_count
FROM ranked, (VALUES (25000), (100)) limits(page_limit) GROUP BY ALL
"""

SOLD_RANK_BUCKETS = f"""
WITH {_RANKED_CTE},
sold AS (FROM ranked WHERE column_status IN ('SOLD', 'SLD') OR doc_status IN ('SOLD', 'SLD')),
ranks AS (
    SELECT 'all' AS rank_over, rank FROM sold UNION ALL SELECT 'sold', row_number() OVER (ORDER BY rank) FROM sold)
SELECT rank_over, page_limit, count(*) FILTER (rank <= page_limit) AS within_limit,
    count(*) FILTER (rank > page_limit) AS beyond_limit
FROM (VALUES ('all'), ('sold')) scopes(rank_over) LEFT JOIN ranks USING (rank_over),
    (VALUES (25000), (50)) limits(page_limit)
GROUP BY ALL
"""

SOLD_LIKE_LISTINGS = f"""
SELECT id, listing_key, listingstatus AS column_status, {_DOC_STATUS} AS doc_status,
    coalesce(column_status IN ('SOLD', 'SLD') OR doc_status IN ('SOLD', 'SLD'), false) AS exact_match,
    coalesce(regexp_matches(column_status, '(?i)sold|sld'), false) AS column_like,
    coalesce(regexp_matches(doc_status, '(?i)sold|sld'), false) AS document_like
FROM listings WHERE exact_match OR column_like OR document_like
"""

SUSPECTED_RENTALS = f"""
WITH suspects AS (
    SELECT id, listing_key, listprice, {number('listprice')} AS price, streetname, city, count(*) OVER () AS total,
        (row_number() OVER (ORDER BY listprice, id))::INT AS report_position
    FROM listings WHERE listingstatus = 'ACT' AND price < 10000)
SELECT * REPLACE (CASE WHEN report_position <= 15 THEN report_position END AS report_position) FROM suspects
"""


def _address_part(key: str, default: str) -> str:
    return f"if({has(key)}, coalesce({top(key)}, 'None'), {default})"


_ADDRESS = f"""printf('%s %s, %s, %s %s',
    {_address_part('_raw_data.STREET_NUMBER', "''")}, {_address_part('_raw_data.STREET_NAME', "'Unknown Street'")},
    {_address_part('_raw_data.CITY', _address_part('City', "'Unknown City'"))},
    {_address_part('_raw_data.STATE', "'Unknown State'")}, {_address_part('_raw_data.ZIP_CODE', "'Unknown Zip'")})"""

AGENT_LISTING_ADDRESSES = f"""
SELECT id, row_number() OVER (ORDER BY listing_key NULLS LAST, updated_at DESC, id) AS position, listing_key,
    {strip(_ADDRESS)} AS address,
    if({has('_raw_data.LIST_AGENT')}, {raw('LIST_AGENT')}, 'Unknown Agent') AS list_agent, updated_at
FROM listings WHERE contains(data, {FEATURED_AGENT_ID}) AND {has('_raw_data')}
"""

AGENT_KEYS_BY_PROPERTY_TYPE = f"""
SELECT {raw('PROPERTY_TYPE')} AS property_type, count(*) AS row_count,
    coalesce(string_agg(listing_key, ',' ORDER BY listing_key), '') AS listing_keys
FROM listings WHERE contains(data, {FEATURED_AGENT_ID}) GROUP BY property_type
"""

AGENT_SHORTFALL = """
SELECT agent_id, count(id) AS found, 3::BIGINT AS expected, 3 - count(id) AS shortfall
FROM (SELECT DISTINCT list_agent AS agent_id FROM feed_rows WHERE list_agent <> '')
    LEFT JOIN listings ON contains(data, agent_id)
GROUP BY agent_id
"""
