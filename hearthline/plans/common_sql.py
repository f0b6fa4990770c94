"""Shared SQL fragments for the DuckDB queries. Each table must be registered as a view with the same name."""

FEATURED_AGENT_ID = "'AG204817'"
FOR_SALE_STATUSES = "('ACT', 'CTG', 'NEW', 'PCG', 'BOM', 'EXT')"


def top(key: str, document: str = "data") -> str:
    """Build SQL that extracts a top-level value from a JSON document."""
    return f"json_extract_string({document}, '$.{key}')"


def raw(key: str) -> str:
    """Build SQL that extracts a value from a listing document's `_raw_data`."""
    return top(f"_raw_data.{key}")


def has(key: str, document: str = "data") -> str:
    """Build SQL that checks whether a JSON document contains a key, even if its value is null."""
    return f"json_exists({document}, '$.{key}')"


def feed(key: str) -> str:
    """Build SQL that extracts a feed field from `_raw_data`, or from the top level of a flat document."""
    return f"if({has('_raw_data')}, {raw(key)}, {top(key)})"


def card(*keys: str) -> str:
    """Build SQL for a listing card field: the value of the first key present in the feed fields, or ''."""
    source = "coalesce(json_extract(data, '$._raw_data'), data::JSON)"
    return (
        "CASE "
        + " ".join(f"WHEN {has(key, source)} THEN {top(key, source)}" for key in keys)
        + " ELSE '' END"
    )


def number(expr: str) -> str:
    """Build SQL that parses a string as a decimal, returning null if it is invalid."""
    is_numeric = (
        f"regexp_full_match(trim({expr}, ' '), '-?[0-9]{{1,12}}([.][0-9]{{1,2}})?')"
    )
    return (
        f"CASE WHEN {is_numeric} THEN try_cast(trim({expr}, ' ') AS DECIMAL(18, 2)) END"
    )


def parse_positive_number(expr: str) -> str:
    """Build SQL that parses a string as a decimal, returning null if it is invalid or not positive."""
    return f"CASE WHEN {number(expr)} > 0 THEN {number(expr)} END"


def strip(expr: str) -> str:
    """Build SQL that trims leading and trailing whitespace, including Unicode whitespace."""
    whitespace_pattern = r"[\t-\r\x1c-\x1f\x{85}\pZ]+"
    return f"regexp_replace({expr}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def category(status: str) -> str:
    """Build SQL that maps a status code to its category."""
    return f"""CASE WHEN {status} IN {FOR_SALE_STATUSES} THEN 'For Sale' WHEN {status} = 'RAC' THEN 'For Rent'
        WHEN {status} = 'SOLD' THEN 'Sold' ELSE 'Unknown' END"""


def field(name: str) -> str:
    """Build SQL that looks up a field of a parsed feed record by header name."""
    return f"cells[list_position(header, '{name}')]"


def build_feed_records_query(relation: str) -> str:
    """Build a query that parses the feed files in `relation` into records."""
    cell_pattern = r'(?:"(?:[^"]|"")*"|[^|\n]*)'
    return rf"""
    WITH lines AS (
        SELECT file_id, file_name, feed_type, landed_at, unnest(found) AS line, generate_subscripts(found, 1) AS line_no
        FROM (SELECT *, regexp_extract_all(replace(decode(content, 'ignore'), e'\r\n', e'\n') || e'\n',
                                           '({cell_pattern}(?:\|{cell_pattern})*)\n', 1) AS found FROM {relation})),
    split AS (
        SELECT *, [if(starts_with(c, '"'), replace(c[2:-2], '""', '"'), c)
                   FOR c IN regexp_extract_all('|' || line, '\|({cell_pattern})', 1)] AS cells
        FROM lines WHERE line_no = 1 OR line <> ''),
    headed AS (
        SELECT *, first(cells) OVER w AS header, row_number() OVER w - 1 AS record_no
        FROM split WINDOW w AS (PARTITION BY file_id ORDER BY line_no))
    SELECT *, {field('LIST_NO')} AS listing_key,
        (list_position(['SF', 'MF', 'CC', 'RN', 'BU', 'LD', 'CI', 'MH'], feed_type), file_name, file_id, record_no)
            AS feed_order
    FROM headed WHERE record_no > 0"""


LATEST_RECORDS_CTE = f"""
newest_files AS (
    FROM feed_files QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, file_id DESC) = 1),
newest_records AS (FROM ({build_feed_records_query('newest_files')}) WHERE listing_key <> '')"""

SNAPSHOT_CTE = f"""{LATEST_RECORDS_CTE},
snapshot AS (FROM newest_records QUALIFY row_number() OVER (PARTITION BY listing_key ORDER BY feed_order DESC) = 1)"""

CURRENT_LISTINGS_CTE = """
current_listings AS (
    FROM listings WHERE listing_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listing_key ORDER BY updated_at DESC, id DESC) = 1)"""

APPEARANCES_CTE = """
appearances AS (
    FROM feed_rows WHERE list_no <> ''
    QUALIFY row_number() OVER (PARTITION BY snapshot_at, list_no ORDER BY row_id DESC) = 1)"""

# Add a `sent` column containing the request body if it is a JSON object, and null otherwise.
REQUESTS_CTE = """
requests AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS sent
    FROM api_requests)"""

IS_PINNED = f"coalesce({top('LIST_AGENT')} = {FEATURED_AGENT_ID} OR {raw('LIST_AGENT')} = {FEATURED_AGENT_ID}, false)"
SEARCH_ORDER = f"{IS_PINNED} DESC, updated_at DESC, id"
