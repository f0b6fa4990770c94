"""DuckDB SQL reference queries for the listing searches."""

from hearthline.listings.cards import CARD_FIELDS
from hearthline.plans.common_sql import (
    FEATURED_AGENT_ID,
    CURRENT_LISTINGS_CTE,
    REQUESTS_CTE,
    SEARCH_ORDER,
    SNAPSHOT_CTE,
    card,
    feed,
    field,
    number,
    raw,
    top,
)

_SEARCHABLE_CTE = f"""
searchable AS MATERIALIZED (
    SELECT id, listing_key, listingstatus, updated_at, row_number() OVER (ORDER BY {SEARCH_ORDER}) AS rank,
        {top('City')} AS city, {top('StateOrProvince')} AS state, {top('ListPrice')} AS list_price,
        coalesce({number(top('ListPrice'))}, 0) AS price,
        coalesce({number(top('BedroomsTotal'))}, {number(top('NO_BEDROOMS'))}, 0) AS bedrooms,
        coalesce({number(top('BathroomsTotalInteger'))}, {number(top('NO_FULL_BATHS'))}, 0) AS bathrooms
    FROM listings)"""

SEARCH_LISTINGS_PAGE = f"""
WITH {_SEARCHABLE_CTE},
matches AS (
    SELECT 'homes' AS search, * FROM searchable
    WHERE price BETWEEN 100000 AND 400000 AND bedrooms >= 2 AND listingstatus <> 'SOLD'
    UNION ALL
    SELECT 'town', * FROM searchable
    WHERE city ILIKE '%10%' AND state = 'MA' AND price <= 900000 AND bathrooms >= 1 AND listingstatus = 'ACT')
SELECT search, (row_number() OVER (PARTITION BY search ORDER BY rank))::INT AS position,
    id, listing_key, list_price, city, listingstatus, updated_at
FROM matches QUALIFY if(search = 'homes', position <= 50, position BETWEEN 2 AND 25001)
"""

SEARCH_LISTING_CARDS = f"""
WITH matches AS (
    FROM listings
    WHERE ({raw('CITY')} ILIKE '%velm%' OR {top('City')} ILIKE '%velm%')
        AND ({number(raw('LIST_PRICE'))} >= 200000 OR {number(top('ListPrice'))} >= 200000)
        AND ({number(raw('LIST_PRICE'))} <= 900000 OR {number(top('ListPrice'))} <= 900000)
        AND ({number(raw('NO_BEDROOMS'))} = 3 OR {number(top('BedroomsTotal'))} = 3)),
searches AS (
    SELECT 'all' AS search, * FROM matches UNION ALL SELECT 'agent', * FROM matches WHERE {raw('LIST_AGENT')} = {FEATURED_AGENT_ID})
SELECT search, (row_number() OVER (PARTITION BY search ORDER BY updated_at DESC, id))::INT AS position, id, listing_key,
    {card('LIST_PRICE', 'ListPrice')} AS list_price, {card('STREET_NAME', 'StreetName')} AS street_name,
    {card('CITY', 'City')} AS city, {card('STATUS', 'ListingStatus')} AS status,
    coalesce({card('LIST_AGENT')} = {FEATURED_AGENT_ID}, false) AS is_featured
FROM searches QUALIFY position <= 50
"""

SEARCH_PRICED_LISTINGS = f"""
SELECT (row_number() OVER (ORDER BY updated_at DESC, id))::INT AS position, id, listing_key,
    {top('ListPrice')} AS list_price, {top('City')} AS city, updated_at
FROM listings
WHERE {top('City')} ILIKE '%1%' AND {top('StateOrProvince')} = 'MA' AND {number(top('ListPrice'))} <= 800000
QUALIFY position BETWEEN 51 AND 100
"""

LOAD_THEN_SEARCH = f"""
WITH {SNAPSHOT_CTE}
SELECT (row_number() OVER (
        ORDER BY coalesce({field('LIST_AGENT')} = {FEATURED_AGENT_ID}, false) DESC, landed_at DESC, listing_key))::INT AS position,
    listing_key, {field('LIST_PRICE')} AS list_price, {field('TOWN_NUM')} AS city, {field('NO_BEDROOMS')} AS bedrooms,
    {field('STATUS')} AS status, file_name AS file_source, landed_at AS updated_at
FROM snapshot
WHERE {number('list_price')} BETWEEN 100000 AND 400000 AND {number('bedrooms')} >= 2 AND status <> 'SOLD'
QUALIFY position <= 50
"""

BATCH_LISTING_SEARCHES = f"""
WITH {REQUESTS_CTE}, {_SEARCHABLE_CTE},
searches AS MATERIALIZED (
    SELECT seq, nullif({top('city', 'sent')}, '') AS city, nullif({top('state', 'sent')}, '') AS state,
        nullif({top('status', 'sent')}, '') AS status, {top('exclude_sold', 'sent')} = 'true' AS exclude_sold,
        try_cast({top('min_price', 'sent')} AS BIGINT) AS min_price,
        try_cast({top('max_price', 'sent')} AS BIGINT) AS max_price,
        try_cast({top('bedrooms', 'sent')} AS BIGINT) AS bedrooms,
        try_cast({top('bathrooms', 'sent')} AS BIGINT) AS bathrooms
    FROM requests WHERE action = 'listing_search' AND sent IS NOT NULL)
SELECT seq, count(id) AS matches, arg_min(id, rank) AS top_id
FROM searches s LEFT JOIN searchable l
    ON (s.city IS NULL OR l.city ILIKE '%' || s.city || '%') AND (s.state IS NULL OR l.state = s.state)
    AND (min_price IS NULL OR price >= min_price) AND (max_price IS NULL OR price <= max_price)
    AND (s.bedrooms IS NULL OR l.bedrooms >= s.bedrooms) AND (s.bathrooms IS NULL OR l.bathrooms >= s.bathrooms)
    AND (status IS NULL OR listingstatus = status) AND (exclude_sold IS NOT TRUE OR listingstatus <> 'SOLD')
GROUP BY seq
"""

FEATURED_PINNED = f"""
SELECT (row_number() OVER (ORDER BY pinned DESC, updated_at DESC, id))::INT AS position,
    id, listing_key, pinned, listprice, listingstatus, updated_at
FROM (SELECT *, coalesce({raw('LIST_AGENT')} = {FEATURED_AGENT_ID}, false) AS pinned FROM listings) QUALIFY position <= 6
"""

FEATURED_QUOTA = f"""
WITH chosen AS (
    SELECT *, if(contains(data, {FEATURED_AGENT_ID}), 'own', 'other') AS slot FROM listings
    QUALIFY row_number() OVER (PARTITION BY slot ORDER BY updated_at DESC, id) <= if(slot = 'own', 2, 1))
SELECT (row_number() OVER (ORDER BY slot = 'other', updated_at DESC, id))::INT AS position, slot, id, listing_key,
    {card('LIST_PRICE', 'ListPrice')} AS list_price, {card('STREET_NAME', 'StreetName')} AS street_name,
    {card('LIST_AGENT')} AS list_agent_id
FROM chosen
"""

LISTING_CARDS = f"""
WITH cards AS (
    SELECT id, listing_key AS list_no, {", ".join(f"{card(*keys)} AS {name}" for name, keys in CARD_FIELDS.items())},
        coalesce(list_agent_id = {FEATURED_AGENT_ID}, false) AS is_featured
    FROM listings)
SELECT * REPLACE (if(is_featured, 'Orlavra Tesselmond', list_agent_name) AS list_agent_name) FROM cards
"""

LOOKUP_LISTINGS = f"""
WITH {REQUESTS_CTE}, {CURRENT_LISTINGS_CTE},
gets AS (SELECT seq, {top('ListingKey', 'sent')} AS requested_key FROM requests WHERE action = 'listing_get')
SELECT seq, requested_key, id IS NOT NULL AS found, id, data, updated_at
FROM gets LEFT JOIN current_listings ON listing_key = requested_key
"""

SEARCH_DOCUMENTS = f"""
SELECT id, listing_key, listprice, listingstatus, contains(data, '41000001') AS has_number,
    contains(data, 'Quillon Street') AS has_street, data ILIKE '%TARNWOOD%' AS has_word,
    contains(data, {FEATURED_AGENT_ID}) AS has_agent
FROM listings WHERE has_number OR has_street OR has_word
"""

FIND_BY_ADDRESS = f"""
WITH on_street AS (
    SELECT wanted_number, id, listing_key, {feed('STREET_NUMBER')} AS street_number, {top('StreetName')} AS street_name,
        {top('ListPrice')} AS list_price, listingstatus
    FROM listings, (VALUES ('27'), ('9999')) wanted(wanted_number) WHERE street_name ILIKE '%quillon%'),
tiered AS (
    SELECT *, if(bool_or(street_number = wanted_number) OVER (PARTITION BY wanted_number), 'exact', 'street') AS tier
    FROM on_street)
SELECT wanted_number, id, tier, listing_key, street_number, street_name, list_price, listingstatus
FROM tiered WHERE tier = 'street' OR street_number = wanted_number
QUALIFY row_number() OVER (PARTITION BY wanted_number ORDER BY id) <= if(tier = 'exact', 1, 5)
"""

STREET_OR_AGENT = f"""
SELECT id, listing_key, {raw('LIST_AGENT')} AS list_agent, {raw('STREET_NAME')} AS street_name,
    {raw('LIST_PRICE')} AS list_price
FROM listings WHERE street_name ILIKE '%quillon%' OR street_name ILIKE '%wood%' OR list_agent = {FEATURED_AGENT_ID}
"""

PRICE_BAND_LISTINGS = f"""
SELECT 'column' AS band, id, listing_key, {number('listprice')} AS price, listingstatus, streetname, city
FROM listings WHERE price BETWEEN 6000 AND 8000 AND listingstatus = 'ACT'
UNION ALL
SELECT 'document', id, listing_key, {number(top('ListPrice'))} AS price, listingstatus, streetname, city
FROM listings WHERE price BETWEEN 6000 AND 7000
"""

# Table layouts and indexes only affect how much data is scanned, not the query results.
INDEXED_SEARCH_PAGES = SEARCH_LISTINGS_PAGE
LOOKUP_WRITTEN_LISTINGS = LOOKUP_LISTINGS
INDEXED_DOCUMENT_SEARCH = SEARCH_DOCUMENTS

REFRESHED_DOCUMENT_SEARCH = f"""
WITH {REQUESTS_CTE},
puts AS (
    SELECT {top('ListingKey', 'sent')} AS listing_key, arg_max(sent, seq) AS sent FROM requests
    WHERE action = 'listing_put' AND listing_key <> '' GROUP BY 1),
upserted AS (SELECT * REPLACE (coalesce(sent, data) AS data) FROM listings FULL JOIN puts USING (listing_key))
{SEARCH_DOCUMENTS.replace("FROM listings", "FROM upserted")}
"""
