"""DuckDB SQL equivalents of the market queries."""

from hearthline.plans.common_sql import (
    FEATURED_AGENT_ID,
    APPEARANCES_CTE,
    CURRENT_LISTINGS_CTE,
    FOR_SALE_STATUSES,
    category,
    feed,
    parse_positive_number,
    top,
)

_CALENDAR_CTE = """
calendar AS (
    SELECT snapshot_at, row_number() OVER w AS week, lead(snapshot_at) OVER w AS next_at
    FROM (SELECT DISTINCT snapshot_at FROM feed_rows) WINDOW w AS (ORDER BY snapshot_at))"""

_OFFERS_CTE = f"""{APPEARANCES_CTE}, {_CALENDAR_CTE},
offers AS MATERIALIZED (
    SELECT list_no, snapshot_at, week, next_at, trim(list_price, ' ') AS list_price, trim(status, ' ') AS status
    FROM appearances JOIN calendar USING (snapshot_at))"""

LISTING_VERSION_HISTORY = f"""
WITH {_OFFERS_CTE},
islands AS (
    SELECT *, week - row_number() OVER (PARTITION BY list_no, list_price, status ORDER BY week) AS island FROM offers),
runs AS (
    SELECT list_no, list_price, status, min(snapshot_at) AS valid_from, last(next_at ORDER BY week) AS valid_to
    FROM islands GROUP BY list_no, list_price, status, island)
SELECT list_no, (row_number() OVER (PARTITION BY list_no ORDER BY valid_from))::INT AS version,
    list_price, status, valid_from, valid_to,
    CASE WHEN EXISTS (FROM offers o WHERE o.list_no = runs.list_no AND snapshot_at = valid_to) THEN 'changed'
        WHEN valid_to IS NOT NULL THEN 'vanished' END AS ended_by
FROM runs
"""

SNAPSHOT_CHURN = f"""
WITH {_OFFERS_CTE},
moves AS (
    SELECT coalesce(n.week, p.week + 1) AS week, CASE
        WHEN n.list_no IS NULL THEN 'vanished'
        WHEN NOT EXISTS (FROM offers e WHERE e.list_no = n.list_no AND e.week < n.week) THEN 'first_seen'
        WHEN p.list_no IS NULL THEN 'returned'
        WHEN n.list_price IS DISTINCT FROM p.list_price OR n.status IS DISTINCT FROM p.status THEN 'changed'
        ELSE 'unchanged' END AS kind
    FROM offers n FULL JOIN offers p ON p.list_no = n.list_no AND p.week + 1 = n.week)
SELECT snapshot_at, count(*) FILTER (kind <> 'vanished') AS present,
    count(*) FILTER (kind = 'first_seen') AS first_seen, count(*) FILTER (kind = 'returned') AS returned,
    count(*) FILTER (kind = 'changed') AS changed, count(*) FILTER (kind = 'unchanged') AS unchanged,
    count(*) FILTER (kind = 'vanished') AS vanished
FROM calendar LEFT JOIN moves USING (week) GROUP BY snapshot_at
"""

TIME_ON_MARKET = f"""
WITH {APPEARANCES_CTE}, {_CALENDAR_CTE},
seen AS (SELECT *, {parse_positive_number('list_price')} AS price FROM appearances JOIN calendar USING (snapshot_at)),
lives AS (
    SELECT last(town_num ORDER BY week) AS town_num, last(property_type ORDER BY week) AS property_type,
        (epoch_us(last(next_at ORDER BY week)) - epoch_us(min(snapshot_at))) / 86400e6 AS days,
        last(price ORDER BY week) < first(price ORDER BY week) AS cheaper
    FROM seen GROUP BY list_no)
SELECT town_num, property_type, count(*) AS listings, count(days) AS gone, avg(days) AS mean_days,
    count(*) FILTER (cheaper) AS reduced
FROM lives GROUP BY ALL
"""

STREAM_PRICE_CHANGES = f"""
WITH {APPEARANCES_CTE},
priced AS (SELECT list_no, snapshot_at, {parse_positive_number('list_price')} AS price FROM appearances WHERE price IS NOT NULL)
SELECT list_no, snapshot_at, lag(snapshot_at) OVER w AS previous_at, lag(price) OVER w AS old_price, price AS new_price,
    (price - old_price)::DOUBLE / old_price::DOUBLE AS change_ratio
FROM priced WINDOW w AS (PARTITION BY list_no ORDER BY snapshot_at) QUALIFY price <> old_price
"""

TOWN_MARKET_SUMMARY = f"""
WITH {CURRENT_LISTINGS_CTE},
stock AS (
    SELECT city, {category('listingstatus')} AS category, {parse_positive_number('listprice')} AS price,
        {parse_positive_number('livingarea')} AS area
    FROM current_listings WHERE listing_key NOT LIKE 'TEST%')
SELECT city, category, count(*) AS listings, count(price) AS priced, min(price) AS min_price, max(price) AS max_price,
    median(price::DOUBLE) AS median_price,
    (sum(price) FILTER (area IS NOT NULL))::DOUBLE / (sum(area) FILTER (price IS NOT NULL))::DOUBLE AS price_per_sqft
FROM stock GROUP BY ALL
"""

RESOLVE_TOWN_NAMES = """
WITH names AS (
    SELECT town_num, upper(trim(city, ' ')) AS name, count(DISTINCT row_id) AS votes
    FROM feed_rows WHERE town_num <> '' AND name <> '' GROUP BY town_num, name
    QUALIFY row_number() OVER (PARTITION BY town_num ORDER BY votes DESC, name) = 1)
SELECT id, city, coalesce(name, upper(trim(city, ' '))) AS town_name, coalesce(votes, 0) AS votes,
    name IS NOT NULL AS resolved
FROM listings LEFT JOIN names ON town_num = city
"""


def _parse_coordinate(key: str) -> str:
    text = feed(key)
    return f"CASE WHEN regexp_full_match({text}, ' *-?[0-9]+([.][0-9]+)? *') THEN try_cast({text} AS DOUBLE) END"


_SPATIAL_JOIN_CTE = f"""{CURRENT_LISTINGS_CTE},
points AS MATERIALIZED (
    SELECT id, {_parse_coordinate('LONGITUDE')} AS x, {_parse_coordinate('LATITUDE')} AS y FROM current_listings),
areas AS (SELECT id AS neighborhood_id, CASE WHEN json_valid(geojson) THEN geojson END AS shape FROM crm_neighborhoods),
shapes AS (
    SELECT neighborhood_id, CASE {top('type', 'shape')}
        WHEN 'Polygon' THEN [try_cast(json_extract(shape, '$.coordinates') AS DOUBLE[][][])]
        WHEN 'MultiPolygon' THEN try_cast(json_extract(shape, '$.coordinates') AS DOUBLE[][][][]) END AS parts
    FROM areas),
polygons AS (SELECT neighborhood_id, generate_subscripts(parts, 1) AS part, unnest(parts) AS outlines FROM shapes),
rings AS (
    SELECT neighborhood_id, part, generate_subscripts(outlines, 1) AS ring, unnest(outlines) AS line FROM polygons),
edges AS MATERIALIZED (
    SELECT neighborhood_id, part, ring, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (SELECT *, unnest(line) AS a, unnest(line[2:] || line[:1]) AS b FROM rings)),
enclosing AS (
    SELECT id, neighborhood_id, part, ring FROM points JOIN edges ON y >= least(y1, y2) AND y < greatest(y1, y2)
    WHERE x < x1 + (y - y1) * (x2 - x1) / (y2 - y1) GROUP BY ALL HAVING count(*) % 2 = 1),
placed AS (
    SELECT DISTINCT id, neighborhood_id FROM enclosing GROUP BY id, neighborhood_id, part HAVING max(ring) = 1)"""

LISTINGS_IN_NEIGHBORHOODS = f"""
WITH {_SPATIAL_JOIN_CTE}
SELECT listing_key, neighborhood_id, name, listingstatus, listprice
FROM placed JOIN listings l ON l.id = placed.id JOIN crm_neighborhoods n ON n.id = neighborhood_id
"""

CONTACT_LISTING_SUGGESTIONS = f"""
WITH {_SPATIAL_JOIN_CTE},
for_sale AS (
    SELECT id, listing_key, updated_at, coalesce({feed('LIST_AGENT')} = {FEATURED_AGENT_ID}, false) AS pinned
    FROM listings WHERE listingstatus IN {FOR_SALE_STATUSES}),
candidates AS (
    SELECT contact_id, id, coalesce(bool_or(is_primary), false) AS in_primary
    FROM crm_contact_neighborhoods JOIN placed USING (neighborhood_id)
    WHERE contact_id IN (SELECT c.id FROM crm_contacts c) GROUP BY contact_id, id)
SELECT contact_id,
    (row_number() OVER (
        PARTITION BY contact_id ORDER BY in_primary DESC, pinned DESC, updated_at DESC, id))::INT AS position,
    listing_key, in_primary
FROM candidates JOIN for_sale USING (id) QUALIFY position <= 6
"""

COMPARABLE_SALES = f"""
WITH {CURRENT_LISTINGS_CTE},
placed AS (
    SELECT id, listing_key, listingstatus, {parse_positive_number('listprice')} AS price, {feed('PROPERTY_TYPE')} AS kind,
        try_cast({feed('LATITUDE')} AS DOUBLE) AS lat, try_cast({feed('LONGITUDE')} AS DOUBLE) AS lon
    FROM current_listings
    WHERE regexp_full_match({feed('LATITUDE')} || '|' || {feed('LONGITUDE')} || '|', '(-?[0-9]+([.][0-9]+)?[|]){{2}}')
        AND kind <> '' AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)),
pairs AS (
    SELECT s.listing_key, c.id, c.listing_key AS comparable_key, c.price AS comparable_price,
        round(2 * 6371000 * asin(sqrt(least(1, sin(radians(c.lat - s.lat) / 2) ** 2
            + cos(radians(s.lat)) * cos(radians(c.lat)) * sin(radians(c.lon - s.lon) / 2) ** 2))))::INT AS distance_m
    FROM placed s JOIN placed c USING (kind)
    WHERE s.listingstatus IN {FOR_SALE_STATUSES} AND c.listingstatus = 'SOLD' AND c.price IS NOT NULL)
SELECT listing_key, (row_number() OVER (PARTITION BY listing_key ORDER BY distance_m, id))::INT AS position,
    comparable_key, comparable_price, distance_m
FROM pairs WHERE distance_m <= 5000 QUALIFY position <= 5
"""
