"""DuckDB reference SQL for the queries in ``queries.geocoding``."""

from parcelspark.plans.geocoding import GEOCODED_COLUMNS
from parcelspark.queries.common_sql import (
    HAS_COORDINATES,
    QUERY_TEXT,
    format_each,
    distance_km,
    normalize_text,
    with_audit_timestamps,
    within_radius,
)
from parcelspark.queries.proximity_sql import count_changes
from parcelspark.schemas import ADDRESS_COLUMNS

_LACKS_POSITION = "b.lat IS NULL AND (b.street IS NOT NULL OR b.town IS NOT NULL)"
_LACKS_STREET = "b.lat IS NOT NULL AND b.street IS NULL"
_BUILDING_QUERY_TEXT = "concat_ws(', ', b.street, b.town, b.postcode)"
_PLACES = f"(SELECT * FROM places WHERE {HAS_COORDINATES})"

_DISTINCT_RESPONSES = """(
    SELECT DISTINCT * EXCLUDE (body),
        if(http_status < 400 AND json_valid(body), body, '{}')::JSON -> '$.items[*]' AS items
    FROM geocode_responses
)"""
_ADDRESS_OF_ITEM = """
    item ->> 'name' AS street, item ->> 'location' AS town, item ->> 'zip' AS postcode,
    item ->> 'type' AS geocode_match
"""

PARSE_FORWARD_RESPONSES = f"""
SELECT response_id, hit, if(hit, north, NULL) AS lat, if(hit, east, NULL) AS lon, {_ADDRESS_OF_ITEM}
FROM (
    SELECT response_id,
        try_cast(items[1] ->> '$.position.lat' AS DECIMAL(10, 7)) AS north,
        try_cast(items[1] ->> '$.position.lon' AS DECIMAL(10, 7)) AS east,
        north IS NOT NULL AND east IS NOT NULL AS hit, if(hit, items[1], NULL) AS item
    FROM {_DISTINCT_RESPONSES} WHERE direction = 'forward'
)
"""

PARSE_REVERSE_RESPONSES = f"""
SELECT response_id, hit, {_ADDRESS_OF_ITEM}
FROM (
    SELECT response_id,
        coalesce(list_bool_and([coalesce(json_type(i) = 'OBJECT', false) FOR i IN items]), false)
            AS hit,
        [i FOR i IN items IF (i ->> 'type') = 'regional.address'] AS addresses,
        if(hit, coalesce(addresses[1], items[1]), NULL) AS item
    FROM {_DISTINCT_RESPONSES} WHERE direction = 'reverse'
)
"""

HITS = f"""(
    SELECT response_id FROM ({PARSE_FORWARD_RESPONSES}) WHERE hit
    UNION ALL SELECT response_id FROM ({PARSE_REVERSE_RESPONSES}) WHERE hit
)"""

_LATEST_FORWARD_RESPONSES = f"""(
    SELECT DISTINCT ON (query_text) query_text, p.*
    FROM ({PARSE_FORWARD_RESPONSES}) p JOIN geocode_responses USING (response_id)
    ORDER BY response_id DESC
) r ON r.query_text = if({_LACKS_POSITION}, {_BUILDING_QUERY_TEXT}, NULL)"""

_LATEST_REVERSE_RESPONSES = f"""(
    SELECT DISTINCT ON (lat, lon) lat, lon, p.*
    FROM ({PARSE_REVERSE_RESPONSES}) p JOIN geocode_responses USING (response_id)
    ORDER BY response_id DESC
) r ON r.lat = if({_LACKS_STREET}, b.lat, NULL) AND r.lon = b.lon"""


def with_forward_geocoding(source: str) -> str:
    """Build SQL to apply logged forward geocoding responses without updating audit timestamps."""
    overwrite_exprs = format_each(
        "if(hit IS NULL, b.{0}, r.{0}) AS {0}", ["lat", "lon", "geocode_match"]
    )
    coalesce_exprs = format_each("coalesce(r.{0}, b.{0}) AS {0}", ADDRESS_COLUMNS)
    return f"""(
        SELECT b.* REPLACE (
            {overwrite_exprs}, {coalesce_exprs}, if(hit IS NULL, geocode_method, 'forward') AS geocode_method
        )
        FROM {source} b LEFT JOIN {_LATEST_FORWARD_RESPONSES}
    )"""


def with_reverse_geocoding(source: str) -> str:
    """Build SQL to apply logged reverse geocoding responses without updating audit timestamps."""
    overwrite_exprs = format_each(
        "if(hit IS NULL, b.{0}, r.{0}) AS {0}", [*ADDRESS_COLUMNS, "geocode_match"]
    )
    return f"""(
        SELECT b.* REPLACE ({overwrite_exprs}, if(hit IS NULL, geocode_method, 'reverse') AS geocode_method)
        FROM {source} b LEFT JOIN {_LATEST_REVERSE_RESPONSES}
    )"""


_BACKFILL_COLUMNS = f"id, dataset, {', '.join(GEOCODED_COLUMNS)}, updated_at"

GEOCODE_FORWARD_BACKFILL = f"""
SELECT {_BACKFILL_COLUMNS} FROM {with_audit_timestamps(with_forward_geocoding("buildings"), GEOCODED_COLUMNS)}
"""

GEOCODE_REVERSE_BACKFILL = f"""
SELECT {_BACKFILL_COLUMNS} FROM {with_audit_timestamps(with_reverse_geocoding("buildings"), GEOCODED_COLUMNS)}
"""

GEOCODE_REVERSE_KEEP_ADDRESS = f"""
WITH kept AS (
    SELECT f.* REPLACE ({format_each("coalesce(f.{0}, b.{0}) AS {0}", ADDRESS_COLUMNS)})
    FROM {with_reverse_geocoding("buildings")} f JOIN buildings b USING (id, dataset)
)
SELECT {_BACKFILL_COLUMNS} FROM {with_audit_timestamps("kept", GEOCODED_COLUMNS)}
"""

_OUTCOME = "CASE hit WHEN true THEN 'hit' WHEN false THEN 'miss' ELSE 'unanswered' END AS outcome"
GEOCODE_BACKFILL_RESUME = f"""
SELECT id, dataset, 'forward' AS direction, response_id, {_OUTCOME}
FROM buildings b LEFT JOIN {_LATEST_FORWARD_RESPONSES} WHERE {_LACKS_POSITION}
UNION ALL
SELECT id, dataset, 'reverse', response_id, {_OUTCOME}
FROM {with_forward_geocoding("buildings")} b LEFT JOIN {_LATEST_REVERSE_RESPONSES} WHERE {_LACKS_STREET}
"""

GEOCODING_COUNT_IMPACT = f"""
WITH geocoded AS {with_forward_geocoding("buildings")} SELECT * FROM {count_changes("geocoded")}
"""

GEOCODE_BACKLOG = f"""
SELECT 'forward' AS direction, id, dataset, {QUERY_TEXT} AS query_text
FROM buildings b WHERE {_LACKS_POSITION}
UNION ALL BY NAME
SELECT 'reverse' AS direction, id, dataset, lat, lon FROM buildings b WHERE {_LACKS_STREET}
"""

GEOCODE_NEXT_BATCH = f"""
SELECT direction,
    (row_number() OVER (PARTITION BY direction ORDER BY id, dataset))::INT AS position,
    id, dataset, query_text, lat, lon
FROM ({GEOCODE_BACKLOG}) QUALIFY position <= if(direction = 'forward', 100, 2000)
"""

GEOCODE_OPEN_REQUESTS = f"""
WITH wanted AS (
    SELECT 'forward' AS direction, {QUERY_TEXT} AS query_text, count(*) AS n_buildings
    FROM buildings b WHERE {_LACKS_POSITION} GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'reverse' AS direction, lat, lon, count(*) AS n_buildings
    FROM buildings b WHERE {_LACKS_STREET} AND lon IS NOT NULL GROUP BY ALL
)
SELECT w.direction, w.query_text, w.lat, w.lon, n_buildings,
    count(DISTINCT response_id) AS n_attempts, max(requested_at) AS last_requested_at
FROM wanted w LEFT JOIN geocode_responses r
    ON r.direction = w.direction
    AND coalesce(w.query_text, w.lat || ' ' || w.lon)
        = if(r.direction = 'forward', r.query_text, r.lat || ' ' || r.lon)
GROUP BY w.direction, w.query_text, w.lat, w.lon, n_buildings
HAVING count(*) FILTER (response_id IN {HITS}) = 0
"""


def _address_join_condition(*columns: str) -> str:
    return format_each(
        f"{normalize_text('b.{0}')} = {normalize_text('p.{0}')}", columns, " AND "
    )


_TIERS = [
    _address_join_condition("street", "town", "postcode"),
    _address_join_condition("street", "town"),
    _address_join_condition("street", "postcode"),
    _address_join_condition("town") + " AND b.street IS NULL",
]
_TIER_MATCHES = " UNION ALL ".join(
    f"SELECT id, dataset, {tier} AS tier, p.* FROM asking b JOIN {_PLACES} p ON {condition}"
    for tier, condition in enumerate(_TIERS, start=1)
)
GAZETTEER_FORWARD = f"""
WITH asking AS (SELECT * FROM buildings b WHERE {_LACKS_POSITION})
SELECT id, dataset, tier, place_id, p.lat, p.lon,
    coalesce(if(tier < 4, trim(p.street, ' '), NULL), b.street) AS street,
    coalesce(trim(p.town, ' '), b.town) AS town,
    coalesce(if(tier < 4, trim(p.postcode, ' '), NULL), b.postcode) AS postcode,
    place_type AS geocode_match
FROM asking b LEFT JOIN (
    SELECT DISTINCT ON (id, dataset) * FROM ({_TIER_MATCHES}) ORDER BY tier, place_id
) p USING (id, dataset)
"""

GAZETTEER_REVERSE = f"""
WITH asking AS (SELECT * FROM buildings b WHERE {_LACKS_STREET})
SELECT id, dataset, place_id, distance_km,
    {format_each("coalesce(trim(p.{0}, ' '), b.{0}) AS {0}", ADDRESS_COLUMNS)},
    place_type AS geocode_match
FROM asking b LEFT JOIN (
    SELECT DISTINCT ON (id, dataset) id, dataset, p.*, {distance_km("b", "p")} AS distance_km
    FROM asking b JOIN places p ON {within_radius("b", "p", 1)}
    ORDER BY place_type IS DISTINCT FROM 'regional.address', distance_km, place_id
) p USING (id, dataset)
"""

ADDRESS_POSITION_CHECK = f"""
SELECT DISTINCT ON (id, dataset) id, dataset, place_id, {distance_km("b", "p")} AS distance_km,
    CASE WHEN distance_km <= 1 THEN 'agrees' WHEN distance_km > 1 THEN 'conflicts'
        ELSE 'not_found' END AS verdict
FROM (SELECT * FROM buildings WHERE {HAS_COORDINATES} AND street IS NOT NULL AND town IS NOT NULL) b
LEFT JOIN {_PLACES} p ON {_address_join_condition("street", "town")}
ORDER BY distance_km, place_id
"""


def _with_trigrams(source: str) -> str:
    return f"""(
        SELECT *, list_distinct([text[i:i + 2] FOR i IN range(1, length(text) - 1)]) AS grams
        FROM (SELECT *, {normalize_text("street")} AS text FROM {source}) WHERE length(text) >= 3
    )"""


SIMILAR_STREET_MATCHES = f"""
WITH missed AS (SELECT * FROM buildings b ANTI JOIN places p ON {_address_join_condition("street", "town")})
SELECT id, dataset, place_id,
    len(list_intersect(b.grams, p.grams)) / len(list_distinct(b.grams || p.grams)) AS similarity
FROM {_with_trigrams("missed")} b JOIN {_with_trigrams("places")} p ON {_address_join_condition("town")}
WHERE similarity >= 0.6
"""
