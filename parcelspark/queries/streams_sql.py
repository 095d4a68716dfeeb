"""DuckDB reference SQL for the queries in ``queries.streams``."""

from parcelspark.queries.common_sql import (
    CLEAN_FEEDS,
    FEED_BATCH,
    FEEDS,
    QUERY_TEXT,
    amenity_counts,
    join_areas_and_offices,
    located_buildings,
    typed_rows,
    within_radius,
)
from parcelspark.queries.feeds_sql import UPSERT_BUILDINGS
from parcelspark.queries.geocoding_sql import HITS, PARSE_FORWARD_RESPONSES
from parcelspark.queries.proximity_sql import with_updated_positions
from parcelspark.queries.warehouse_sql import READ_BUILDING_CSV
from parcelspark.schemas import SOURCE_COLUMNS

STREAM_UPSERT_BUILDINGS = f"SELECT * EXCLUDE (updated_at) FROM ({UPSERT_BUILDINGS})"

STREAM_CSV_INGEST = f"""
SELECT file_id, dataset, count(record_no) AS n_records,
    count(*) FILTER (NOT well_formed) AS n_malformed,
    count(*) FILTER (well_formed AND NOT valid) AS n_invalid, count(*) FILTER (valid) AS n_accepted
FROM csv_files LEFT JOIN {typed_rows(f"({READ_BUILDING_CSV})")} USING (file_id, dataset)
GROUP BY file_id, dataset
"""

STREAM_DROP_REPEATS = f"""
SELECT DISTINCT dataset, exported_at, {", ".join(SOURCE_COLUMNS)} FROM {FEEDS}
"""

STREAM_DAILY_QUALITY = f"""
SELECT dataset, (exported_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_rows,
    count(*) FILTER (NOT valid) AS n_invalid, count(*) - count(lat) AS n_no_gps,
    count(*) - count(street) AS n_no_street
FROM {CLEAN_FEEDS} WHERE exported_at IS NOT NULL GROUP BY ALL
"""

STREAM_GEOCODER_HEALTH = f"""
SELECT direction, to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start,
    count(*) AS n_requests, count(*) FILTER (http_status IS NULL OR http_status >= 400) AS n_errors,
    count(*) FILTER (hit) AS n_hits, count(*) FILTER (http_status < 400 AND NOT hit) AS n_misses,
    avg(hit::INT) AS hit_rate
FROM (SELECT DISTINCT *, response_id IN {HITS} AS hit FROM geocode_responses) GROUP BY ALL
"""

STREAM_OFFICE_ROUTING = f"""
SELECT dataset, row_id, id, area_key, area_code, office_code, office_email
FROM {join_areas_and_offices(CLEAN_FEEDS)}
"""

STREAM_NEW_HOUSE_COUNTS = f"""
WITH h AS (SELECT * FROM {CLEAN_FEEDS} WHERE dataset = 'apartment')
SELECT row_id, id, lat, lon, if(lat IS NULL, NULL, coalesce(n, 0)) AS amenity_count
FROM h LEFT JOIN (
    SELECT row_id, count(*) AS n FROM h JOIN {located_buildings("amenity")} a ON {within_radius("h", "a")}
    GROUP BY row_id
) USING (row_id)
"""

STREAM_AMENITY_COUNTS = f"""
WITH batch AS (SELECT * FROM {FEED_BATCH} WHERE dataset = 'amenity'), merged AS {with_updated_positions("batch")}
SELECT id, n AS amenity_count FROM {amenity_counts("merged")}
"""

STREAM_GEOCODE_ANSWERS = f"""
SELECT DISTINCT ON (dataset, row_id) dataset, row_id, f.query_text, response_id, r.lat, r.lon
FROM (
    SELECT *, {QUERY_TEXT} AS query_text FROM {CLEAN_FEEDS}
    WHERE exported_at IS NOT NULL AND lat IS NULL AND (street IS NOT NULL OR town IS NOT NULL)
) f
LEFT JOIN (
    SELECT p.*, query_text, requested_at
    FROM ({PARSE_FORWARD_RESPONSES}) p JOIN geocode_responses USING (response_id) WHERE hit
) r ON r.query_text = f.query_text
    AND requested_at BETWEEN exported_at AND exported_at + INTERVAL 24 HOURS
ORDER BY requested_at, response_id
"""
