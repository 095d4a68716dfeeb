"""DuckDB reference SQL for the queries in ``queries.reporting``."""

from parcelspark.plans.report import REPORT_COLUMNS
from parcelspark.queries.common_sql import (
    FEED_BATCH,
    HAS_COORDINATES,
    SAME_NAME,
    amenity_counts,
    czech,
    distance_km,
    join_areas_and_offices,
    normalize_text,
    located_buildings,
    within_radius,
)

_CONTACT_COLUMNS = "office_name, office_phone, office_email, office_address"
_LEVELS = {
    "all": "NULL::VARCHAR AS region, NULL::VARCHAR AS district, NULL::VARCHAR AS borough",
    "region": "region, NULL, NULL",
    "district": "region, district, NULL",
    "borough": "region, district, borough",
}
_BUILDINGS_BY_LEVEL = " UNION ALL ".join(
    f"SELECT '{level}' AS level, {columns}, dataset, building_use FROM buildings"
    for level, columns in _LEVELS.items()
)

HOUSE_OFFICE_AMENITIES = f"""
WITH batch AS {FEED_BATCH}
SELECT id, street, town, lat, lon, area_key, area_code, office_code, office_name, office_phone,
    office_email, n AS amenity_count
FROM {join_areas_and_offices("batch")} LEFT JOIN {amenity_counts("batch")} USING (id, dataset)
WHERE dataset = 'apartment'
"""

PROPERTY_REPORT = f"SELECT {', '.join(REPORT_COLUMNS)} FROM {join_areas_and_offices()}"

_SLICES = {
    "regions": f"{czech('region')} IN ('brelavsky', 'Zabrunsky')",
    "districts": f"""{czech("region")} = 'mesto velmora'
        AND {czech("district")} IN ('velmora 2', 'velmora 5')""",
    "borough": f"{czech('district')} = 'velmora 2' AND {czech('borough')} = 'oRemin'",
}
REPORT_SLICE = f"WITH report AS {join_areas_and_offices()}" + "UNION ALL".join(f"""
    SELECT '{name}' AS slice_name, id, dataset, area_code, region, district, borough, street, town,
        postcode, {_CONTACT_COLUMNS}, flag_no_gps, flag_no_street, flag_no_area
    FROM report WHERE {condition}
    """ for name, condition in _SLICES.items())

BI_CONTACT_LIST = f"""
SELECT id, dataset, region, district, borough, street, town, postcode, area_code, {_CONTACT_COLUMNS}
FROM {join_areas_and_offices(on=SAME_NAME)}
"""

MAP_GRID = f"""
SELECT cells_per_degree, floor(lat * cells_per_degree)::INT AS cell_y,
    floor(lon * cells_per_degree)::INT AS cell_x,
    count(*) FILTER (dataset = 'apartment') AS houses,
    count(*) FILTER (dataset = 'amenity') AS amenities, avg(lat) AS mean_lat, avg(lon) AS mean_lon
FROM (SELECT *, unnest([1, 10, 100]) AS cells_per_degree FROM buildings WHERE {HAS_COORDINATES})
GROUP BY ALL
"""

SERVICE_INDEX = f"""
SELECT level, region, district, borough, count(*) FILTER (dataset = 'amenity') AS amenities,
    count(*) FILTER (dataset = 'apartment') AS houses,
    nullif(amenities, 0) / nullif(houses, 0) AS service_index
FROM ({_BUILDINGS_BY_LEVEL}) GROUP BY level, region, district, borough
"""

AMENITY_DIVERSITY = f"""
SELECT level, region, district, borough,
    count(DISTINCT {czech("building_use")}) FILTER (dataset = 'amenity')
        + max((building_use IS NULL)::INT) FILTER (dataset = 'amenity') AS diversity
FROM ({_BUILDINGS_BY_LEVEL}) GROUP BY level, region, district, borough
"""

QUALITY_SUMMARY = f"""
SELECT dataset, count(*) AS total, count(*) - count(lat) AS no_gps,
    count(*) - count(street) AS no_street, count(*) - count(area_code) AS no_area
FROM {join_areas_and_offices()} GROUP BY dataset
"""

TABLE_COUNTS = """
SELECT 'offices' AS item, count(*) AS n_rows FROM offices
UNION ALL SELECT 'areas', count(*) FROM areas
UNION ALL SELECT 'amenity', count(*) FROM buildings WHERE dataset = 'amenity'
UNION ALL SELECT 'apartment', count(*) FROM buildings WHERE dataset = 'apartment'
"""

COORDINATE_OUTLIERS = f"""
SELECT id, dataset, b.lat, b.lon, c.lat AS centre_lat, c.lon AS centre_lon,
    {distance_km("c", "b")} AS distance_km
FROM buildings b JOIN (
    SELECT district, town, median(lat::DOUBLE) AS lat, median(lon::DOUBLE) AS lon
    FROM buildings WHERE {HAS_COORDINATES} GROUP BY district, town HAVING count(*) >= 5
) c USING (district, town)
WHERE distance_km > 50
"""

CROSS_DATASET_MATCHES = f"""
SELECT h.id AS house_id, a.id AS amenity_id, {distance_km("h", "a")} AS distance_km
FROM {located_buildings("apartment")} h JOIN {located_buildings("amenity")} a ON {within_radius("h", "a", 0.025)}
WHERE coalesce({normalize_text("h.street")} = {normalize_text("a.street")}, true)
QUALIFY row_number() OVER (PARTITION BY h.id ORDER BY distance_km, a.id) = 1
    AND row_number() OVER (PARTITION BY a.id ORDER BY distance_km, h.id) = 1
"""
