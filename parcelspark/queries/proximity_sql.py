"""DuckDB reference SQL for the queries in ``queries.proximity``."""

from parcelspark.queries.common_sql import (
    FEED_BATCH,
    HAS_COORDINATES,
    RUN_TIME,
    amenity_counts,
    czech,
    distance_km,
    located_buildings,
    within_radius,
)

_BUILDINGS_WITH_COUNTS = f"buildings LEFT JOIN {amenity_counts()} USING (id, dataset)"


def with_updated_positions(updates: str) -> str:
    """Build SQL for the keys and coordinates of all buildings after upserting ``updates``."""
    return f"""(
        SELECT id, dataset, lat, lon FROM buildings ANTI JOIN {updates} USING (id, dataset)
        UNION ALL SELECT id, dataset, lat, lon FROM {updates}
    )"""


def count_changes(snapshot: str) -> str:
    """Build SQL for houses whose amenity count differs between ``buildings`` and ``snapshot``."""
    return f"""(
        SELECT id, old.n AS count_before, new.n AS count_after
        FROM {amenity_counts()} old FULL JOIN {amenity_counts(snapshot)} new USING (id)
        WHERE old.n IS DISTINCT FROM new.n
    )"""


AMENITIES_WITHIN_7KM = (
    f"SELECT id, dataset, n AS amenity_count FROM {_BUILDINGS_WITH_COUNTS}"
)

HOUSE_AMENITY_PAIRS = f"""
SELECT h.id AS house_id, a.id AS amenity_id, {distance_km("h", "a")} AS distance_km
FROM {located_buildings("apartment")} h JOIN {located_buildings("amenity")} a ON {within_radius("h", "a")}
"""

NEAREST_AMENITIES = f"""
SELECT h.id AS house_id,
    (row_number() OVER (PARTITION BY h.id ORDER BY {distance_km("h", "a")}, a.id))::INT AS rank,
    a.id AS amenity_id, a.building_use, {distance_km("h", "a")} AS distance_km
FROM {located_buildings("apartment")} h, {located_buildings("amenity")} a
QUALIFY row_number() OVER (PARTITION BY h.id ORDER BY {distance_km("h", "a")}, a.id) <= 3
"""

NEARBY_AMENITY_PROFILE = f"""
SELECT h.id, count(*) FILTER (distance_km <= 1) AS n_1km,
    count(*) FILTER (distance_km <= 3) AS n_3km, count(distance_km) AS n_7km,
    count(DISTINCT {czech("a.building_use")})
        + max((a.building_use IS NULL)::INT) FILTER (a.id IS NOT NULL) AS diversity
FROM {located_buildings("apartment")} h
LEFT JOIN ({HOUSE_AMENITY_PAIRS}) ON house_id = h.id
LEFT JOIN {located_buildings("amenity")} a ON a.id = amenity_id
GROUP BY h.id
"""

AMENITY_CATCHMENTS = f"""
SELECT id, count(house_id) AS n_served, count(*) FILTER (choices = 1) AS n_dependent
FROM {located_buildings("amenity")} LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY house_id) AS choices FROM ({HOUSE_AMENITY_PAIRS})
) ON amenity_id = id
GROUP BY id
"""

AMENITY_COUNT_HISTOGRAM = f"""
SELECT n AS amenity_count, count(*) AS houses, row_number() OVER (ORDER BY n) <= 10 AS lowest_ten
FROM {amenity_counts()} GROUP BY n
"""

LEAST_SERVED_HOUSES = f"""
SELECT id, district, (row_number() OVER (PARTITION BY district ORDER BY n, id))::INT AS rank,
    n AS amenity_count, avg(n) OVER (PARTITION BY district) AS district_mean
FROM {_BUILDINGS_WITH_COUNTS} WHERE n IS NOT NULL QUALIFY rank <= 10
"""

OWNER_PORTFOLIOS = f"""
SELECT subject_id, count(*) AS houses, count(DISTINCT district) AS n_districts,
    count(n) AS n_located, count(*) FILTER (n = 0) AS n_unserved, avg(n) AS mean_count
FROM {_BUILDINGS_WITH_COUNTS} WHERE dataset = 'apartment' AND subject_id IS NOT NULL GROUP BY subject_id
"""

MAP_POINTS = f"""
SELECT id, dataset, region, district, borough, lat, lon, n AS bubble_size
FROM {_BUILDINGS_WITH_COUNTS} WHERE {HAS_COORDINATES}
"""

RECOUNT_STALE_HOUSES = f"""
SELECT id, dataset, buildings.amenity_count AS old_count, n AS amenity_count,
    if(n IS DISTINCT FROM old_count, {RUN_TIME}, updated_at) AS updated_at
FROM {_BUILDINGS_WITH_COUNTS}
"""

INCREMENTAL_RECOUNT = f"""
WITH batch AS {FEED_BATCH}, merged AS {with_updated_positions("batch")}
SELECT *, id IN (SELECT id FROM batch WHERE dataset = 'apartment') AS delivered
FROM {count_changes("merged")}
"""
