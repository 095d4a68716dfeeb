"""DuckDB reference queries for ``queries.areas``."""

from parcelspark.queries.common_sql import (
    HAS_COORDINATES,
    SAME_DISTRICT,
    SAME_NAME,
    STRICT_MATCH,
    czech,
    with_area_key,
    distance_km,
    join_areas_and_offices,
    strip_suffix,
    within_radius,
)

RESOLVE_AREA_KEY = f"SELECT id, dataset, area_key, known FROM {with_area_key()}"

AREA_KEY_LONGEST_MATCH = f"""
WITH RECURSIVE tries AS (
    SELECT id, dataset, area_text AS area_key, 0 AS strips FROM buildings
    UNION ALL
    SELECT id, dataset, {strip_suffix("area_key")}, strips + 1 FROM tries WHERE area_key LIKE '%-%'
)
SELECT id, dataset, area_key, strips
FROM buildings LEFT JOIN (
    SELECT * FROM tries b SEMI JOIN areas a ON {SAME_NAME}
    QUALIFY strips = min(strips) OVER (PARTITION BY id, dataset)
) USING (id, dataset)
"""

AREA_NAME_AMBIGUITY = f"""
SELECT min(area_code) AS first_area_code, arg_min(area_name, area_code) AS area_name,
    count(*) AS n_areas, count(*) FILTER (valid_to IS NULL) AS n_active,
    max(in_district) AS max_in_district
FROM (
    SELECT *, {czech("area_name")} AS name,
        count(district) FILTER (valid_to IS NULL)
            OVER (PARTITION BY {czech("area_name")}, {czech("district")}) AS in_district
    FROM areas
)
GROUP BY name
"""

UNMATCHED_AREA_REASONS = f"""
SELECT id, dataset, area_key, b.district,
    CASE
        WHEN area_key IS NULL THEN 'no_text'
        WHEN count(area_code) = 0 THEN 'unknown_name'
        WHEN b.district IS NULL THEN 'no_district'
        WHEN bool_or({SAME_DISTRICT} AND valid_to IS NOT NULL) THEN 'retired'
        WHEN bool_or(a.district IS NULL AND valid_to IS NULL) THEN 'area_without_district'
        ELSE 'other_district'
    END AS reason
FROM {with_area_key()} b LEFT JOIN areas a ON {SAME_NAME}
GROUP BY id, dataset, area_key, b.district
HAVING count(*) FILTER ({STRICT_MATCH}) = 0
"""

_MATCH_RULES = {
    "strict": STRICT_MATCH,
    "name": SAME_NAME,
    "exact_name": "area_name = area_key",
}
AREA_MATCH_RULES_COMPARED = f"WITH b AS {with_area_key()}" + "UNION ALL".join(f"""
    SELECT dataset, '{rule}' AS rule, count(*) FILTER (n = 0) AS n_unmatched,
        count(*) FILTER (n = 1) AS n_single, count(*) FILTER (n > 1) AS n_multiple,
        sum(greatest(n, 1))::BIGINT AS n_report_rows
    FROM (
        SELECT dataset, count(area_code) AS n FROM b LEFT JOIN areas a ON {join_condition} GROUP BY id, dataset
    )
    GROUP BY dataset
    """ for rule, join_condition in _MATCH_RULES.items())

INFER_AREA_FROM_NEIGHBOURS = f"""
WITH located AS (SELECT * FROM {with_area_key()} WHERE {HAS_COORDINATES}),
votes AS (
    SELECT b.id, b.dataset, v.area_key,
        row_number() OVER (PARTITION BY b.id, b.dataset ORDER BY {distance_km("b", "v")}, v.id, v.dataset)
            AS place
    FROM located b JOIN located v ON {within_radius("b", "v")}
    WHERE NOT b.known AND v.known QUALIFY place <= 5
),
winners AS (
    SELECT id, dataset, area_key AS inferred_key, count(*) AS votes,
        sum(count(*)) OVER (PARTITION BY id, dataset) AS voters
    FROM votes GROUP BY id, dataset, area_key
    QUALIFY row_number() OVER (PARTITION BY id, dataset ORDER BY count(*) DESC, min(place)) = 1
)
SELECT id, dataset, inferred_key, coalesce(votes, 0) AS n_votes,
    coalesce(voters, 0)::BIGINT AS n_voters
FROM located LEFT JOIN winners USING (id, dataset) WHERE NOT known
"""

BEST_AREA_MATCH = f"""
WITH active AS (
    SELECT *, count(*) OVER (PARTITION BY {czech("area_name")}) AS namesakes
    FROM areas WHERE valid_to IS NULL
),
choices AS (
    SELECT id, dataset, area_code, office_code,
        CASE WHEN {SAME_DISTRICT} THEN 1 WHEN a.district IS NULL THEN 2 WHEN namesakes = 1 THEN 3
            END AS choice
    FROM {with_area_key()} b JOIN active a ON {SAME_NAME} WHERE choice IS NOT NULL
)
SELECT DISTINCT ON (id, dataset) id, dataset, area_code, office_code,
    ['district', 'no_district', 'unique_name'][choice] AS rule
FROM buildings LEFT JOIN choices USING (id, dataset) ORDER BY choice, area_code
"""

ORPHAN_AREAS = f"""
SELECT area_code, a.area_name, a.office_code, valid_to IS NULL AS active, count(id) AS n_buildings
FROM areas a LEFT JOIN {join_areas_and_offices()} USING (area_code)
WHERE a.office_code NOT IN (SELECT office_code FROM offices)
GROUP BY ALL
"""

OFFICE_WORKLOAD = f"""
SELECT office_code, o.name AS office_name,
    (SELECT count(*) FROM areas a WHERE a.office_code = o.office_code AND a.valid_to IS NULL)
        AS n_areas,
    count(DISTINCT id) FILTER (dataset = 'apartment') AS houses,
    count(DISTINCT id) FILTER (dataset = 'amenity') AS amenities,
    count(DISTINCT (id, dataset)) FILTER (flag_no_gps + flag_no_street > 0) AS n_incomplete
FROM offices o LEFT JOIN {join_areas_and_offices()} USING (office_code)
GROUP BY o.office_code, o.name
"""

OFFICE_HIERARCHY_ROLLUP = f"""
WITH RECURSIVE walk AS (
    SELECT office_code, [office_code] AS chain, parent_code FROM offices
    UNION ALL
    SELECT w.office_code, list_append(chain, p.office_code), p.parent_code
    FROM walk w JOIN offices p ON p.office_code = w.parent_code
    WHERE NOT list_contains(chain, p.office_code)
),
totals AS (
    SELECT chain[-1] AS office_code, count(DISTINCT (id, dataset)) FILTER (len(chain) = 1) AS own,
        count(DISTINCT (id, dataset)) AS total
    FROM walk JOIN {join_areas_and_offices()} USING (office_code) GROUP BY chain[-1]
)
SELECT office_code, (len(chain) - 1)::INT AS depth, chain[-1] AS top_code,
    coalesce(own, 0) AS n_own, coalesce(total, 0) AS n_total
FROM walk LEFT JOIN totals USING (office_code)
QUALIFY len(chain) = max(len(chain)) OVER (PARTITION BY office_code)
"""
