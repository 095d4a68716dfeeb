"""DuckDB reference queries for ``queries.feeds``."""

from parcelspark.queries.common_sql import (
    CLEAN_FEEDS,
    FEED_BATCH,
    FEEDS,
    any_column_differs,
    differing_columns,
    format_each,
    with_area_key,
    with_audit_timestamps,
    trimmed,
)
from parcelspark.schemas import (
    BUILDINGS,
    DATASET_HEADERS,
    GEOCODE_LABELS,
    SOURCE_COLUMNS,
    SOURCE_FIELDS,
    SOURCE_VALUE_COLUMNS,
    AUDIT_COLUMNS,
)

BUILDING_VALUES = [name for name in BUILDINGS.columns if name not in AUDIT_COLUMNS]


def upserted(batch: str, target: str = "buildings") -> str:
    """Build a subquery that upserts a batch into the target, before audit timestamps are set."""
    return f"""(
        SELECT {", ".join(BUILDINGS.columns)} FROM (
            SELECT * FROM {target} ANTI JOIN {batch} USING (id, dataset)
            UNION ALL BY NAME
            SELECT d.*, {", ".join(GEOCODE_LABELS)}
            FROM {batch} d LEFT JOIN {target} USING (id, dataset)
        )
    )"""


def coverage(source: str) -> str:
    return f"""
        SELECT dataset, count(*) AS n_rows, count(lat) AS n_gps,
            count(*) - count(street) AS n_no_street, count(area_key) AS n_keys,
            count(*) FILTER (known) AS n_known, count(*) FILTER (NOT known) AS n_no_area,
            n_gps / n_rows AS gps_rate, n_known / nullif(n_keys, 0) AS match_rate
        FROM {with_area_key(source, exact=True)} GROUP BY dataset
    """


CLEAN_FEED_ROWS = (
    f"SELECT dataset, row_id, {', '.join(SOURCE_COLUMNS)} FROM {CLEAN_FEEDS}"
)

PARSE_GPS = f"""
SELECT dataset, row_id, lat, lon,
    CASE WHEN gps_text IS NULL THEN 'missing' WHEN lat IS NULL THEN 'malformed' ELSE 'parsed' END
        AS status
FROM {CLEAN_FEEDS}
"""

_RULES = [("id", "required", "c.id IS NULL")] + [
    (f.name, "too_long", f"length(c.{f.name}) > {f.width}")
    for f in SOURCE_FIELDS
    if f.width
]
VALIDATE_FEED_ROWS = f"WITH c AS {CLEAN_FEEDS}, r AS {FEEDS}" + " UNION ALL ".join(f"""
    SELECT dataset, row_id, '{name}' AS column_name, '{rule}' AS rule, r.{name} AS raw_value
    FROM c JOIN r USING (dataset, row_id) WHERE {violation_condition}
    """ for name, rule, violation_condition in _RULES)

LATEST_FEED_ROWS = f"""
SELECT id, dataset, row_id, {", ".join(SOURCE_VALUE_COLUMNS)}, lat, lon FROM {FEED_BATCH}
"""

DUPLICATE_FEED_KEYS = f"""
SELECT id, dataset, count(*) AS n_rows, count(DISTINCT ({", ".join(SOURCE_COLUMNS)})) AS n_versions,
    min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM {CLEAN_FEEDS} WHERE id IS NOT NULL
GROUP BY id, dataset HAVING count(*) > 1
"""

FEED_COVERAGE = coverage(CLEAN_FEEDS)

_UNPIVOTED_VALUES = " UNION ALL ".join(
    f"SELECT '{dataset}', '{name}', {trimmed(name)} FROM {dataset}_feed"
    for dataset, headers in DATASET_HEADERS.items()
    for name in headers.values()
)
FEED_COLUMN_PROFILE = f"""
SELECT dataset, column_name, sum(n)::BIGINT AS n_rows,
    sum(if(v IS NULL, n, 0))::BIGINT AS n_missing, count(v) AS n_distinct,
    max(length(v))::INT AS max_length,
    first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
    max(n) FILTER (v IS NOT NULL) AS n_top
FROM (SELECT *, count(*) AS n FROM ({_UNPIVOTED_VALUES}) cells(dataset, column_name, v) GROUP BY ALL)
GROUP BY dataset, column_name
"""

UPSERT_BUILDINGS = f"""
WITH batch AS {FEED_BATCH} SELECT * FROM {with_audit_timestamps(upserted("batch"), BUILDING_VALUES)}
"""

_DIFFERS = any_column_differs("b", "d", [*SOURCE_VALUE_COLUMNS, "lat", "lon"])
MERGE_CHANGE_COUNTS = f"""
SELECT dataset, count(*) FILTER (b.id IS NULL) AS n_inserted,
    count(*) FILTER (b.id = d.id AND {_DIFFERS}) AS n_changed,
    count(*) FILTER (b.id = d.id AND NOT {_DIFFERS}) AS n_unchanged,
    count(*) FILTER (d.id IS NULL) AS n_untouched
FROM buildings b FULL JOIN {FEED_BATCH} d USING (id, dataset) GROUP BY dataset
"""

RELOAD_LOSS_AUDIT = f"WITH d AS {FEED_BATCH}" + format_each(
    """
    SELECT id, dataset, '{0}' AS column_name, if(d.{0} IS NULL, 'erased', 'overwritten') AS effect,
        geocode_method, row_id
    FROM buildings b JOIN d USING (id, dataset)
    WHERE geocode_match IS NOT NULL AND b.{0} IS NOT NULL AND b.{0} IS DISTINCT FROM d.{0}
    """,
    ["lat", "lon", "street", "town", "postcode"],
    "UNION ALL",
)

BUILDING_HISTORY = f"""
WITH exports AS (
    SELECT *, row_number() OVER (PARTITION BY id, dataset ORDER BY exported_at) AS step
    FROM (
        SELECT * FROM {CLEAN_FEEDS} WHERE valid AND exported_at IS NOT NULL
        QUALIFY row_id = max(row_id) OVER (PARTITION BY id, dataset, exported_at)
    )
)
SELECT e.id, e.dataset, (row_number() OVER history)::INT AS version, e.row_id,
    e.exported_at AS valid_from, lead(e.exported_at) OVER history AS valid_to,
    CASE WHEN e.step > 1 THEN {differing_columns("e", "p", SOURCE_VALUE_COLUMNS)} END AS changed_columns
FROM exports e LEFT JOIN exports p ON p.id = e.id AND p.dataset = e.dataset AND p.step = e.step - 1
WHERE e.step = 1 OR {any_column_differs("e", "p", SOURCE_VALUE_COLUMNS)}
WINDOW history AS (PARTITION BY e.id, e.dataset ORDER BY e.step)
"""
