"""DuckDB reference SQL for the queries in ``queries.warehouse``."""

from parcelspark.plans.report import REPORT_COLUMNS
from parcelspark.queries.common_sql import (
    FEED_BATCH,
    RUN_TIME,
    amenity_counts,
    any_column_differs,
    differing_columns,
    with_area_key,
    latest_valid_rows,
    join_areas_and_offices,
    with_amenity_counts,
    with_audit_timestamps,
    trimmed,
    typed_rows,
    with_gps,
)
from parcelspark.queries.feeds_sql import BUILDING_VALUES, coverage, upserted
from parcelspark.queries.geocoding_sql import (
    with_forward_geocoding,
    with_reverse_geocoding,
)
from parcelspark.schemas import (
    AREAS,
    BUILDINGS,
    DATASET_HEADERS,
    OFFICES,
    REGISTRY_HEADERS,
    SOURCE_COLUMNS,
    SOURCE_VALUE_COLUMNS,
    Table,
)

_REPORT_SELECT_LIST = ", ".join(REPORT_COLUMNS)
_CP1250_CODE_POINTS = list(
    map(ord, bytes(range(256)).decode("cp1250", errors="replace"))
)
_CP1250_TEXT = f"""array_to_string([
    chr({_CP1250_CODE_POINTS}[('0x' || code)::INT + 1])
    FOR code IN regexp_extract_all(hex(content), '..')
], '')"""


def _csv_records(files: str, text_expr: str, newline_chars: str) -> str:
    """Build SQL to parse each CSV record into ``fields``; the header has ``record_no`` 0."""
    return f"""(
        SELECT * EXCLUDE (record), [
            nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(record || ';', '((?:"[^"]*")+|[^;]*);', 1)
        ] AS fields
        FROM (
            SELECT * EXCLUDE (records), unnest(records) AS record,
                generate_subscripts(records, 1) - 1 AS record_no
            FROM (
                SELECT * EXCLUDE (content),
                    regexp_extract_all({text_expr}, '(?:"[^"]*"|[^"{newline_chars}])+') AS records
                FROM {files}
            )
        )
    )"""


def _registry_entries(table: Table, by_header: bool) -> str:
    """Build SQL to read all registry versions by header name, or the latest by column position."""
    headers = REGISTRY_HEADERS[table.name]
    files = f"SELECT * FROM registry_files WHERE registry = '{table.name}'"
    if by_header:
        header_record = "first(fields) OVER (PARTITION BY file_id ORDER BY record_no)"
        header_names = f"[{trimmed('f', tokens=())} FOR f IN {header_record}]"
    else:
        files = f"{files} ORDER BY file_id DESC LIMIT 1"
        header_names = list(headers)
    column_mapping = {header: name for header, name in headers.items() if name}
    select_list = ", ".join(
        f"fields[list_position(names, '{h}')] AS {column_mapping[h]}"
        for h in column_mapping
    )
    staged = f"""(
        SELECT file_id, record_no, {select_list}
        FROM (SELECT *, {header_names} AS names FROM {_csv_records(f"({files})", _CP1250_TEXT, r"\n")})
        WHERE record_no > 0 AND len(fields) = len(names) AND list_has_all(names, {list(column_mapping)})
    )"""
    return f"""(
        SELECT DISTINCT ON (file_id, {table.key[0]}) file_id, {", ".join(table.columns)}
        FROM {typed_rows(staged, table.fields, tokens=[""])} WHERE valid ORDER BY record_no DESC
    )"""


def _registry_changes(table: Table, load_sql: str) -> str:
    (key_column,) = table.key
    return f"""
        SELECT '{table.name}' AS registry, {key_column} AS code,
            CASE WHEN s.{key_column} IS NULL THEN 'added' WHEN n.{key_column} IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
            if(change_type = 'changed', {differing_columns("s", "n", table.columns)}, NULL)
                AS changed_columns
        FROM {table.name} s FULL JOIN ({load_sql}) n USING ({key_column})
        WHERE {any_column_differs("s", "n", table.columns)}
    """


def _office_lists(areas: str, alias: str) -> str:
    return f"""(
        SELECT id, dataset,
            coalesce(array_to_string(list_sort(list_distinct(list(assigned_code))), ','), '')
                AS {alias}
        FROM {join_areas_and_offices(areas=areas)} GROUP BY id, dataset
    )"""


def _reloaded(target: str) -> str:
    return f"""(
        WITH batch AS {latest_valid_rows(f"({READ_BUILDING_CSV})", "file_id, record_no")}
        SELECT {", ".join(BUILDINGS.columns)} FROM (
            SELECT * FROM {target} ANTI JOIN batch USING (id, dataset)
            UNION ALL BY NAME
            SELECT *, {RUN_TIME} AS created_at, {RUN_TIME} AS updated_at FROM batch
        )
    )"""


def _transformed(source: str) -> str:
    return f"""(
        WITH parsed AS (
            SELECT * EXCLUDE (y, x) REPLACE (
                coalesce(lat, y) AS lat, if(lat IS NULL AND y IS NOT NULL, x, lon) AS lon
            )
            FROM {with_gps(source, "y", "x")}
        ),
        filled AS (
            SELECT b.* REPLACE (coalesce(amenity_count, n) AS amenity_count)
            FROM parsed b LEFT JOIN {amenity_counts("parsed")} USING (id, dataset)
        )
        SELECT * FROM {with_audit_timestamps("filled", ["lat", "lon", "amenity_count"], source)}
    )"""


def _files_to_report(target: str) -> str:
    return f"""
        WITH new_offices AS ({LOAD_OFFICES}), new_areas AS ({LOAD_AREAS}),
            loaded AS {_reloaded(target)}
        SELECT {_REPORT_SELECT_LIST} FROM {join_areas_and_offices(_transformed("loaded"), "new_areas", "new_offices")}
    """


def _report_metrics(stage: int, *tables: str, exact: bool = False) -> str:
    return f"""
        SELECT {stage} AS stage, dataset, count(*) AS total, sum(flag_no_gps)::BIGINT AS no_gps,
            sum(flag_no_street)::BIGINT AS no_street, sum(flag_no_area)::BIGINT AS no_area,
            count(geocode_match) AS n_geocoded,
            count(*) FILTER (updated_at = {RUN_TIME}) AS n_updated,
            coalesce(sum(amenity_count), 0)::BIGINT AS amenity_total
        FROM {join_areas_and_offices(*tables, exact=exact)} GROUP BY dataset
    """


LOAD_OFFICES = (
    f"SELECT * EXCLUDE (file_id) FROM {_registry_entries(OFFICES, by_header=False)}"
)

LOAD_AREAS = (
    f"SELECT * EXCLUDE (file_id) FROM {_registry_entries(AREAS, by_header=False)}"
)

READ_AREA_EDITIONS = f"SELECT * FROM {_registry_entries(AREAS, by_header=True)}"

REGISTRY_CHANGES = f"""
{_registry_changes(OFFICES, LOAD_OFFICES)} UNION ALL {_registry_changes(AREAS, LOAD_AREAS)}
"""

REGISTRY_CHANGE_IMPACT = f"""
WITH new_areas AS ({LOAD_AREAS})
SELECT * FROM {_office_lists("areas", "old_offices")}
JOIN {_office_lists("new_areas", "new_offices")} USING (id, dataset)
WHERE old_offices <> new_offices
"""

_LAYOUTS = " ".join(
    f"WHEN '{dataset}' THEN {list(headers.values())}"
    for dataset, headers in DATASET_HEADERS.items()
)
_CSV_FIELDS = ", ".join(
    f"if(well_formed, fields[list_position(CASE dataset {_LAYOUTS} END, '{name}')], NULL) AS {name}"
    for name in SOURCE_COLUMNS
)
READ_BUILDING_CSV = f"""
SELECT file_id, record_no, dataset, len(fields) = 15 AS well_formed, {_CSV_FIELDS}
FROM {_csv_records("csv_files", "decode(content)", r"\r\n")} WHERE record_no > 0
"""

LOAD_BUILDINGS_CSV = f"SELECT * FROM {_reloaded('buildings')}"

TRANSFORM_BUILDINGS = f"""
SELECT id, dataset, area_key, lat, lon, amenity_count, updated_at
FROM {with_area_key(_transformed("buildings"))}
"""

REBUILD_WAREHOUSE = _files_to_report("(SELECT * FROM buildings WHERE false)")

REFRESH_WAREHOUSE = _files_to_report("buildings")

FEED_TO_REPORT = f"""
WITH batch AS {FEED_BATCH}, geocoded AS {with_reverse_geocoding(with_forward_geocoding(upserted("batch")))}
SELECT {_REPORT_SELECT_LIST} FROM {join_areas_and_offices(with_audit_timestamps(with_amenity_counts("geocoded"), BUILDING_VALUES))}
"""

MAINTAIN_AREA_KEYS = f"""
WITH new_areas AS ({LOAD_AREAS}), batch AS {FEED_BATCH}, loaded AS {_reloaded("buildings")},
    merged AS {upserted("batch", "loaded")}
SELECT id, dataset, b.area_text, b.area_key AS key_before, a.area_key
FROM {with_area_key("merged")} b JOIN {with_area_key("merged", "new_areas")} a USING (id, dataset)
"""

# SQL cannot open workbooks, so these queries read pre-parsed rows from the ``workbook_rows`` table.
_WORKBOOK_BATCH = with_gps(latest_valid_rows("workbook_rows", "file_id, sheet_row"))

COVERAGE_OF_WORKBOOK_ROWS = coverage(_WORKBOOK_BATCH)

UPSERTED_WORKBOOK_ROWS = f"""
WITH new_areas AS ({LOAD_AREAS}),
delivered AS (SELECT *, NULL AS amenity_count FROM {_WORKBOOK_BATCH}),
batch AS {with_amenity_counts("delivered")}
SELECT * EXCLUDE (known)
FROM {with_area_key(with_audit_timestamps(upserted("batch"), BUILDING_VALUES), "new_areas", exact=True)}
"""

ROUTES_COMPARED_WITH_WORKBOOK_ROWS = f"""
WITH c AS {latest_valid_rows(f"({READ_BUILDING_CSV})", "file_id, record_no")}, w AS {_WORKBOOK_BATCH}
SELECT id, dataset, c.file_id AS csv_file_id, w.file_id AS workbook_file_id,
    CASE WHEN w.file_id IS NULL THEN 'csv_only' WHEN c.file_id IS NULL THEN 'workbook_only'
        WHEN {any_column_differs("c", "w", SOURCE_VALUE_COLUMNS)} THEN 'different' ELSE 'equal' END AS status,
    if(status = 'different', {differing_columns("c", "w", SOURCE_VALUE_COLUMNS)}, NULL) AS differing_columns
FROM c FULL JOIN w USING (id, dataset)
"""

_LATER_STAGE_METRICS = [
    _report_metrics(stage, f"after_{stage}", "new_areas", exact=True)
    for stage in range(2, 6)
]
REPORT_FIGURES_WITH_WORKBOOK_ROWS = f"""
WITH new_areas AS ({LOAD_AREAS}), fed AS {FEED_BATCH},
delivered AS (SELECT *, NULL AS amenity_count FROM {_WORKBOOK_BATCH}),
batch AS {with_amenity_counts("delivered")},
after_1 AS {with_audit_timestamps(upserted("fed"), BUILDING_VALUES)},
after_2 AS {with_audit_timestamps(upserted("batch", "after_1"), BUILDING_VALUES, "after_1")},
after_3 AS {with_audit_timestamps(with_forward_geocoding("after_2"), BUILDING_VALUES, "after_2")},
after_4 AS {with_audit_timestamps(with_reverse_geocoding("after_3"), BUILDING_VALUES, "after_3")},
after_5 AS {with_audit_timestamps(with_amenity_counts("after_4"), BUILDING_VALUES, "after_4")}
{_report_metrics(0, "buildings")} UNION ALL {_report_metrics(1, "after_1")}
UNION ALL {" UNION ALL ".join(_LATER_STAGE_METRICS)}
"""
