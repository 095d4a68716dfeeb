"""Shared SQL fragments for the DuckDB reference queries used in tests.

They implement the definitions as directly as possible, with brute-force joins and none of the
optimisations in the Spark code. A ``source`` argument is a table name or a parenthesised subquery.
"""

from collections.abc import Iterable, Sequence

from parcelspark.schemas import SOURCE_FIELDS, Field

RUN_TIME = "TIMESTAMP '2025-04-01 00:00:00'"
HAS_COORDINATES = "lat IS NOT NULL AND lon IS NOT NULL"
QUERY_TEXT = "concat_ws(', ', street, town, postcode)"

FEEDS = """(
    SELECT 'amenity' AS dataset, * FROM amenity_feed
    UNION ALL BY NAME
    SELECT 'apartment' AS dataset, * FROM apartment_feed
)"""


def format_each(template: str, names: Iterable[object], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


def any_column_differs(left: str, right: str, columns: Iterable[str]) -> str:
    return (
        "("
        + format_each(f"{left}.{{0}} IS DISTINCT FROM {right}.{{0}}", columns, " OR ")
        + ")"
    )


def differing_columns(left: str, right: str, columns: Iterable[str]) -> str:
    template = f"CASE WHEN {left}.{{0}} IS DISTINCT FROM {right}.{{0}} THEN '{{0}}' END"
    return f"concat_ws(',', {format_each(template, sorted(columns))})"


def trimmed(text: str, tokens: Sequence[str] = ("", "NaN", "NaT")) -> str:
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    text = f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"
    for token in tokens:
        text = f"nullif({text}, '{token}')"
    return text


def typed_rows(
    source: str, fields: Sequence[Field] = SOURCE_FIELDS, **trim_options
) -> str:
    """Build a subquery that trims and casts the source fields and adds a ``valid`` flag."""

    def cast_field(field: Field) -> str:
        name = field.name
        if field.type == "date":
            pattern = r"\d\d?\.\d\d?\.\d{4}"
            value = (
                f"if({name} LIKE '%0000', NULL, try_strptime({name}, '%d.%m.%Y')::DATE)"
            )
        else:
            pattern = r"[+-]?\d+(\.0)?"
            value = f"try_cast(split_part({name}, '.', 1) AS {field.type})"
        return f"if(regexp_full_match({name}, '{pattern}'), {value}, NULL) AS {name}"

    trims = ", ".join(f"{trimmed(f.name, **trim_options)} AS {f.name}" for f in fields)
    casts = ", ".join(cast_field(f) for f in fields if f.type != "string")
    rules = [f"{f.name} IS NOT NULL" for f in fields if f.required]
    rules += [f"coalesce(length({f.name}), 0) <= {f.width}" for f in fields if f.width]
    return f"""(
        SELECT *, {" AND ".join(rules)} AS valid
        FROM (SELECT * REPLACE ({casts}) FROM (SELECT * REPLACE ({trims}) FROM {source}))
    )"""


def with_gps(source: str, lat: str = "lat", lon: str = "lon") -> str:
    """Build a subquery that adds the coordinates parsed from ``gps_text``."""
    pattern = r"'^N ([+-]?\d+(?:\.\d+)?) E ([+-]?\d+(?:\.\d+)?)$'"
    return f"""(
        SELECT * EXCLUDE (north, east),
            CASE WHEN east IS NOT NULL THEN north END AS {lat},
            CASE WHEN north IS NOT NULL THEN east END AS {lon}
        FROM (
            SELECT *,
                try_cast(regexp_extract(gps_text, {pattern}, 1) AS DECIMAL(10, 7)) AS north,
                try_cast(regexp_extract(gps_text, {pattern}, 2) AS DECIMAL(10, 7)) AS east
            FROM {source}
        )
    )"""


def latest_valid_rows(source: str, order_by: str) -> str:
    """Build a subquery that deduplicates a staged delivery to the latest valid row per building."""
    return f"""(
        SELECT * EXCLUDE (valid) FROM {typed_rows(source)} WHERE valid
        QUALIFY row_number() OVER (PARTITION BY id, dataset ORDER BY ({order_by}) DESC) = 1
    )"""


CLEAN_FEEDS = with_gps(typed_rows(FEEDS))
FEED_BATCH = with_gps(latest_valid_rows(FEEDS, "row_id"))


def czech(text: str) -> str:
    return f"rtrim(strip_accents(translate(nfc_normalize(lower({text})), 'čřšž', 'CRSZ')), ' ')"


def normalize_text(text: str) -> str:
    return f"lower(trim({text}, ' '))"


def strip_suffix(text: str) -> str:
    return f"if({text} LIKE '%-%', trim(regexp_extract({text}, '(?s)^(.*)-', 1), ' '), {text})"


def with_area_key(
    source: str = "buildings", areas: str = "areas", exact: bool = False
) -> str:
    """Build a subquery that adds ``area_key`` and a ``known`` flag for keys found in the registry."""
    normalize = str if exact else czech

    def is_known_area(text: str) -> str:
        return f"coalesce({normalize(text)} IN (SELECT {normalize('area_name')} FROM {areas}), false)"

    return f"""(
        SELECT *, {is_known_area("area_key")} AS known
        FROM (
            SELECT * EXCLUDE (once), if({is_known_area("once")}, once, {strip_suffix("once")}) AS area_key
            FROM (SELECT *, {strip_suffix("area_text")} AS once FROM {source})
        )
    )"""


SAME_NAME = f"{czech('a.area_name')} = {czech('b.area_key')}"
SAME_DISTRICT = f"{czech('a.district')} = {czech('b.district')}"
STRICT_MATCH = f"{SAME_NAME} AND {SAME_DISTRICT} AND a.valid_to IS NULL"


def join_areas_and_offices(
    source: str = "buildings",
    areas: str = "areas",
    offices: str = "offices",
    on: str = STRICT_MATCH,
    exact: bool = False,
) -> str:
    """Build a subquery that left-joins areas and their offices and adds data quality flags."""
    return f"""(
        SELECT b.*, a.area_code, a.area_name, a.office_code AS assigned_code, o.office_code,
            o.name AS office_name, o.phone AS office_phone, o.email AS office_email,
            concat_ws(', ',
                nullif(concat_ws(' ', nullif(o.street, ''), nullif(o.house_no, '')), ''),
                nullif(concat_ws(' ', nullif(o.postcode, ''), nullif(o.town, '')), '')
            ) AS office_address,
            (b.lat IS NULL)::INT AS flag_no_gps,
            (b.street IS NULL)::INT AS flag_no_street,
            (a.area_code IS NULL)::INT AS flag_no_area
        FROM {with_area_key(source, areas, exact)} b
        LEFT JOIN {areas} a ON {on}
        LEFT JOIN {offices} o ON o.office_code = a.office_code
    )"""


def distance_km(a: str, b: str, reference_lat: str | None = None) -> str:
    """Build an expression for the planar distance in km, using ``a.lat`` as the default reference latitude."""
    scale = f"cos(radians({reference_lat or f'{a}.lat'}))"
    dy = f"({b}.lat - {a}.lat)::DOUBLE"
    dx = f"({b}.lon - {a}.lon)::DOUBLE * {scale}"
    return f"111.32 * sqrt(({dy}) ** 2 + ({dx}) ** 2)"


def within_radius(
    a: str, b: str, radius_km: float = 7, reference_lat: str | None = None
) -> str:
    lat_filter = f"{b}.lat BETWEEN {a}.lat - {radius_km / 100:.7f} AND {a}.lat + {radius_km / 100:.7f}"
    return f"{lat_filter} AND {distance_km(a, b, reference_lat)} <= {radius_km}"


def located_buildings(dataset: str, source: str = "buildings") -> str:
    return f"(SELECT * FROM {source} WHERE dataset = '{dataset}' AND {HAS_COORDINATES})"


def amenity_counts(source: str = "buildings", radius_km: float = 7) -> str:
    """Build a subquery of ``id``, ``dataset`` and nearby amenity count ``n`` for houses with coordinates."""
    return f"""(
        SELECT id, dataset, coalesce(n, 0) AS n
        FROM {located_buildings("apartment", source)}
        LEFT JOIN (
            SELECT h.id, count(*) AS n
            FROM {located_buildings("apartment", source)} h
            JOIN {located_buildings("amenity", source)} a ON {within_radius("h", "a", radius_km)}
            GROUP BY h.id
        ) USING (id)
    )"""


def with_amenity_counts(source: str) -> str:
    """Build a subquery that recomputes ``amenity_count``."""
    return f"""(
        SELECT b.* REPLACE (n AS amenity_count)
        FROM {source} b LEFT JOIN {amenity_counts(source)} USING (id, dataset)
    )"""


def with_audit_timestamps(
    source: str, columns: Iterable[str], target: str = "buildings"
) -> str:
    """Build a subquery that sets ``created_at`` and ``updated_at`` by comparing source and target rows."""
    return f"""(
        SELECT b.* REPLACE (
            coalesce(s.created_at, {RUN_TIME}) AS created_at,
            if(s.id IS NULL OR {any_column_differs("b", "s", columns)}, {RUN_TIME}, s.updated_at) AS updated_at
        )
        FROM {source} b LEFT JOIN {target} s ON s.id = b.id AND s.dataset = b.dataset
    )"""
