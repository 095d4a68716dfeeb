"""Backfill missing coordinates and addresses from a geocoding service's response log."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    row_number,
    when,
)

from parcelspark.functions.responses import extract_forward, extract_reverse, is_error
from parcelspark.functions.text import geocode_query
from parcelspark.operators.columns import compute_once, union_sources
from parcelspark.operators.joins import lookup_join
from parcelspark.operators.merge import patch_value, update_from
from parcelspark.operators.ranking import get_last_per_key, take_batch
from parcelspark.operators.sizing import Sized
from parcelspark.schemas import (
    ADDRESS_COLUMNS,
    FORWARD,
    BUILDING_KEY,
    POSITION_COLUMNS,
    REVERSE,
)

REQUEST_COLUMNS = ["query_text", *POSITION_COLUMNS]
OUTCOMES = ["hit", "miss", "unanswered"]

# The columns that geocoding may change.
GEOCODED_COLUMNS = [
    *POSITION_COLUMNS,
    *ADDRESS_COLUMNS,
    "geocode_match",
    "geocode_method",
]

# Maximum number of requests per run, because the service is rate-limited.
BATCH_LIMITS = {FORWARD: 100, REVERSE: 2000}


def lacks_position() -> Column:
    """Match rows with a street or town but no latitude. A postcode alone is not enough."""
    return col("lat").isNull() & coalesce("street", "town").isNotNull()


def lacks_street() -> Column:
    """Match rows with a latitude but no street."""
    return col("lat").isNotNull() & col("street").isNull()


def forward_candidates(buildings: DataFrame) -> DataFrame:
    """Return the buildings that need forward geocoding, with their ``query_text``."""
    return buildings.filter(lacks_position()).withColumn(
        "query_text", geocode_query(*ADDRESS_COLUMNS)
    )


def reverse_candidates(buildings: DataFrame) -> DataFrame:
    """Return the buildings that need reverse geocoding."""
    return buildings.filter(lacks_street())


def apply_forward(buildings: DataFrame, results: DataFrame | Sized) -> DataFrame:
    """Apply forward geocoding results. Non-null address fields overwrite the existing values."""
    updates = {name: patch_value(name) for name in (*POSITION_COLUMNS, "geocode_match")}
    updates |= {name: coalesce(patch_value(name), name) for name in ADDRESS_COLUMNS}
    return update_from(
        buildings, results, BUILDING_KEY, {**updates, "geocode_method": lit(FORWARD)}
    )


def apply_reverse(
    buildings: DataFrame, results: DataFrame | Sized, on_null: str = "keep"
) -> DataFrame:
    """Apply reverse geocoding results.

    When a result has a null address field, ``on_null`` controls whether to ``keep`` or
    ``clear`` the existing value.
    """
    if on_null not in ("keep", "clear"):
        raise ValueError(f"on_null must be 'keep' or 'clear', not {on_null!r}")
    updates = {name: patch_value(name) for name in (*ADDRESS_COLUMNS, "geocode_match")}
    if on_null == "keep":
        updates |= {name: coalesce(patch_value(name), name) for name in ADDRESS_COLUMNS}
    return update_from(
        buildings, results, BUILDING_KEY, {**updates, "geocode_method": lit(REVERSE)}
    )


@dataclass(frozen=True)
class Direction:
    """The columns and functions specific to forward or reverse geocoding."""

    name: str
    is_candidate: Callable[[], Column]
    candidates: Callable[[DataFrame], DataFrame]
    request: list[str]
    extract: Callable[[Column], Column]
    answer: list[str]
    apply: Callable[[DataFrame, DataFrame | Sized], DataFrame]


FORWARD_DIRECTION = Direction(
    name=FORWARD,
    is_candidate=lacks_position,
    candidates=forward_candidates,
    request=["query_text"],
    extract=extract_forward,
    answer=[*POSITION_COLUMNS, *ADDRESS_COLUMNS, "geocode_match"],
    apply=apply_forward,
)
REVERSE_DIRECTION = Direction(
    name=REVERSE,
    is_candidate=lacks_street,
    candidates=reverse_candidates,
    request=POSITION_COLUMNS,
    extract=extract_reverse,
    answer=[*ADDRESS_COLUMNS, "geocode_match"],
    apply=partial(apply_reverse, on_null="clear"),
)

# Forward geocoding runs first, because a building it locates may still be missing its street.
DIRECTIONS = (FORWARD_DIRECTION, REVERSE_DIRECTION)


def parse_responses(responses: DataFrame, direction: Direction) -> DataFrame:
    """Parse one direction's responses into a ``hit`` flag and result columns (null on a miss)."""
    filtered = responses.filter(col("direction") == direction.name)
    parsed = compute_once(filtered, {"answer": direction.extract(_successful_body())})
    hit = col("answer").isNotNull().alias("hit")
    return parsed.select(
        "response_id", "requested_at", *direction.request, hit, "answer.*"
    )


def deduplicate_responses(responses: DataFrame, direction: Direction) -> DataFrame:
    """Return the parsed responses with duplicate log entries removed."""
    parsed = parse_responses(responses, direction)
    return parsed.select("response_id", "hit", *direction.answer).distinct()


def with_hit(responses: DataFrame) -> DataFrame:
    """Replace the response body with a ``hit`` flag, for both directions."""
    results = [
        direction.extract(when(col("direction") == direction.name, _successful_body()))
        for direction in DIRECTIONS
    ]
    hit = greatest(*[result.isNotNull() for result in results])
    return responses.withColumn("hit", hit).drop("body")


def build_requests(buildings: DataFrame, direction: Direction) -> DataFrame:
    """Return the building key and request columns for each candidate."""
    return direction.candidates(buildings).select(*BUILDING_KEY, *direction.request)


def latest_answers(responses: DataFrame, direction: Direction) -> DataFrame:
    """Return the latest parsed response for each request, whether a hit or a miss."""
    parsed = parse_responses(responses, direction).drop("requested_at")
    return get_last_per_key(parsed, direction.request, ["response_id"])


def join_responses(
    requests: DataFrame, latest_responses: DataFrame | Sized, direction: Direction
) -> DataFrame:
    """Join the outputs of ``build_requests`` and ``latest_answers`` and add an ``outcome``."""
    outcome = expr(
        "CASE WHEN hit THEN 'hit' WHEN NOT hit THEN 'miss' ELSE 'unanswered' END"
    )
    joined = lookup_join(requests, latest_responses, direction.request)
    return joined.select(
        *BUILDING_KEY, "response_id", outcome.alias("outcome"), *direction.answer
    )


def get_logged_attempts(
    buildings: DataFrame, responses: DataFrame, direction: Direction
) -> DataFrame:
    """Return every candidate with its latest logged response, if any, and its ``outcome``."""
    return join_responses(
        build_requests(buildings, direction),
        latest_answers(responses, direction),
        direction,
    )


def filter_answered(attempts: DataFrame) -> DataFrame:
    """Keep hits and misses. Only these are written back; unanswered candidates stay unchanged."""
    return attempts.filter(col("response_id").isNotNull())


def get_backlog(buildings: DataFrame) -> DataFrame:
    """Return all forward and reverse geocoding candidates with their requests."""
    requests = union_sources(
        *[_requests_with_direction(buildings, direction) for direction in DIRECTIONS]
    )
    return requests.select("direction", *BUILDING_KEY, *REQUEST_COLUMNS)


def get_next_batch(
    buildings: DataFrame, limits: Mapping[str, int] = BATCH_LIMITS
) -> DataFrame:
    """Return the first candidates in key order, up to each direction's batch limit."""
    batches = [
        take_batch(_requests_with_direction(buildings, d), limits[d.name], BUILDING_KEY)
        for d in DIRECTIONS
    ]
    position = row_number().over(Window.partitionBy("direction").orderBy(*BUILDING_KEY))
    return union_sources(*batches).select(
        "direction", position.alias("position"), *BUILDING_KEY, *REQUEST_COLUMNS
    )


def get_unresolved_requests(buildings: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the distinct requests that never had a hit, with building and attempt counts."""
    pending = [
        _requests_with_direction(buildings, direction).dropna()
        for direction in DIRECTIONS
    ]
    request_exprs = {
        name: when(col("direction") == direction.name, col(name))
        for direction in DIRECTIONS
        for name in direction.request
    }
    # Union and aggregate to avoid a many-to-many join: a request can repeat on both sides.
    combined = union_sources(*pending, with_hit(responses).withColumns(request_exprs))
    summary = combined.groupBy("direction", *REQUEST_COLUMNS).agg(
        count("id").alias("n_buildings"),
        count_distinct("response_id").alias("n_attempts"),
        F.max("requested_at").alias("last_requested_at"),
        count_if("hit").alias("n_hits"),
    )
    return summary.filter("n_buildings > 0 AND n_hits = 0").drop("n_hits")


def _requests_with_direction(buildings: DataFrame, direction: Direction) -> DataFrame:
    return build_requests(buildings, direction).withColumn(
        "direction", lit(direction.name)
    )


def _successful_body() -> Column:
    return when(~is_error(col("http_status")), col("body"))
