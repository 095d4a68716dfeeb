"""Parse JSON responses from a geocoding service."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    forall,
    from_json,
    get,
    greatest,
    lit,
    size,
    struct,
    transform,
    when,
)

from parcelspark.schemas import ADDRESS_TYPE, COORDINATE_TYPE

# Maps each place field in a response to the building column it populates.
_ADDRESS_FIELD_MAP = {
    "name": "street",
    "location": "town",
    "zip": "postcode",
    "type": "geocode_match",
}
_PLACE_SCHEMA = ", ".join(f"{field}: string" for field in _ADDRESS_FIELD_MAP)
_PLACE_WITH_POSITION_SCHEMA = (
    f"{_PLACE_SCHEMA}, position: struct<lat: {COORDINATE_TYPE}, lon: {COORDINATE_TYPE}>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_error(http_status: Column) -> Column:
    """Return whether the request timed out or received an HTTP error status."""
    return http_status.isNull() | (http_status >= 400)


def extract_forward(body: Column) -> Column:
    """Extract the first place's coordinates and address, or null if it lacks valid coordinates."""

    def select_first_place(places: Column) -> Column:
        first_place = get(places, 0)
        lat = first_place["position"]["lat"]
        lon = first_place["position"]["lon"]
        result = struct(
            lat.alias("lat"), lon.alias("lon"), *_extract_address_columns(first_place)
        )
        return when(lat.isNotNull() & lon.isNotNull(), result)

    return _select_response_item(body, _PLACE_WITH_POSITION_SCHEMA, select_first_place)


def extract_reverse(body: Column) -> Column:
    """Extract the first postal address, falling back to the first place, or null if none exists."""

    def select_address_or_first(places: Column) -> Column:
        position = greatest(array_position(places["type"], ADDRESS_TYPE), lit(1))
        is_valid = (size(places) > 0) & forall(places, lambda place: place.isNotNull())
        return when(
            is_valid, struct(*_extract_address_columns(get(places, position - 1)))
        )

    return _select_response_item(body, _PLACE_SCHEMA, select_address_or_first)


def _extract_address_columns(place: Column) -> list[Column]:
    return [place[field].alias(column) for field, column in _ADDRESS_FIELD_MAP.items()]


def _select_response_item(
    body: Column, item_schema: str, selector: Callable[[Column], Column]
) -> Column:
    """Apply ``selector`` to ``items`` if the body is exactly one complete JSON object, else null.

    ``from_json`` ignores trailing content after the first value, so the body is wrapped in an
    array and followed by a sentinel that the parser only reaches if the body is well-formed.
    """
    parsed = from_json(
        concat(lit("["), body, lit(',{"end_mark":true}]')),
        f"array<struct<items: array<struct<{item_schema}>>, end_mark: boolean>>",
        _STRICT_JSON_OPTIONS,
    )

    def select_if_well_formed(values: Column) -> Column:
        return when(get(values, 1)["end_mark"], selector(get(values, 0)["items"]))

    # Bind the parsed body to a lambda argument so it is parsed once rather than per reference.
    return transform(array(parsed), select_if_well_formed)[0]
