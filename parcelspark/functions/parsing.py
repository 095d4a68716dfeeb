"""Parse trimmed strings into typed values. Invalid input becomes null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    lit,
    nullif,
    regexp_extract,
    reverse,
    split,
    struct,
    when,
)

from parcelspark.schemas import COORDINATE_TYPE

_INTEGER_PATTERN = r"^([+-]?[0-9]+)(?:\.0)?\z"
_DATE_PATTERN = r"^[0-9]{1,2}\.[0-9]{1,2}\.(?!0000)[0-9]{4}\z"
_DEGREES_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"
_GPS_PATTERN = rf"^N {_DEGREES_PATTERN} E {_DEGREES_PATTERN}\z"


def to_integer(text: Column, integer_type: str = "bigint") -> Column:
    """Parse an optionally signed integer, allowing the ``.0`` suffix that spreadsheets append."""
    digits = regexp_extract(text, _INTEGER_PATTERN, 1)
    return nullif(digits, lit("")).try_cast(integer_type)


def parse_date(text: Column) -> Column:
    """Parse a valid day.month.year date with optional zero padding and a four-digit year."""
    iso_date = array_join(reverse(split(text, r"\.")), "-")
    return when(text.rlike(_DATE_PATTERN), iso_date.try_cast("date"))


def parse_gps(text: Column) -> Column:
    """Parse ``N <lat> E <lon>`` into a struct of two decimals, or null if either is invalid."""
    parts = split(when(text.rlike(_GPS_PATTERN), text), " ")
    lat = parts[1].try_cast(COORDINATE_TYPE)
    lon = parts[3].try_cast(COORDINATE_TYPE)
    return when((lat + lon).isNotNull(), struct(lat.alias("lat"), lon.alias("lon")))
