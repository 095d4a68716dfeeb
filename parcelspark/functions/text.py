"""Trimming, comparison keys and address formatting."""

import unicodedata
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    btrim,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    size,
    translate,
    trim,
    try_divide,
    when,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)

# Placeholders for missing values in building exports.
MISSING_TOKENS = ("", "NaN", "NaT")

# Czech collation treats these as distinct letters rather than accented variants.
DISTINCT_LETTERS = "čřšžй"

_COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0x00C0, 0x3000))
    if letter == letter.lower()
    and (base := unicodedata.normalize("NFD", letter).rstrip(_COMBINING_MARKS))
    != letter
    and len(base) == 1
}
# Stroked letters, final forms and ligatures have no Unicode decomposition.
_BASE_LETTERS |= {"đ": "d", "ð": "d", "ħ": "h", "ł": "l", "ø": "o", "ς": "σ"}
_LIGATURES = {"ß": "ss", "æ": "ae", "œ": "oe"}

# Replacements that ``czech_key`` applies before stripping accents.
_COLLATION_REPLACEMENTS = {
    unicodedata.normalize("NFD", char): char for char in DISTINCT_LETTERS
} | _LIGATURES


def trim_white_space(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def blank_to_null(text: Column | str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Trim the text and convert the given placeholders to null."""
    return reduce(nullif, map(lit, tokens), trim_white_space(text))


def strip_last_suffix(text: Column) -> Column:
    """Drop the last hyphen and everything after it, then trim. Text without one is unchanged."""
    stripped = trim(regexp_replace(text, r"-[^-]*+\z", ""))
    return when(text.contains("-"), stripped).otherwise(text)


def strip_accents(lowercase_text: Column, keep: str = "") -> Column:
    """Strip accents from lowercase letters, except those in ``keep``."""
    return translate(lowercase_text, *_build_accent_table(keep))


def czech_key(name: Column | str) -> Column:
    """Build a normalized key that is identical for names that are equal under Czech collation.

    Case, accents and trailing spaces are ignored, but č, ř, š and ž stay distinct. Spark's own
    ``cs_CI_AI_RTRIM`` collation compares European letters the same way, but collated columns force
    sort-based joins and aggregation. A plain key allows broadcast joins and hash aggregation.
    """
    text = lower(name)
    for old, new in _COLLATION_REPLACEMENTS.items():
        text = replace(text, lit(old), lit(new))
    return rtrim(strip_accents(text, keep=DISTINCT_LETTERS))


def czech_key_sql(name: str) -> str:
    """Return the Spark SQL equivalent of ``czech_key``, for use in view definitions."""
    text = f"lower({name})"
    for old, new in _COLLATION_REPLACEMENTS.items():
        text = f"replace({text}, '{old}', '{new}')"
    from_chars, to_chars = map(sql_literal, _build_accent_table(DISTINCT_LETTERS))
    return f"rtrim(translate({text}, {from_chars}, {to_chars}))"


def sql_literal(text: str) -> str:
    """Quote and escape the text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def address_key(text: Column | str) -> Column:
    """Normalize an address component for comparison: trim and lowercase it, keeping accents."""
    return lower(trim(text))


def concat_non_empty(separator: str, *parts: Column | str) -> Column:
    """Concatenate the non-null, non-empty parts, or return an empty string if there are none."""
    return concat_ws(separator, *[nullif(part, lit("")) for part in parts])


def format_office_address(
    street: Column | str,
    house_no: Column | str,
    postcode: Column | str,
    town: Column | str,
) -> Column:
    """Format as ``street house_no, postcode town``, omitting missing parts and their separators."""
    lines = concat_non_empty(" ", street, house_no), concat_non_empty(
        " ", postcode, town
    )
    return concat_non_empty(", ", *lines)


def geocode_query(
    street: Column | str, town: Column | str, postcode: Column | str
) -> Column:
    """Build the geocoder query string for an address."""
    return concat_ws(", ", street, town, postcode)


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams in the text."""
    return array_distinct(regexp_extract_all(text, lit(r"(?s)(?=(...))."), 1))


def trigram_similarity(text: Column, other: Column) -> Column:
    """Return the Jaccard similarity of the two texts' trigrams, or null if neither has any."""
    text_trigrams = trigrams(text)
    other_trigrams = trigrams(other)
    n_shared = size(array_intersect(text_trigrams, other_trigrams))
    return try_divide(n_shared, size(text_trigrams) + size(other_trigrams) - n_shared)


def _build_accent_table(keep: str) -> tuple[str, str]:
    """Build the ``translate`` arguments. Combining marks have no replacement and are removed."""
    mapping = {
        letter: base for letter, base in _BASE_LETTERS.items() if letter not in keep
    }
    return "".join(mapping) + _COMBINING_MARKS, "".join(mapping.values())
