import unicodedata
from datetime import date
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, collect_set, split

from parcelspark.functions import geo, parsing, responses, text
from tests.support import frame


def assert_function_outputs(spark, function, cases: dict) -> None:
    input_df = frame(spark, "value string", [(value,) for value in cases])
    results = input_df.select("value", function(col("value"))).collect()
    assert dict(results) == cases


def test_blank_to_null_trims_only_whitespace(spark):
    cases = {
        None: None,
        " \t\r\n": None,
        "NaT": None,
        "\xa0NaN ": None,
        "nan": "nan",
        "\ta  b\N{IDEOGRAPHIC SPACE}\x85": "a  b",
        "\N{ZERO WIDTH SPACE}à": "\N{ZERO WIDTH SPACE}à",
    }
    assert_function_outputs(spark, text.blank_to_null, cases)


def test_to_integer(spark):
    valid = {"120": 120, "0012": 12, "12.0": 12, "+5": 5, "-0": 0, "0" * 30 + "1": 1}
    boundaries = {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63), str(2**63): None}
    invalid = dict.fromkeys(
        [None, "", "12.5", "12.00", "12.", "1e3", "1 2", "12\n", "١٢", "--1", "1L"]
    )
    assert_function_outputs(spark, parsing.to_integer, valid | boundaries | invalid)
    assert_function_outputs(
        spark, lambda v: parsing.to_integer(v, "tinyint"), {"127": 127, "128": None}
    )


def test_parse_date(spark):
    valid = {
        "01.03.1994": date(1994, 3, 1),
        "1.3.1994": date(1994, 3, 1),
        "29.2.2024": date(2024, 2, 29),
        "10.10.1582": date(1582, 10, 10),
    }
    invalid = [
        None,
        "31.02.2020",
        "29.2.1900",
        "1.13.2000",
        "1.3.94",
        "1.3.19940",
        "1.1.0000",
    ]
    assert_function_outputs(
        spark,
        parsing.parse_date,
        valid | dict.fromkeys([*invalid, "1994-03-01", "1. 3. 1994"]),
    )


def test_parse_gps_returns_both_coordinates_or_null(spark):
    valid = {
        "N 49.12345675 E -16.12345675": (Decimal("49.1234568"), Decimal("-16.1234568")),
        "N 95 E +200": (95, 200),
        "N 0.00000004" + "9" * 40 + " E 999.99999994": (0, Decimal("999.9999999")),
    }
    invalid = [
        "N 49.1 E y",
        "n 49 e 16",
        "N 49,1 E 16,5",
        "N 999.99999995 E 16",
        "N 49 E 16 E 3",
    ]
    invalid += [
        None,
        "N  49 E 16",
        "N 49. E 16",
        "N .5 E 16",
        "N nan E 1",
        "N 1e1 E 1",
        "N 1 E 1\n",
    ]
    assert_function_outputs(spark, parsing.parse_gps, valid | dict.fromkeys(invalid))


def test_strip_last_suffix(spark):
    cases = {
        "A-B - C": "A-B",
        "A-": "A",
        "-A": "",
        " A – B ": " A – B ",
        "A - b\nc": "A",
    }
    assert_function_outputs(spark, text.strip_last_suffix, cases | {None: None})


_LETTERS = "aáAÁcčCČdďeéěĚhHnňrřŘsšŠtťuúůüyýzžŽ -lŁłoØøőĐðħßæœệåąёеЁиЙйάαΆᾄσςΣ"
_NAMES = st.builds(
    unicodedata.normalize,
    st.sampled_from(["NFC", "NFD"]),
    st.text(_LETTERS, max_size=2),
)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(_NAMES, min_size=150, max_size=200))
def test_czech_key_groups_names_like_the_icu_collation(spark, names):
    names = frame(
        spark, "name string", [(name,) for name in (*names, "MĚLNÍK ", "Melnik")]
    )

    def group_names_by(key):
        groups = names.groupBy(key).agg(collect_set("name").alias("names")).collect()
        return {frozenset(group.names) for group in groups}

    assert group_names_by(text.czech_key("name")) == group_names_by(
        collate("name", "cs_CI_AI_RTRIM")
    )


def test_addresses_skip_missing_parts(spark):
    parts = [
        ("Hlavní", "1", "100", "Ves"),
        (None, "1", "", "Ves"),
        ("", None, None, None),
    ]
    addresses_df = frame(
        spark, "street string, no string, zip string, town string", parts
    ).select(
        text.format_office_address("street", "no", "zip", "town"),
        text.geocode_query("street", "town", "zip"),
    )
    assert addresses_df.collect() == [
        ("Hlavní 1, 100 Ves", "Hlavní, Ves, 100"),
        ("1, Ves", "Ves, "),
        ("", ""),
    ]


def test_trigrams_count_code_points(spark):
    cases = {"ab": [], "aaaa": ["aaa"], "🏠a\nb": ["🏠a\n", "a\nb"]}
    assert_function_outputs(spark, text.trigrams, cases)


def test_planar_distance_scales_longitude_at_first_latitude(spark):
    cases = {
        "50 14 50.0628 14": 6.9909,
        "50 14 50 14.0979": 7.0052,
        "60 14 60 14.12": 6.6792,
    }
    cases |= {"0 0 60 10": 6771.3312, "60 10 0 0": 6702.3515}

    def compute_distance(coordinate_text):
        coordinates = [
            split(coordinate_text, " ")[i].cast("decimal(10,7)") for i in range(4)
        ]
        return F.round(geo.planar_distance_km(*coordinates), 4)

    assert_function_outputs(spark, compute_distance, cases)


# The malformed response bodies below are synthetic.
_VALID_RESPONSE = (
    '{"items": [{"name": "\\u017d ", "position": {"lat": 1.00000005, "lon": -2e1}}]}'
)
_NO_MATCH_RESPONSES = [
    None,
    "",
    "<html>",
    "{}",
    '{"items": []}',
    '{"items": null}',
    '{"items": [null]}',
]
_NO_MATCH_RESPONSES += [
    _VALID_RESPONSE[:-1],
    _VALID_RESPONSE + "x",
    _VALID_RESPONSE + "]",
    _VALID_RESPONSE * 2,
    f"[{_VALID_RESPONSE}]",
    f"{_VALID_RESPONSE},{_VALID_RESPONSE}",
]
_NO_MATCH_RESPONSES += [_VALID_RESPONSE.replace('"', "'")]


def test_extract_forward_returns_first_item_if_position_is_valid(spark):
    out_of_range_item = '{"position": {"lat": 1000, "lon": 1}}'
    valid_item = '{"type": "poi", "position": {"lat": 3, "lon": 4}}'
    cases = {
        _VALID_RESPONSE: (Decimal("1.0000001"), -20, "Ž ", None, None, None),
        f'{{"items": [{valid_item}, {out_of_range_item}]}}': (
            3,
            4,
            None,
            None,
            None,
            "poi",
        ),
        f'{{"items": [{out_of_range_item}, {valid_item}]}}': None,
        '{"items": [{"position": {"lat": 1}}]}': None,
    }
    assert_function_outputs(
        spark, responses.extract_forward, cases | dict.fromkeys(_NO_MATCH_RESPONSES)
    )


def test_extract_reverse_prefers_postal_address(spark):
    poi = '{"name": "P", "type": "poi"}'
    address = '{"zip": "01", "type": "regional.address"}'
    cases = {
        f'{{"items": [{poi}, {{}}, {address}]}}': (
            None,
            None,
            "01",
            "regional.address",
        ),
        f'{{"items": [{poi}, {{}}]}}': ("P", None, None, "poi"),
        '{"items": [{}]}': (None, None, None, None),
    }
    assert_function_outputs(
        spark, responses.extract_reverse, cases | dict.fromkeys(_NO_MATCH_RESPONSES)
    )
