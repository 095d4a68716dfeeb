"""Tests for the registry's business rules, using small inputs with hand-computed results."""

from decimal import Decimal

import pytest

from parcelspark.operators.linking import AreaRegistry
from parcelspark.plans import amenities, area_audit, gazetteer, geocoding, measures
from parcelspark.schemas import AMENITY, AREAS, BUILDINGS, HOUSE, OFFICES, PLACES, Table
from tests.support import frame, rows


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from partial records.

    By default, the first column is numbered from 1, `dataset` is HOUSE and other columns are null.
    """

    def make_df(definition: Table, *records: dict):
        key = definition.columns[0]
        with_defaults = [
            {key: n, "dataset": HOUSE, **record} for n, record in enumerate(records, 1)
        ]
        values = [
            tuple(map(record.get, definition.columns)) for record in with_defaults
        ]
        return frame(spark, definition.ddl, values)

    return make_df


def at(lat: str, lon: str, **extra_fields) -> dict:
    return {"lat": Decimal(lat), "lon": Decimal(lon), **extra_fields}


def test_area_suffix_is_stripped_a_second_time_only_if_unmatched(table):
    expected = {
        "A - A V-Z": ("A", True),
        "b-c - D": ("b-c", True),
        "B-C": ("B", False),
        "A - P-Q-R": ("A - P", False),
        "-A": ("", False),
        None: (None, False),
    }
    buildings = table(BUILDINGS, *[{"area_text": text} for text in expected])
    keys_df = area_audit.resolve_area_keys(
        buildings, table(AREAS, {"area_name": "A"}, {"area_name": "B-C"})
    )
    assert {
        row.area_text: (row.area_key, row.known) for row in keys_df.collect()
    } == expected


@pytest.mark.parametrize("exact, known", [(False, [1, 2, 3]), (True, [1])])
def test_name_matching_uses_czech_collation_unless_exact(table, exact, known):
    areas = table(AREAS, {"area_name": "Mělno"}, {"area_name": "Říčky"})
    spellings = ("Mělno", "MĚLNO ", "Melno", "Ricky")
    buildings = table(BUILDINGS, *[{"town": name} for name in spellings])
    flagged_df = AreaRegistry(areas, exact).mark_known_key(buildings, "town")
    assert sorted(row.id for row in flagged_df.collect() if row.known) == known


def test_amenity_count_respects_radius_boundary_at_any_latitude(table):
    inside = [
        ("50.0628", "14"),
        ("50", "14.0978"),
        ("50", "14"),
        ("50", "14"),
        ("60", "14.12"),
    ]
    outside = [("50.0629", "14"), ("50", "14.0979"), ("50.06", "14.09")]
    house_records = [
        at("50", "14"),
        at("60", "14"),
        at("40", "14"),
        {"lat": Decimal(50)},
    ]
    amenity_records = [at(*position, dataset=AMENITY) for position in inside + outside]
    buildings = table(BUILDINGS, *house_records, *amenity_records)
    counts = rows(
        amenities.count_within_radius(buildings).select("id", "amenity_count")
    )
    assert [count for _, count in counts] == [4, 1, 0] + [None] * 9


def test_measures_are_null_for_missing_dataset_and_count_null_use_as_category(table):
    amenity_without_use = {"region": "Blank", "dataset": AMENITY}
    buildings = table(
        BUILDINGS, {"region": "Houses"}, amenity_without_use, amenity_without_use
    )
    index_df = measures.service_index(buildings, ["region"]).select(
        "region", "service_index"
    )
    assert rows(index_df) == [(None, 2.0), ("Blank", None), ("Houses", None)]
    diversity_df = measures.compute_amenity_diversity(buildings, ["region"]).select(
        "region", "diversity"
    )
    assert rows(diversity_df) == [(None, 1), ("Blank", 1), ("Houses", None)]


def test_geocoding_miss_is_recorded_and_clears_address_only_on_request(table):
    buildings = table(
        BUILDINGS, {"town": "Ves", "geocode_match": "poi"}, {"town": "Not asked"}
    )
    no_match_df = table(BUILDINGS, {})
    columns = ["id", "town", "geocode_match", "geocode_method"]
    cases = {
        (1, "Ves", None, "forward"): geocoding.apply_forward(buildings, no_match_df),
        (1, "Ves", None, "reverse"): geocoding.apply_reverse(
            buildings, no_match_df, on_null="keep"
        ),
        (1, None, None, "reverse"): geocoding.apply_reverse(
            buildings, no_match_df, on_null="clear"
        ),
    }
    for expected, updated_df in cases.items():
        assert rows(updated_df.select(*columns)) == [
            expected,
            (2, "Not asked", None, None),
        ]


def test_forward_geocoding_falls_back_from_full_address_to_town(table):
    places = table(
        PLACES, at("50", "14", street=" Hlavní 1", town="Ves", postcode="100")
    )
    buildings = table(
        BUILDINGS,
        {"street": "HLAVNÍ 1", "town": "Ves", "postcode": "100"},
        {"street": "Hlavní 1", "town": "Ves"},
        {"street": "Hlavní 1", "postcode": "100"},
        {"town": "ves ", "postcode": "999"},
        {"street": "Hlavni 1", "town": "Ves"},
    )
    geocoded_df = gazetteer.geocode_forward(buildings, places)
    assert rows(geocoded_df.select("id", "tier", "street", "town", "postcode")) == [
        *[(tier, tier, "Hlavní 1", "Ves", "100") for tier in (1, 2, 3)],
        (4, 4, None, "Ves", "999"),
        (5, None, "Hlavni 1", "Ves", None),
    ]


def test_reverse_geocoding_prefers_address_within_one_km_over_closer_non_address(table):
    places = table(
        PLACES, at("50", "14"), at("50.008", "14", place_type="regional.address")
    )
    buildings = table(BUILDINGS, at("50", "14"), at("49.998", "14"), at("49", "14"))
    geocoded_df = gazetteer.geocode_reverse(buildings, places).select("id", "place_id")
    assert rows(geocoded_df) == [(1, 2), (2, 1), (3, None)]
