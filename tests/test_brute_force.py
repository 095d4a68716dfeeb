"""Check exact queries that have no SQL equivalent against plain Python on the edge-case tables."""

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from parcelspark.plans import siting
from parcelspark.queries import areas, areas_sql, reporting
from parcelspark.schemas import AMENITY, HOUSE
from tests.support import (
    assert_same_rows,
    distance_km,
    edit_distance,
    frame,
    connected_components,
    rows,
    run_duckdb_query,
    write_tables,
)


def test_area_name_suggestions(spark, odd_dir, odd_tables):
    keys = rows(run_duckdb_query(odd_dir, areas_sql.RESOLVE_AREA_KEY))
    active_areas = [area for area in odd_tables["areas"] if area["valid_to"] is None]
    expected = []
    for key, count in Counter(
        key for _, _, key, is_known in keys if key and not is_known
    ).items():
        edits, code, name = min(
            (
                edit_distance(key.lower(), a["area_name"].lower()),
                a["area_code"],
                a["area_name"],
            )
            for a in active_areas
        )
        expected.append(
            (key, count, *((code, name, edits) if edits <= 2 else [None] * 3))
        )
    assert {row[-1] for row in expected} == {None, 1, 2}
    assert_same_rows(areas.area_name_suggestions(spark, odd_dir), expected)


def test_duplicate_building_groups(spark, odd_tables, tmp_path, any_size):
    # Add more distinct streets so transitive matches don't merge all buildings into one component.
    buildings = [
        {**row, "street": row["street"] and f"{row['street']}{row['id'] % 9}"}
        for row in odd_tables["buildings"]
    ]

    def get_match_keys(row: dict) -> set:
        keys = set()
        if None not in (row["street"], row["town"]):
            keys.add((row["street"].strip(" ").lower(), row["town"].strip(" ").lower()))
        if None not in (row["lat"], row["lon"]):
            precision = Decimal("0.0001")
            keys.add(
                tuple(
                    row[name].quantize(precision, ROUND_HALF_UP)
                    for name in ("lat", "lon")
                )
            )
        return keys

    match_keys = {(row["id"], row["dataset"]): get_match_keys(row) for row in buildings}
    groups = connected_components(
        list(match_keys), lambda a, b: match_keys[a] & match_keys[b]
    )
    input_dir = write_tables(tmp_path, {"buildings": buildings})
    expected = [(*key, *min(group), len(group)) for group in groups for key in group]
    assert_same_rows(reporting.duplicate_building_groups(spark, input_dir), expected)


@pytest.mark.parametrize("n_houses, degrees", [(300, 1.0), (40, 0.15)])
def test_new_sites_match_sequential_greedy_selection(spark, n_houses, degrees):
    rng = Random(n_houses)
    houses = {
        n: tuple(Decimal(f"{start + rng.random() * degrees:.2f}") for start in (60, 10))
        for n in range(n_houses)
    }
    amenity = houses[0]

    def find_covered_houses(site: tuple, candidates) -> set[int]:
        return {n for n in candidates if distance_km(*houses[n], *site) <= 7}

    uncovered = houses.keys() - find_covered_houses(amenity, houses)
    sites, expected = sorted(uncovered), []
    while uncovered and len(expected) < 10:
        best_site = max(
            sites, key=lambda site: len(find_covered_houses(houses[site], uncovered))
        )
        covered = find_covered_houses(houses[best_site], uncovered)
        expected.append(
            (len(expected) + 1, best_site, *houses[best_site], len(covered))
        )
        uncovered -= covered

    house_rows = [(n, HOUSE, *position) for n, position in houses.items()]
    buildings_df = frame(
        spark,
        "id long, dataset string, lat decimal(10,7), lon decimal(10,7)",
        [(0, AMENITY, *amenity), (-1, HOUSE, None, None), *house_rows],
    )
    assert rows(siting.select_new_amenity_sites(buildings_df)) == expected


def test_constraint_violations(spark, odd_tables, tmp_path):
    valid = {
        **odd_tables["buildings"][0],
        "id": 1,
        "lat": Decimal(90),
        "postcode": "🏠" * 10,
    }
    invalid = {
        **valid,
        "id": 2,
        "dataset": "shed",
        "lat": Decimal(91),
        "postcode": "x" * 11,
    }
    tables = {
        "buildings": [valid, valid, invalid],
        "areas": odd_tables["areas"][:2],
        "offices": [{**odd_tables["offices"][0], "name": None}],
    }
    assert rows(
        reporting.constraint_violations(spark, write_tables(tmp_path, tables))
    ) == [
        ("areas", "101", "office_code", "unknown_office"),
        ("buildings", "1/amenity", "id,dataset", "repeated_key"),
        ("buildings", "2/shed", "dataset", "not_allowed"),
        ("buildings", "2/shed", "lat", "out_of_range"),
        ("buildings", "2/shed", "postcode", "too_long"),
        ("offices", "1", "name", "required"),
    ]
