"""Geocoding and address validation using gazetteer joins instead of service calls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    explode,
    inline,
    lit,
    struct,
    trim,
    when,
)

from parcelspark.functions.geo import has_coordinates
from parcelspark.functions.text import address_key
from parcelspark.operators.joins import lookup_join, pair_join
from parcelspark.operators.ranking import get_first_per_key
from parcelspark.operators.similarity import trigram_join
from parcelspark.operators.sizing import checkpoint
from parcelspark.operators.spatial.nearest import nearest_join
from parcelspark.plans.geocoding import forward_candidates, reverse_candidates
from parcelspark.schemas import (
    ADDRESS_COLUMNS,
    ADDRESS_TYPE,
    BUILDING_KEY,
    POSITION_COLUMNS,
)

# Address fields that must match in each tier, from strongest to weakest.
TIERS = {
    1: ("street", "town", "postcode"),
    2: ("street", "town"),
    3: ("street", "postcode"),
    4: ("town",),
}
_TOWN_TIER = 4

_STREET_TOWN_KEYS = ["street_key", "town_key"]


def geocode_forward(buildings: DataFrame, places: DataFrame) -> DataFrame:
    """Return the best-tier place for each building without coordinates, or nulls if unmatched.

    The town-only tier applies only to buildings without a street and supplies no street or
    postcode. Ties within a tier are broken by the lowest ``place_id``.
    """
    candidates = forward_candidates(buildings).select(*BUILDING_KEY, *ADDRESS_COLUMNS)
    join_keys = ["tier", "parts"]
    queries = _explode_tiers(candidates).filter(
        (col("tier") != _TOWN_TIER) | col("street").isNull()
    )
    queries = queries.select(*BUILDING_KEY, *join_keys)
    place_tiers = _explode_tiers(places.filter(has_coordinates())).select(
        *join_keys, "place_id", *POSITION_COLUMNS, _place_struct()
    )
    matched_places = lookup_join(
        place_tiers, queries.select(*join_keys).distinct(), join_keys, "semi"
    )
    best_places = get_first_per_key(matched_places, join_keys, ["place_id"])
    matches = get_first_per_key(
        lookup_join(queries, best_places, join_keys, "inner"), BUILDING_KEY, ["tier"]
    )

    is_street_match = col("tier") != _TOWN_TIER
    return candidates.join(matches, BUILDING_KEY, "left").select(
        *BUILDING_KEY,
        "tier",
        "place_id",
        *POSITION_COLUMNS,
        *[
            _coalesce_place_field(name, is_street_match | lit(name == "town"))
            for name in ADDRESS_COLUMNS
        ],
        col("place.place_type").alias("geocode_match"),
    )


def geocode_reverse(
    buildings: DataFrame, places: DataFrame, max_km: float = 1.0
) -> DataFrame:
    """Match each building without a street to the nearest address, or else the nearest other place."""
    address_flags = explode(lit([True, False])).alias("is_address")
    centres = reverse_candidates(buildings).select(
        *BUILDING_KEY, *ADDRESS_COLUMNS, *POSITION_COLUMNS, address_flags
    )
    is_address = col("place_type").eqNullSafe(ADDRESS_TYPE).alias("is_address")
    targets = places.select("place_id", *POSITION_COLUMNS, is_address, _place_struct())
    nearest_per_type = nearest_join(
        centres, targets, ["place_id"], max_km=max_km, on=["is_address"], how="left"
    )
    order_by = [col("place_id").isNull(), desc("is_address")]
    return get_first_per_key(nearest_per_type, BUILDING_KEY, order_by).select(
        *BUILDING_KEY,
        "place_id",
        "distance_km",
        *[_coalesce_place_field(name, lit(True)) for name in ADDRESS_COLUMNS],
        col("place.place_type").alias("geocode_match"),
    )


def check_positions(
    buildings: DataFrame, places: DataFrame, max_km: float = 1.0
) -> DataFrame:
    """Check whether each building is within ``max_km`` of a place with the same street and town."""
    centres = _with_address_keys(
        buildings.filter(has_coordinates()), *BUILDING_KEY, *POSITION_COLUMNS
    )
    targets = _with_address_keys(places, "place_id", *POSITION_COLUMNS)
    nearest = nearest_join(
        centres, targets, ["place_id"], on=_STREET_TOWN_KEYS, how="left"
    )
    verdict = (
        when(col("place_id").isNull(), "not_found")
        .when(col("distance_km") <= max_km, "agrees")
        .otherwise("conflicts")
    )
    return nearest.select(
        *BUILDING_KEY, "place_id", "distance_km", verdict.alias("verdict")
    )


def find_similar_streets(
    buildings: DataFrame, places: DataFrame, threshold: float = 0.6
) -> DataFrame:
    """Fuzzy-match buildings with unmatched addresses to all same-town places with a similar street."""
    keyed_places = _with_address_keys(places, "place_id")
    addresses = keyed_places.select(*_STREET_TOWN_KEYS).distinct()
    unmatched = checkpoint(
        lookup_join(
            _with_address_keys(buildings, *BUILDING_KEY),
            addresses,
            _STREET_TOWN_KEYS,
            "anti",
        )
    )
    join_inputs = [
        df.withColumnRenamed("street_key", "text") for df in (unmatched, keyed_places)
    ]
    matches = checkpoint(trigram_join(*join_inputs, ["town_key"], threshold))
    for text_column, df in (("left_text", unmatched), ("right_text", keyed_places)):
        matches = pair_join(
            matches,
            df.withColumnRenamed("street_key", text_column),
            ["town_key", text_column],
        )
    return matches.select(*BUILDING_KEY, "place_id", "similarity")


def _explode_tiers(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``tier`` whose address ``parts`` are all non-null."""
    keyed = df.withColumns({f"_{name}": address_key(name) for name in ADDRESS_COLUMNS})
    tiers = [
        struct(
            lit(tier).alias("tier"),
            array(*[f"_{name}" for name in names]).alias("parts"),
            concat(*names).isNotNull().alias("complete"),
        )
        for tier, names in TIERS.items()
    ]
    return (
        keyed.select(*df.columns, inline(array(*tiers)))
        .filter("complete")
        .drop("complete")
    )


def _with_address_keys(df: DataFrame, *columns: str) -> DataFrame:
    keys = [address_key(name).alias(f"{name}_key") for name in ("street", "town")]
    return df.filter("street IS NOT NULL AND town IS NOT NULL").select(*columns, *keys)


def _place_struct() -> Column:
    return struct("place_type", *ADDRESS_COLUMNS).alias("place")


def _coalesce_place_field(name: str, condition: Column) -> Column:
    return coalesce(when(condition, trim(col("place")[name])), name).alias(name)
