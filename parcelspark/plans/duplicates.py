"""Entity resolution for records that describe the same physical building."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    struct,
    to_json,
    when,
)

from parcelspark.functions.text import address_key
from parcelspark.operators.graphs import connected_components, relabel
from parcelspark.operators.joins import lookup_join
from parcelspark.operators.ranking import get_first_per_key
from parcelspark.operators.sizing import checkpoint
from parcelspark.operators.spatial.metric import ReferenceLatitude
from parcelspark.operators.spatial.nearest import nearest_join
from parcelspark.operators.spatial.radius import prefilter_by_proximity
from parcelspark.plans.amenities import located_points
from parcelspark.schemas import AMENITY, HOUSE, BUILDING_KEY, POSITION_COLUMNS

# House coordinates have four decimal places, so lat and lon can be packed into one bigint.
_POSITION_KEY_EXPR = (
    "bigint(round(lat, 4) * 10000) * 100000000 + bigint(round(lon, 4) * 10000)"
)


def match_across_datasets(buildings: DataFrame, max_km: float = 0.025) -> DataFrame:
    """Return the house-amenity pairs that are mutual nearest neighbours.

    Candidates are at most ``max_km`` apart and have no conflicting street. The street condition is
    encoded as join keys: each building is indexed by its street ("none" if missing) and by "any".
    A building with a street probes that street and "none"; one without probes "any".
    """
    street = concat(lit("street "), address_key("street"))
    index_keys = array(coalesce(street, lit("none")), lit("any"))
    probe_keys = when(street.isNull(), lit(["any"])).otherwise(
        array(street, lit("none"))
    )
    id_columns = {HOUSE: "house_id", AMENITY: "amenity_id"}
    columns = ["id", "street", *POSITION_COLUMNS]
    houses, amenities = (
        located_points(buildings, dataset).select(*columns) for dataset in id_columns
    )
    # Prefilter the search: few buildings are this close to one from the other dataset.
    candidates = {
        AMENITY: checkpoint(prefilter_by_proximity(amenities, houses, max_km))
    }
    candidates[HOUSE] = checkpoint(
        prefilter_by_proximity(houses, candidates[AMENITY], max_km)
    )

    def find_nearest(
        source: str, target: str, reference_lat: ReferenceLatitude
    ) -> DataFrame:
        centres, targets = (
            candidates[dataset].select(
                col("id").alias(id_columns[dataset]),
                *POSITION_COLUMNS,
                explode(keys).alias("list"),
            )
            for dataset, keys in ((source, probe_keys), (target, index_keys))
        )
        tie_break = [id_columns[target]]
        nearest_per_key = nearest_join(
            centres, targets, tie_break, 1, max_km, ["list"], reference_lat
        )
        pairs = nearest_per_key.select("house_id", "amenity_id", "distance_km")
        return get_first_per_key(
            pairs, [id_columns[source]], ["distance_km", *tie_break]
        )

    nearest_amenities = find_nearest(HOUSE, AMENITY, ReferenceLatitude.CENTRE)
    nearest_houses = find_nearest(AMENITY, HOUSE, ReferenceLatitude.TARGET)
    return nearest_amenities.join(nearest_houses, ["house_id", "amenity_id"], "semi")


def group_buildings_by_site(buildings: DataFrame) -> DataFrame:
    """Group the buildings that share an address or a position, directly or transitively.

    Connected components avoid pairwise comparison of buildings. The graph has one node per
    position, and each address links its positions to the one with the smallest key.
    """
    has_address = col("street").isNotNull() & col("town").isNotNull()
    address = when(
        has_address, to_json(array(address_key("street"), address_key("town")))
    )
    records = buildings.select(
        *BUILDING_KEY, address.alias("address"), expr(_POSITION_KEY_EXPR).alias("spot")
    )
    anchors = (
        records.dropna(subset="address")
        .groupBy("address")
        .agg(F.min("spot").alias("anchor"), count("*").alias("n"))
        .filter("n > 1")
    )
    with_anchor = checkpoint(lookup_join(records, anchors.drop("n"), ["address"]))
    components = connected_components(
        with_anchor.selectExpr("spot AS a", "anchor AS b")
    )

    labelled = relabel(
        with_anchor.withColumn("site", coalesce("anchor", "spot")), "site", components
    )
    # Without a position, the site key falls back to the address, then to the building key.
    site = coalesce(
        col("site").cast("string"), "address", concat_ws(" ", *BUILDING_KEY)
    )
    members = labelled.select(*BUILDING_KEY, site.alias("site"))
    groups = members.groupBy("site").agg(
        F.min(struct(*BUILDING_KEY)).alias("first"), count("*").alias("size")
    )
    return lookup_join(members, groups.filter("size > 1"), ["site"]).selectExpr(
        *BUILDING_KEY,
        "coalesce(first.id, id) AS group_id",
        "coalesce(first.dataset, dataset) AS group_dataset",
        "coalesce(size, 1) AS group_size",
    )
