"""Dashboard measures. ``houses`` arguments expect the output of ``amenities.get_houses_with_counts``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from parcelspark.functions.geo import has_coordinates
from parcelspark.functions.text import czech_key
from parcelspark.operators.ranking import top_per_group
from parcelspark.operators.sizing import checkpoint
from parcelspark.plans.amenities import count_within_radius
from parcelspark.plans.report import ADMIN_LEVELS
from parcelspark.schemas import AMENITY, HOUSE, BUILDING_KEY, POSITION_COLUMNS

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_BITS = 14
# Limits the relative rank error of approximate quantiles to 0.1%.
_QUANTILE_ACCURACY = 1000


def service_index(
    buildings: DataFrame, levels: Sequence[str] = ADMIN_LEVELS
) -> DataFrame:
    """Compute amenities per apartment house at every level; null if either count is zero."""
    leaf_counts = buildings.groupBy(*levels).agg(*_dataset_counts())
    sums = [F.sum(name).alias(name) for name in ("amenities", "houses")]
    index_expr = "try_divide(nullif(amenities, 0), houses) AS service_index"
    return _roll_up(leaf_counts, levels, *sums).selectExpr("*", index_expr)


def compute_amenity_diversity(
    buildings: DataFrame, levels: Sequence[str] = ADMIN_LEVELS
) -> DataFrame:
    """Count distinct amenity uses (including blank) at every level; null if there are no amenities."""
    raw_uses = buildings.select(*levels, "dataset", "building_use").distinct()
    use_key = when(col("dataset") == AMENITY, struct(czech_key("building_use")))
    return _roll_up(
        raw_uses, levels, nullif(count_distinct(use_key), lit(0)).alias("diversity")
    )


def estimate_distinct_counts(buildings: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Estimate distinct owners and addresses at every level by merging HyperLogLog sketches."""
    has_address = col("street").isNotNull() & col("town").isNotNull()
    values = {
        "owners": col("subject_id"),
        "addresses": when(has_address, xxhash64("street", "town")),
    }
    leaf_sketches = buildings.groupBy(*levels).agg(
        count("*").alias("n"),
        *[
            hll_sketch_agg(value, _SKETCH_BITS).alias(name)
            for name, value in values.items()
        ],
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in values
    ]
    return _roll_up(leaf_sketches, levels, F.sum("n").alias("n_buildings"), *estimates)


def build_map_points(buildings: DataFrame) -> DataFrame:
    """Return buildings with coordinates. A house's ``bubble_size`` is its nearby amenity count."""
    located = buildings.filter(has_coordinates()).select(
        *BUILDING_KEY, *ADMIN_LEVELS, *POSITION_COLUMNS
    )
    return count_within_radius(located).withColumnRenamed(
        "amenity_count", "bubble_size"
    )


def build_map_grid(
    buildings: DataFrame, cells_per_degree: Sequence[int] = (1, 10, 100)
) -> DataFrame:
    """Compute building counts and mean position per non-empty grid cell at each zoom level."""
    zoom = explode(lit(list(cells_per_degree))).alias("cells_per_degree")
    return (
        buildings.filter(has_coordinates())
        .selectExpr(
            "dataset", *POSITION_COLUMNS, "double(lat) AS y", "double(lon) AS x"
        )
        .select("*", zoom)
        .groupBy(
            "cells_per_degree",
            expr("int(floor(lat * cells_per_degree)) AS cell_y"),
            expr("int(floor(lon * cells_per_degree)) AS cell_x"),
        )
        .agg(*_dataset_counts(), avg("y").alias("mean_lat"), avg("x").alias("mean_lon"))
    )


def compute_histogram(df: DataFrame, column: str) -> DataFrame:
    """Return the row ``count`` for each non-null value of ``column``."""
    return df.dropna(subset=column).groupBy(column).count()


def get_lowest_values(histogram: DataFrame, column: str, n: int = 10) -> DataFrame:
    """Return the histogram rows for the ``n`` smallest values, regardless of frequency."""
    return histogram.orderBy(column).limit(n)


def compute_amenity_count_histogram(houses: DataFrame) -> DataFrame:
    """Count houses by amenity count and flag the ten lowest amenity counts."""
    histogram = checkpoint(
        compute_histogram(houses, "amenity_count").toDF("amenity_count", "houses")
    )
    lowest = get_lowest_values(histogram, "amenity_count")
    flags = lowest.select("amenity_count", lit(True).alias("lowest_ten"))
    return histogram.join(flags, "amenity_count", "left").fillna(False, "lowest_ten")


def find_least_served_houses(houses: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` houses with the fewest amenities per district, with the district mean."""
    # Wrap the district in a struct to make the join null-safe.
    counts = checkpoint(
        houses.select("id", struct("district").alias("group"), "amenity_count")
    )
    means = counts.groupBy("group").agg(avg("amenity_count").alias("district_mean"))
    least_served = top_per_group(counts, ["group"], ["amenity_count", "id"], n).join(
        means, "group"
    )
    return least_served.select(
        "id", "group.district", "rank", "amenity_count", "district_mean"
    )


def compute_amenity_count_quantiles(houses: DataFrame, group_column: str) -> DataFrame:
    """Compute the approximate 10th, 50th and 90th percentiles of amenity counts per group."""
    quantiles = percentile_approx("amenity_count", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    return houses.groupBy(group_column).agg(
        count("*").alias("houses"),
        *[quantiles[i].alias(name) for i, name in enumerate(["p10", "p50", "p90"])],
    )


def summarize_owner_portfolios(buildings: DataFrame) -> DataFrame:
    """Summarize each owner's apartment houses: house count, district count and amenity coverage."""
    with_counts = count_within_radius(
        buildings.select(*BUILDING_KEY, "subject_id", "district", *POSITION_COLUMNS)
    )
    owned_houses = with_counts.filter(
        (col("dataset") == HOUSE) & col("subject_id").isNotNull()
    )
    return owned_houses.groupBy("subject_id").agg(
        count("*").alias("houses"),
        count_distinct("district").alias("n_districts"),
        count("amenity_count").alias("n_located"),
        count_if(col("amenity_count") == 0).alias("n_unserved"),
        avg("amenity_count").alias("mean_count"),
    )


def _dataset_counts() -> list[Column]:
    return [
        count_if(col("dataset") == HOUSE).alias("houses"),
        count_if(col("dataset") == AMENITY).alias("amenities"),
    ]


def _roll_up(df: DataFrame, levels: Sequence[str], *measures: Column) -> DataFrame:
    """Aggregate at each level and overall. ``level`` distinguishes totals from null-key groups."""
    level_names = lit([*reversed(levels), "all"])
    level = level_names[bit_count(grouping_id())].alias("level")
    totals = df.rollup(*levels).agg(level, *measures)
    return totals.selectExpr("level", "* EXCEPT (level)")
