"""Version history (SCD Type 2) of buildings, based on source system export time."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from parcelspark.operators.columns import union_sources
from parcelspark.operators.joins import find_hot_keys, split_by_keys
from parcelspark.operators.merge import differing_columns
from parcelspark.operators.ranking import get_last_per_key
from parcelspark.operators.sequences import in_long_sequence, in_sequence
from parcelspark.operators.validation import get_valid_rows
from parcelspark.plans import deliveries
from parcelspark.schemas import BUILDING_KEY, SOURCE_VALUE_COLUMNS


def build_version_history(feeds: DataFrame) -> DataFrame:
    """Return one row per building version, with its validity period and source values.

    A new version starts whenever a valid row differs from the previous export, regardless of
    arrival order. Among rows with the same export timestamp, the last to arrive is kept.
    """
    timestamped = feeds.filter(col("exported_at").isNotNull())
    hot_keys = find_hot_keys(
        deliveries.clean_source_rows(timestamped).dropna(subset="id"), BUILDING_KEY
    )
    valid_rows = get_valid_rows(deliveries.validate_source_rows(timestamped)).select(
        *BUILDING_KEY,
        "row_id",
        "exported_at",
        struct(*SOURCE_VALUE_COLUMNS).alias("state"),
    )
    if hot_keys.rows == 0:
        return _versions(valid_rows.repartition(*BUILDING_KEY), in_sequence)
    skewed, non_skewed = split_by_keys(valid_rows, BUILDING_KEY, hot_keys)
    return union_sources(
        _versions(non_skewed.repartition(*BUILDING_KEY), in_sequence),
        _versions(skewed, in_long_sequence),
    )


def _versions(
    valid_rows: DataFrame, sequence_fn: Callable[..., DataFrame]
) -> DataFrame:
    exports = get_last_per_key(
        valid_rows, [*BUILDING_KEY, "exported_at"], deliveries.FEED_ORDER
    )
    changed_columns = differing_columns("previous", "state", SOURCE_VALUE_COLUMNS)
    version_starts = (
        sequence_fn(exports, BUILDING_KEY, "exported_at", "state")
        .filter(~col("state").eqNullSafe(col("previous")))
        .select(
            *exports.columns,
            when(col("position") > 1, changed_columns).alias("changed_columns"),
        )
    )
    return sequence_fn(version_starts, BUILDING_KEY, "exported_at", "row_id").select(
        *BUILDING_KEY,
        col("position").cast("int").alias("version"),
        "row_id",
        col("exported_at").alias("valid_from"),
        col("next_time").alias("valid_to"),
        "changed_columns",
        "state.*",
    )
