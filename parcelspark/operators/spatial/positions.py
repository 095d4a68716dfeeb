"""Position deduplication, so that spatial searches run once per distinct position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from parcelspark.functions.geo import has_coordinates
from parcelspark.operators.joins import lookup_join
from parcelspark.operators.spatial.metric import CENTRE_KEY, centre_key
from parcelspark.schemas import POSITION_COLUMNS


def distinct_positions(df: DataFrame, on: Sequence[str] = ()) -> DataFrame:
    """Return the distinct non-null positions per ``on`` key, for use as search centres."""
    return df.filter(has_coordinates()).select(*on, *POSITION_COLUMNS).distinct()


def join_by_position(
    df: DataFrame, results: DataFrame, on: Sequence[str] = (), how: str = "left"
) -> DataFrame:
    """Join search results back to the input rows by position and the ``on`` keys."""
    keyed_df = df.withColumns(centre_key())
    result_cols = [name for name in results.columns if name not in keyed_df.columns]
    return lookup_join(keyed_df, results, [*on, *CENTRE_KEY], how).select(
        *df.columns, *result_cols
    )
