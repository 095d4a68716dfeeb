"""Time-ordered window operations and as-of joins that scale to any number of rows per key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    floor,
    inline,
    lag,
    lead,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from parcelspark.operators.joins import lookup_join
from parcelspark.operators.sizing import checkpoint

_SEGMENT_COL = "_segment"
_SEGMENT_SECONDS = 600


def in_sequence(df: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """Add a 1-based ``position``, the ``previous`` value and the ``next_time`` within each key.

    Timestamps must be unique within a key. All rows of a key are processed by one task.
    """
    window = Window.partitionBy(*keys).orderBy(time)
    return df.select(
        "*",
        row_number().over(window).cast("long").alias("position"),
        lag(value).over(window).alias("previous"),
        lead(time).over(window).alias("next_time"),
    )


def in_long_sequence(
    df: DataFrame, keys: Sequence[str], time: str, value: str
) -> DataFrame:
    """Compute ``in_sequence`` for hot keys per time segment, then reconcile segment boundaries."""
    segment_keys = [*keys, _SEGMENT_COL]
    segment = floor(unix_seconds(time) / _SEGMENT_SECONDS)
    segmented_df = checkpoint(df.withColumn(_SEGMENT_COL, segment))
    segment_stats = segmented_df.groupBy(*segment_keys).agg(
        count("*").alias("_rows"),
        F.min(time).alias("_first_time"),
        max_by(value, time).alias("_last_value"),
    )
    window = Window.partitionBy(*keys).orderBy(_SEGMENT_COL)
    boundaries_df = segment_stats.select(
        *segment_keys,
        (F.sum("_rows").over(window) - col("_rows")).alias("_rows_before"),
        lag("_last_value").over(window).alias("_value_before"),
        lead("_first_time").over(window).alias("_time_after"),
    )
    previous = when(col("position") == 1, col("_value_before")).otherwise(
        col("previous")
    )
    return (
        in_sequence(segmented_df, segment_keys, time, value)
        .join(boundaries_df, segment_keys)
        .select(
            *df.columns,
            (col("_rows_before") + col("position")).alias("position"),
            previous.alias("previous"),
            coalesce("next_time", "_time_after").alias("next_time"),
        )
    )


def with_next_event(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Add the earliest ``event`` with the same keys from each row's time to ``tolerance`` later.

    Both sides need the ``time`` column. The event is a struct of its time and its other columns,
    which also break ties. This forward as-of join avoids generating row-event pairs: both sides
    are reduced to distinct timestamps and sorted together in time buckets of length ``tolerance``.
    """
    tolerance_us = tolerance // timedelta(microseconds=1)
    time_us = unix_micros(time)
    bucket_start = time_us - pmod(time_us, lit(tolerance_us))
    payload_cols = [name for name in events.columns if name not in (*keys, time)]

    def make_entry(start: Column, timestamp: Column) -> Column:
        return struct(start.alias("_period"), timestamp.alias("_moment"))

    # Replicate each event at the end of the previous bucket so matches can cross the boundary.
    bucket_entries = inline(
        array(
            make_entry(bucket_start, time_us),
            make_entry(bucket_start - tolerance_us, bucket_start),
        )
    )
    bucketed_events = events.select(
        *keys, bucket_entries, struct(time, *payload_cols).alias("event")
    )
    lookup_times = df.select(
        *keys, bucket_start.alias("_period"), time_us.alias("_moment")
    )
    timeline_df = (
        bucketed_events.unionByName(lookup_times, allowMissingColumns=True)
        .groupBy(*keys, "_period", "_moment")
        .agg(
            F.min("event").alias("event"),
            bool_or(col("event").isNull()).alias("_asked"),
        )
    )
    descending_window = Window.partitionBy(*keys, "_period").orderBy(desc("_moment"))
    matches_df = (
        timeline_df.withColumn("event", F.min("event").over(descending_window))
        .filter(
            col("_asked")
            & (unix_micros(col("event")[time]) - col("_moment") <= tolerance_us)
        )
        .select(*keys, timestamp_micros("_moment").alias(time), "event")
    )
    return lookup_join(df, matches_df, [*keys, time])
