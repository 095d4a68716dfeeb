"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from parcelspark.operators.joins import lookup_join
from parcelspark.operators.sizing import checkpoint


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str, bucket: Column
) -> DataFrame:
    """Compute each group's ``median`` and count ``n``, averaging the middle two if ``n`` is even.

    Spark's ``median`` collects all values of a group in one task. This instead locates the median
    with a histogram over ``bucket``, a coarse non-decreasing function of the value, and sorts only
    the values in the median buckets. Duplicate values are pre-aggregated and shuffled as one row.
    Group columns and values must not be null.
    """
    value_counts = checkpoint(
        df.groupBy(*group_cols, value_col).count().withColumn("_bucket", bucket)
    )
    histogram = value_counts.groupBy(*group_cols, "_bucket").agg(
        F.sum("count").alias("count")
    )
    group_window = Window.partitionBy(*group_cols)
    median_buckets = _filter_median_ranks(
        histogram.withColumn("n", F.sum("count").over(group_window)),
        F.sum("count").over(group_window.orderBy("_bucket")),
    ).selectExpr(*group_cols, "_bucket", "n", "_up_to - count AS _below")

    bucket_keys = [*group_cols, "_bucket"]
    candidates_df = lookup_join(value_counts, median_buckets, bucket_keys, "inner")
    middle_values = _filter_median_ranks(
        candidates_df,
        col("_below")
        + F.sum("count").over(Window.partitionBy(*bucket_keys).orderBy(value_col)),
    )
    median = ((F.min(value_col) + F.max(value_col)) / 2).cast("double")
    return middle_values.groupBy(*group_cols, "n").agg(median.alias("median"))


def _filter_median_ranks(counts_df: DataFrame, running_total: Column) -> DataFrame:
    """Keep rows whose rank range includes the lower or upper median rank."""
    return counts_df.withColumn("_up_to", running_total).filter(
        "_up_to >= (n + 1) DIV 2 AND _up_to - count <= n DIV 2"
    )
