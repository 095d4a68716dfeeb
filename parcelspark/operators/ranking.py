"""Ranking and deduplication. Each task reduces its rows before the shuffle to limit skew."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from parcelspark.operators.sizing import save

# ``monotonically_increasing_id`` uses this many low bits for the row, the rest for the partition ID.
_ROW_BITS = 33


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit before the shuffle for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order."""
    return top_per_group(df, keys, order_by, 1).drop("rank")


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values."""
    return get_first_per_key(df, keys, [desc(column) for column in order_by])


def take_batch(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows in global sort order."""
    return df.orderBy(*order_by).limit(n)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 0-based row number without a single-partition sort. Reads the data twice.

    Rows are range-partitioned and sorted, then offset by the row count of all preceding
    partitions. Only the partition sizes are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = save(sorted_df.withColumn(output_col, monotonically_increasing_id()))
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    offset_array = from_json(lit(str(list(offsets))), "array<long>")
    return indexed_df.withColumn(
        output_col, offset_array[partition_id] + col(output_col) % (1 << _ROW_BITS)
    )
