"""Materialization and size measurement, so broadcast decisions do not rely on Spark's estimates."""

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from parcelspark.session import new_scratch_path, get_shared_dir
from parcelspark.settings import BROADCAST_BYTES
from parcelspark.sources.filesystem import escape_glob

_BYTES_PER_VALUE = 16
_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)


@dataclass(frozen=True)
class Sized:
    """A DataFrame with measured upper bounds on its row count and size in bytes."""

    frame: DataFrame
    rows: int
    bytes: int

    @property
    def is_small(self) -> bool:
        return self.bytes <= BROADCAST_BYTES.get(self.frame.sparkSession)

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it is small, or a sort-merge join hint otherwise.

        Without a hint, Spark uses its own size estimate, which ignores rows added by ``explode``.
        """
        return broadcast(self.frame) if self.is_small else self.frame.hint("merge")

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> "Sized":
        """Apply a transform that adds no rows and at most a few short columns, keeping the bounds."""
        return replace(self, frame=transform(self.frame))


@dataclass(frozen=True)
class SizedWithKeys(Sized):
    """A ``Sized`` that also records the size in bytes of its key columns."""

    keys: Sequence[str]
    key_bytes: int


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def save(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize like ``checkpoint``, but as Parquet, for column pruning and predicate pushdown.

    Save an aggregate before joining it to rows with hot keys: adaptive query execution splits a
    skewed join only if no aggregation shares its stage.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.option("compression", "zstd").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def materialize(df: DataFrame) -> Sized:
    """Checkpoint a DataFrame and measure its size in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(df.observe(observation, *_size_aggregates(df)))
    return Sized(checkpointed_df, **observation.get)


def measure(df: DataFrame) -> Sized:
    """Measure the size of a DataFrame that is cheap to rescan, such as a stored table."""
    return Sized(df, *df.agg(*_size_aggregates(df)).first())


def measure_keys(df: DataFrame, keys: Sequence[str]) -> SizedWithKeys:
    """Measure only the key columns. The full DataFrame is treated as too large to broadcast."""
    key_size = measure(df.select(*keys))
    return SizedWithKeys(df, key_size.rows, sys.maxsize, keys, key_size.bytes)


def measure_written(df: DataFrame, write: Callable[[DataFrame], DataFrame]) -> Sized:
    """Measure a DataFrame as it is written. ``write`` must store it and return the stored data."""
    observation = Observation()
    written_df = write(df.observe(observation, *_size_aggregates(df)))
    return Sized(written_df, **observation.get)


def materialize_with_key_size(
    df: DataFrame,
    keys: Sequence[str],
    materialize_fn: Callable[[DataFrame], Sized] = materialize,
) -> SizedWithKeys:
    """Materialize with ``materialize_fn`` and also measure the key columns in the same pass."""
    observation = Observation()
    sized = materialize_fn(df.observe(observation, *_size_aggregates(df.select(*keys))))
    return SizedWithKeys(
        sized.frame, sized.rows, sized.bytes, keys, observation.get["bytes"]
    )


def ensure_sized(df: DataFrame | Sized) -> Sized:
    """Materialize a DataFrame unless its size is already known."""
    return df if isinstance(df, Sized) else materialize(df)


def has_few_splits(scan: DataFrame) -> bool:
    """Check whether a scan has fewer partitions than cores, which would leave some idle."""
    return (
        scan.rdd.getNumPartitions() < scan.sparkSession.sparkContext.defaultParallelism
    )


def ensure_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a scan with few splits to one partition per core. Large scans are not shuffled."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(num_cores) if has_few_splits(scan) else scan


def _size_aggregates(df: DataFrame) -> list[Column]:
    size_exprs = [str(_BYTES_PER_VALUE * len(df.columns))] + [
        f"coalesce(octet_length(cast(`{field.name}` AS string)), 0)"
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH)
    ]
    return [
        expr("count(*) AS rows"),
        expr(f"coalesce(sum({' + '.join(size_exprs)}), 0) AS bytes"),
    ]
