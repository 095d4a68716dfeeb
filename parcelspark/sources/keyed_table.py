"""Tables with key lookups and upserts whose cost scales with the batch size."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from parcelspark.operators.merge import replace_by_key
from parcelspark.settings import BUCKET_BYTES
from parcelspark.sources.warehouse import (
    BUCKET_COLUMN,
    CHANGES_PREFIX,
    TableLayout,
    TableVersion,
    Warehouse,
)

_MAX_BUCKETS = 65_536
# Rebucket the table once its buckets grow to this multiple of their target size.
_BUCKET_GROWTH_FACTOR = 4


class KeyedTable:
    """A merge-on-read table: a full base version plus one cumulative delta version.

    ``initial`` provides the initial rows. For lookups, the table is bucketed by a hash of
    ``locality``, which defaults to the key. A custom expression must never change for a given key.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        initial: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
        locality: Column | None = None,
    ):
        self._warehouse = warehouse
        self._name = name
        self._keys = keys
        self._initial = initial
        self._partition_by = partition_by
        self._locality = xxhash64(*keys) if locality is None else locality

    def read(self) -> DataFrame:
        """Read the current snapshot, or the initial rows if nothing has been written."""
        current_versions = self._warehouse.current(self._name)
        return self._warehouse.read(self._name) if current_versions else self._initial()

    def read_near(self, df: DataFrame, locality: Column | None = None) -> DataFrame:
        """Read only the buckets that the rows of ``df``, or their ``locality`` values, hash to."""
        versions = self._versions()
        num_buckets = self._warehouse.layout(versions[0]).buckets
        if self._buckets_for(versions) >= _BUCKET_GROWTH_FACTOR * num_buckets:
            num_buckets = self._compact()
        if num_buckets == 1:
            return self._warehouse.read(self._name)
        bucket_expr = _bucket_id(
            self._locality if locality is None else locality, num_buckets
        )
        bucket_ids = [
            bucket_id for (bucket_id,) in df.select(bucket_expr).distinct().collect()
        ]
        return self._warehouse.read(self._name, bucket_ids)

    def merge(self, label: str, build_changes: Callable[[], DataFrame]) -> None:
        """Upsert rows, at most one per key, unless this label is already committed.

        The table is compacted once the total bytes spent rewriting the delta roughly equal the
        cost of a full rewrite.
        """
        warehouse = self._warehouse
        if not self._is_done(label):
            delta_df = build_changes()
            base, *prior_deltas = self._versions()
            num_buckets = warehouse.layout(base).buckets
            delta_df = delta_df.withColumn(
                BUCKET_COLUMN, _bucket_id(self._locality, num_buckets)
            )
            delta_df = delta_df.select(*warehouse.scan([base]).columns)
            if prior_deltas:
                delta_df = replace_by_key(
                    warehouse.scan(prior_deltas), delta_df, self._keys
                ).hint("rebalance")
            delta = warehouse.save(
                self._name,
                delta_df,
                CHANGES_PREFIX + label,
                TableLayout(keys=self._keys),
            )
            if warehouse.size(delta) * (
                delta.number - base.number
            ) >= 2 * warehouse.size(base):
                self._compact()
        warehouse.publish(self._name)

    def overwrite(self, label: str, build_df: Callable[[], DataFrame]) -> None:
        """Overwrite the table, unless an overwrite or merge with this label is already committed."""
        if not self._is_done(label):
            self._warehouse.save(
                self._name,
                build_df(),
                label,
                TableLayout(self._partition_by, self._keys),
            )
        self._warehouse.publish(self._name)

    def _is_done(self, label: str) -> bool:
        return any(
            self._warehouse.versions(self._name, prefix + label)
            for prefix in (CHANGES_PREFIX, "")
        )

    def _versions(self) -> list[TableVersion]:
        """Return the current versions. If none exist, write the initial rows as a stable base."""
        layout = TableLayout(self._partition_by, self._keys)
        current_versions = self._warehouse.current(self._name)
        return current_versions or [
            self._warehouse.save(self._name, self._initial(), "initial", layout)
        ]

    def _buckets_for(self, versions: list[TableVersion]) -> int:
        total_bytes = sum(map(self._warehouse.size, versions))
        return min(
            math.ceil(total_bytes / BUCKET_BYTES.get(self._warehouse.spark)),
            _MAX_BUCKETS,
        )

    def _compact(self) -> int:
        """Compact the table into one version, rebucketed for its size. Return the bucket count."""
        num_buckets = self._buckets_for(self._versions())
        layout = TableLayout(
            [*self._partition_by, BUCKET_COLUMN], self._keys, num_buckets
        )
        df = self.read().withColumn(
            BUCKET_COLUMN, _bucket_id(self._locality, num_buckets)
        )
        df = df.hint("rebalance", *layout.partition_by)
        self._warehouse.save(self._name, df, "compacted", layout)
        return num_buckets


def _bucket_id(locality: Column, num_buckets: int) -> Column:
    return pmod(F.hash(locality), lit(num_buckets))
