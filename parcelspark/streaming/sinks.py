"""Idempotent micro-batch sinks. Replaying a batch leaves the table unchanged."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from parcelspark.sources.warehouse import TableVersion, Warehouse


@dataclass(frozen=True)
class BatchTable:
    """A warehouse table that stores one version per micro-batch."""

    warehouse: Warehouse
    name: str

    def save(self, batch_id: int, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Write the batch if it has not been written yet, and return its stored rows."""
        return self.warehouse.scan(
            [self.warehouse.save_once(self.name, f"batch-{batch_id}", build_df)]
        )

    def save_stateful(self, batch_id: int, df: DataFrame) -> None:
        """Like ``save``, but evaluate ``df`` even on replay so the streaming state advances."""
        if self.saved(batch_id):
            df.write.format("noop").mode("append").save()
        self.save(batch_id, lambda: df)

    def saved(self, batch_id: int) -> list[TableVersion]:
        """Return the version written by this batch as a list, which is empty if there is none."""
        return self.warehouse.versions(self.name, f"batch-{batch_id}")

    def all_rows(self) -> DataFrame:
        """Read the rows of all batches written so far."""
        return self.warehouse.read_all(self.name)
