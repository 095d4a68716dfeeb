"""Wrapper for running a streaming job and reading its result."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from parcelspark.jobs.run import Run

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Stream:
    """A streaming job that checkpoints to the warehouse and resumes from there on restart.

    If ``growing_state`` is set, state is stored in RocksDB instead of on the heap, unless the
    session already configures a state store provider.
    """

    run: Run
    name: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]
    growing_state: bool = False

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start with a trigger interval such as ``"1 minute"``, or ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_path = f"{self.run.warehouse.folder}/_streams/{self.name}"
        writer = self.writer.option("checkpointLocation", checkpoint_path).trigger(
            **trigger
        )
        conf = self.run.spark.conf
        if not self.growing_state or conf.get(_STATE_STORE_PROVIDER_KEY, None):
            return writer.start()
        # The query copies the session config on start, so the override can be unset afterwards.
        conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            conf.unset(_STATE_STORE_PROVIDER_KEY)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the current result."""
        self.start().awaitTermination()
        return self.result()
