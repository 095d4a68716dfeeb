"""The run context passed to every job: input tables, output warehouse and run timestamp."""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from parcelspark.operators.linking import AreaRegistry
from parcelspark.operators.merge import set_audit_timestamps
from parcelspark.operators.sizing import (
    Sized,
    measure,
    measure_written,
    materialize_with_key_size,
)
from parcelspark.schemas import (
    AREAS,
    BUILDINGS,
    BUILDING_KEY,
    BUILDINGS_WITH_AREA_KEY,
    Table,
)
from parcelspark.sources.inputs import InputTables
from parcelspark.sources.keyed_table import KeyedTable
from parcelspark.sources.warehouse import TableLayout, TableVersion, Warehouse

log = logging.getLogger("parcelspark")


@dataclass(frozen=True)
class Run:
    """Context for one job execution. ``figures`` holds the reported metrics, keyed by subject."""

    inputs: InputTables
    warehouse: Warehouse
    time: datetime
    name: str = "run"
    figures: dict[str, dict[str, object]] = field(default_factory=dict)

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        run_time: datetime,
        database: str | None = None,
    ) -> "Run":
        """Create a run from paths. If ``database`` is set, tables are published to the catalog."""
        return cls(
            InputTables(spark, input_dir),
            Warehouse(spark, output_dir, database),
            run_time,
        )

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def label(self) -> str:
        """The label for table versions this run writes. A restart must use the same run time."""
        return f"{self.name}-{self.time:%Y%m%dT%H%M%S}"

    def named(self, name: str) -> "Run":
        """Return a copy with the given job name, isolating its checkpoints from other jobs."""
        return replace(self, name=name)

    def taking(self, files_per_batch: int | None) -> "Run":
        """Return a copy whose streams read at most ``files_per_batch`` files per micro-batch."""
        return replace(
            self, inputs=replace(self.inputs, files_per_batch=files_per_batch)
        )

    def stored(self, table: Table) -> DataFrame:
        """Read a table from the warehouse, falling back to the inputs if it is not yet written."""
        current_version = self.warehouse.current(table.name)
        return (
            self.warehouse.read(table.name)
            if current_version
            else self.inputs.scan_table(table)
        )

    def adopt(self, table: Table) -> DataFrame:
        """Like ``stored``, but copy the table to the warehouse if it only exists in the inputs."""
        if self.warehouse.current(table.name):
            self.warehouse.publish(table.name)
            return self.warehouse.read(table.name)
        rows = self.inputs.scan_table(table)
        return (
            self.write_buildings(rows)
            if table is BUILDINGS
            else self.write(table.name, rows)
        )

    @property
    def buildings(self) -> KeyedTable:
        """The keyed building table, for point lookups and small updates."""

        def load_initial_rows() -> DataFrame:
            return self.fill_area_keys(self.inputs.buildings)

        return KeyedTable(
            self.warehouse,
            BUILDINGS.name,
            BUILDING_KEY,
            load_initial_rows,
            BUILDINGS.partition_by,
        )

    def fill_area_keys(self, buildings: DataFrame) -> DataFrame:
        """Fill missing ``area_key`` values from the stored area table."""
        return AreaRegistry(self.stored(AREAS)).fill_area_key(buildings)

    def report(self, subject: str, **metrics: object) -> None:
        """Log metrics and record them in ``figures`` for the caller."""
        self.figures.setdefault(subject, {}).update(metrics)
        log.info(
            "%s: %s",
            subject,
            ", ".join(f"{name}={value}" for name, value in metrics.items()),
        )

    def write(
        self,
        table: str,
        rows: DataFrame,
        layout: TableLayout = TableLayout(),
        **metrics: Column,
    ) -> DataFrame:
        """Overwrite a table and return the written data.

        The row count and the aggregates in ``metrics`` are computed in the same pass and reported.
        """
        observed_df, observation = _observe_metrics(
            rows, {"rows": count("*"), **metrics}
        )
        written_df = self.warehouse.overwrite_table(
            table, observed_df, self.label, layout
        )
        self.report(table, **observation.get)
        return written_df

    def write_buildings(self, rows: DataFrame, **metrics: Column) -> DataFrame:
        """Overwrite the building table, using the same schema for every job."""
        keyed_df = rows if "area_key" in rows.columns else self.fill_area_keys(rows)
        layout = TableLayout(BUILDINGS.partition_by, BUILDING_KEY)
        return self.write(
            BUILDINGS.name,
            keyed_df.select(*BUILDINGS_WITH_AREA_KEY.columns),
            layout,
            **metrics,
        )

    def update_buildings(self, tracked_df: DataFrame, **metrics: Column) -> DataFrame:
        """Set audit timestamps on changed buildings and write the table.

        ``metrics`` may use ``merge.has_changed``.
        """
        observed_df, observation = (
            _observe_metrics(tracked_df, metrics) if metrics else (tracked_df, None)
        )
        written_df = self.write_buildings(set_audit_timestamps(observed_df, self.time))
        if observation:
            self.report(BUILDINGS.name, **observation.get)
        return written_df

    def written(self, table: str) -> list[TableVersion]:
        """Return the table versions committed by this run, including those before a restart."""
        return self.warehouse.versions(table, self.label)

    def resume(self, table: str, step: Callable[[], DataFrame]) -> DataFrame:
        """Run a step whose last write is ``table``, skipping it if this run already completed it.

        Returns the version written by this run. The catalog still points to the latest version.
        """
        versions = self.written(table)
        if not versions:
            return step()
        log.info("%s: already written by %s", table, self.label)
        self.warehouse.publish(table)
        return self.warehouse.scan(versions[-1:])

    def write_once(
        self,
        table: str,
        rows: Callable[[], DataFrame],
        layout: TableLayout = TableLayout(),
    ) -> DataFrame:
        """Write a table unless this run has already written it. See ``resume``."""
        return self.resume(table, lambda: self.write(table, rows(), layout))

    def write_measured(
        self, table: str, rows: Callable[[], DataFrame], keys: Sequence[str] = ()
    ) -> Sized:
        """Like ``write_once``, but collect size statistics for a later join or merge on ``keys``.

        Statistics are collected during the write, so only a restart needs an extra scan.
        """
        if self.written(table):
            return measure(self.write_once(table, rows))
        persist = partial(
            measure_written, write=lambda df: self.write_once(table, lambda: df)
        )
        return (
            materialize_with_key_size(rows(), keys, persist)
            if keys
            else persist(rows())
        )

    def together(self, *steps: Callable[[], object]) -> list:
        """Run independent steps concurrently so that small steps do not leave executors idle."""
        with_session = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor(len(steps)) as pool:
            futures = [pool.submit(with_session(step)) for step in steps]
        return [future.result() for future in futures]


def _observe_metrics(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(
            observation, *[expr.alias(name) for name, expr in metrics.items()]
        ),
        observation,
    )
