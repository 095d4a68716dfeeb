"""Batch and streaming readers for the input tables, using explicit schemas."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    element_at,
    lit,
    replace,
    row_number,
    split,
    unix_millis,
    url_decode,
)

from parcelspark import schemas
from parcelspark.operators.columns import tag_source, union_sources
from parcelspark.operators.joins import lookup_join
from parcelspark.schemas import Table
from parcelspark.sources.delimited import scan_records
from parcelspark.sources.filesystem import escape_glob, find

_FILES_PER_MILLISECOND = 1_000_000


@dataclass(frozen=True)
class InputTables:
    """An input directory with one Parquet file or directory per table, named ``<table>.parquet``.

    A file table may instead be a ``<table>`` directory of raw files; see ``scan_files``.
    ``files_per_batch`` limits the number of new files per streaming micro-batch.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None

    def scan_table(self, table: Table) -> DataFrame:
        """Read a table as a batch, with support for predicate pushdown and column pruning."""
        return self.spark.read.schema(table.ddl).parquet(
            f"{self._prefix(table)}.parquet"
        )

    def stream_table(self, table: Table) -> DataFrame:
        """Read a table as a stream, picking up new files as they arrive."""
        reader = self.spark.readStream.schema(table.ddl)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The streaming file source accepts a single-file path only as a glob pattern.
        return reader.parquet(f"{self._prefix(table)}.{{parquet}}")

    @property
    def buildings(self) -> DataFrame:
        return self.scan_table(schemas.BUILDINGS)

    @property
    def areas(self) -> DataFrame:
        return self.scan_table(schemas.AREAS)

    @property
    def offices(self) -> DataFrame:
        return self.scan_table(schemas.OFFICES)

    @property
    def places(self) -> DataFrame:
        return self.scan_table(schemas.PLACES)

    @property
    def geocode_responses(self) -> DataFrame:
        return self.scan_table(schemas.GEOCODE_RESPONSES)

    @property
    def registry_files(self) -> DataFrame:
        return self._files(schemas.REGISTRY_FILES)

    @property
    def csv_files(self) -> DataFrame:
        """The CSV exports. Raw files can be arbitrarily large, so they are split into records."""
        return self._files(schemas.CSV_FILES, schemas.BUILDING_LINE_END)

    @property
    def workbook_files(self) -> DataFrame:
        return self._files(schemas.WORKBOOK_FILES)

    @property
    def feeds(self) -> DataFrame:
        """The union of both raw feeds, tagged by dataset."""
        return _union_feeds(self.scan_table, schemas.DATASETS)

    def stream_feeds(self, *datasets: str) -> DataFrame:
        """Return the streaming equivalent of ``feeds`` for the given datasets (both by default)."""
        return _union_feeds(self.stream_table, datasets or schemas.DATASETS)

    def _files(self, table: Table, line_end: str | None = None) -> DataFrame:
        raw_dirs = find(self.spark, str(self.folder), table.name)
        return (
            scan_files(self.spark, *raw_dirs, table, line_end)
            if raw_dirs
            else self.scan_table(table)
        )

    def _prefix(self, table: Table) -> str:
        return f"{escape_glob(str(self.folder))}/{table.name}"


def empty_table(spark: SparkSession, ddl: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    typed_df = spark.range(1).select(lit(None).cast(f"struct<{ddl}>").alias("row"))
    return typed_df.select("row.*").limit(0)


def scan_files(
    spark: SparkSession, directory: str, table: Table, line_end: str | None = None
) -> DataFrame:
    """Read raw files into a file table's schema, assigning IDs in modification time order.

    Expects one subdirectory per dataset or registry, such as ``amenity/`` or ``areas/``. If
    ``line_end`` is set, returns one row per record instead of the file content; see ``scan_records``.
    """
    files_df = spark.read.format("binaryFile").load(
        escape_glob(directory), recursiveFileLookup=True
    )
    files_df = files_df.withColumn("path", col("_metadata.file_path"))
    tiebreaker = row_number().over(
        Window.partitionBy("modificationTime").orderBy("path")
    )
    file_id = unix_millis("modificationTime") * _FILES_PER_MILLISECOND + tiebreaker
    path_parts = split(url_decode(replace("path", lit("+"), lit("%2B"))), "/")
    metadata_columns = table.columns[:-1]
    listing_df = files_df.select(
        "path", file_id, element_at(path_parts, -2), element_at(path_parts, -1)
    )
    # Assign IDs on the file listing alone to avoid shuffling the file contents.
    content_df = (
        scan_records(spark, directory, line_end)
        if line_end
        else files_df.select("path", "content")
    )
    joined_df = lookup_join(
        content_df, listing_df.toDF("path", *metadata_columns), ["path"], "inner"
    )
    return joined_df.select(*metadata_columns, *content_df.drop("path").columns)


def _union_feeds(
    read_table: Callable[[Table], DataFrame], datasets: tuple[str, ...]
) -> DataFrame:
    columns = schemas.SOURCE_COLUMNS
    feed_dfs = [
        tag_source(read_table(schemas.FEEDS[dataset]), dataset, columns)
        for dataset in datasets
    ]
    return union_sources(*feed_dfs).select("dataset", "row_id", "exported_at", *columns)
