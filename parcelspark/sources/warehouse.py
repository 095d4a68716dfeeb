"""Versioned output tables with atomic writes."""

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from parcelspark.functions.text import sql_literal
from parcelspark.operators.columns import quote_name
from parcelspark.operators.merge import replace_by_key
from parcelspark.operators.sizing import measure_keys
from parcelspark.schemas import Table
from parcelspark.sources import filesystem
from parcelspark.sources.filesystem import SUCCESS_MARKER_OPTIONS, escape_glob, find

# Internal partition column of a bucketed table, hidden from readers.
BUCKET_COLUMN = "key_bucket"
# Label prefix for delta versions, which hold only the changes since the last full version.
CHANGES_PREFIX = "changes-"

_VERSION_DIR_PATTERN = re.compile(r".*/v(?P<number>[0-9]+)-(?P<label>[^/]*)")
_METADATA_FILE = "_table.json"
# Contains an empty marker directory for each version number reserved by a writer.
_NUMBERS_DIR = "_numbers"
_MAX_CACHED_VERSIONS = 64


@dataclass(frozen=True, order=True)
class TableVersion:
    """One Parquet directory of a table. The label identifies the step or batch that wrote it."""

    number: int
    label: str
    path: str


@dataclass(frozen=True)
class TableLayout:
    """A version's partition columns, merge keys and bucket count."""

    partition_by: Sequence[str] = ()
    keys: Sequence[str] = ()
    buckets: int = 1


class Warehouse:
    """A store of versioned tables, kept in Parquet directories ``<table>/v<number>-<label>``.

    Every write goes to a new directory and is committed only once Spark writes its ``_SUCCESS``
    marker. As a result, readers never see partial writes, a job can read the table it overwrites,
    and a restarted job can detect completed steps. Versions are never deleted. Concurrent writers
    to the same table are not supported.

    If ``database`` is set, each table is also registered and kept current in the Spark catalog.
    """

    def __init__(self, spark: SparkSession, root_dir: str, database: str | None = None):
        self.spark = spark
        self.folder = filesystem.qualify_path(spark, str(root_dir))
        self.database = database
        self._listed: dict[str, list[TableVersion]] = {}
        # Versions are immutable, so cache them to avoid listing their files for every batch.
        self._open = lru_cache(_MAX_CACHED_VERSIONS)(self._open)
        self.size = lru_cache(_MAX_CACHED_VERSIONS)(self.size)
        if database:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quote_name(database)} "
                f"LOCATION {sql_literal(f'{self.folder}/_catalog')}"
            )

    def versions(self, name: str, label: str | None = None) -> list[TableVersion]:
        """Return a table's committed versions, oldest first, optionally filtered by label."""
        if label is None:
            markers = find(self.spark, f"{self.folder}/{name}", "v*/_SUCCESS")
            return sorted(
                _version(marker.removesuffix("/_SUCCESS")) for marker in markers
            )
        matching_versions = [
            version for version in self._folders(name) if version.label == label
        ]
        return list(filter(self._is_complete, matching_versions))

    def current(self, name: str) -> list[TableVersion]:
        """Return the latest committed full version, followed by its latest delta, if any."""
        deltas = []
        for version in reversed(self._folders(name)):
            is_full = not version.label.startswith(CHANGES_PREFIX)
            if (is_full or not deltas) and self._is_complete(version):
                if is_full:
                    return [version, *deltas]
                deltas.append(version)
        return []

    def layout(self, version: TableVersion) -> TableLayout:
        return self._open(version)[1]

    def size(self, version: TableVersion) -> int:
        """Return the total size of a version's files in bytes."""
        return filesystem.get_dir_size(self.spark, version.path)

    def scan(self, versions: Sequence[TableVersion]) -> DataFrame:
        """Read a single version, or the union of several unpartitioned versions."""
        latest_df = self._open(versions[-1])[0]
        if len(versions) == 1:
            return latest_df
        paths = [escape_glob(version.path) for version in versions]
        return self.spark.read.schema(latest_df.schema).parquet(*paths)

    def read(self, name: str, bucket_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the current snapshot of a table or of selected buckets, isolated from later writes."""
        versions = self._existing(name, self.current(name))
        bucket_filter = (
            lit(True) if bucket_ids is None else col(BUCKET_COLUMN).isin(bucket_ids)
        )
        base_df, *delta_dfs = (
            self.scan([version]).filter(bucket_filter).drop(BUCKET_COLUMN)
            for version in versions
        )
        if not delta_dfs:
            return base_df
        keys = self.layout(versions[-1]).keys
        return replace_by_key(base_df, measure_keys(*delta_dfs, keys), keys)

    def read_all(self, name: str) -> DataFrame:
        """Read all versions of an append-only table, such as the micro-batches of a stream."""
        return self.scan(self._existing(name, self.versions(name)))

    def next_version(self, name: str, label: str) -> TableVersion:
        """Reserve the next version. Version numbers are never reused, even if the write fails."""
        versions = self._folders(name)
        number = versions[-1].number + 1 if versions else 1
        while self._is_taken(name, number):
            number += 1
        filesystem.make_dirs(
            self.spark, f"{self.folder}/{name}/{_NUMBERS_DIR}/{number}"
        )
        version = TableVersion(
            number, label, f"{self.folder}/{name}/v{number:06d}-{label}"
        )
        self._listed[name] = [*versions, version]
        return version

    def save(
        self, name: str, df: DataFrame, label: str, layout: TableLayout = TableLayout()
    ) -> TableVersion:
        """Write a new version without publishing it to the catalog."""
        version = self.next_version(name, label)
        metadata_json = json.dumps({"schema": df.schema.jsonValue(), **asdict(layout)})
        filesystem.write_text(
            self.spark, f"{version.path}/{_METADATA_FILE}", metadata_json
        )
        writer = df.write.options(**SUCCESS_MARKER_OPTIONS).partitionBy(
            *layout.partition_by
        )
        writer.mode("append").parquet(version.path)
        return version

    def save_once(
        self,
        name: str,
        label: str,
        build_df: Callable[[], DataFrame],
        layout: TableLayout = TableLayout(),
    ) -> TableVersion:
        """Save idempotently, reusing the committed version with this label if one exists."""
        committed = self.versions(name, label)
        return (
            committed[-1] if committed else self.save(name, build_df(), label, layout)
        )

    def overwrite_table(
        self,
        name: str,
        df: DataFrame,
        label: str = "full",
        layout: TableLayout = TableLayout(),
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the new version."""
        version = self.save(name, df, label, layout)
        self.publish(name)
        return self.scan([version])

    def publish(self, name: str) -> None:
        """Atomically point the catalog at a table's current snapshot, if a database is set.

        Partitioned and merge-on-read tables need a view for the switch to be atomic.
        """
        if not self.database:
            return
        base, *deltas = self._existing(name, self.current(name))
        layout = self.layout([base, *deltas][-1])
        if layout.keys or layout.partition_by:
            query = self._select(base)
            for delta_query in map(self._select, deltas):
                join_keys = ", ".join(map(quote_name, layout.keys))
                query = f"{query} ANTI JOIN ({delta_query}) USING ({join_keys}) UNION ALL {delta_query}"
            self._define_view(name, query)
            return
        table = self.qualified(name)
        df = self.scan([base])
        if (
            self._kind(name) == "EXTERNAL"
            and self.spark.table(table).dtypes == df.dtypes
        ):
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION {_escape_location(base.path)}"
            )
        else:
            self._recreate(name, df.schema.toDDL(), base.path)

    def publish_view(
        self, view: str, build_query: Callable[..., str], *tables: str
    ) -> None:
        """Publish ``build_query(*tables)`` as a view that reflects later updates to the tables.

        Without a database, create a temporary view over the tables' current snapshots instead.
        """
        if self.database:
            self._define_view(view, build_query(*map(self.qualified, tables)))
        else:
            query = build_query(*[f"{{{name}}}" for name in tables])
            df = self.spark.sql(query, **{name: self.read(name) for name in tables})
            df.createOrReplaceTempView(view)

    def create_tables(self, tables: Sequence[Table]) -> None:
        """Recreate the catalog tables empty, with their declared schemas, if a database is set."""
        for table in tables if self.database else ():
            if table.partition_by:
                self._define_view(
                    table.name, f"SELECT * FROM {_empty_relation_sql(table.ddl)}"
                )
            else:
                empty_dir = f"{self.folder}/{table.name}/empty"
                filesystem.make_dirs(self.spark, empty_dir)
                self._recreate(table.name, table.ddl, empty_dir)

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{quote_name(self.database)}.{quote_name(name)}"

    def _folders(self, name: str) -> list[TableVersion]:
        """List all versions, including uncommitted ones.

        Streams add one per batch, so the listing is cached until another writer adds a version.
        """
        versions = self._listed.get(name)
        if not versions or self._is_taken(name, versions[-1].number + 1):
            versions = sorted(
                map(_version, find(self.spark, f"{self.folder}/{name}", "v*"))
            )
            self._listed[name] = versions
        return versions

    def _is_taken(self, name: str, number: int) -> bool:
        return filesystem.exists(
            self.spark, f"{self.folder}/{name}/{_NUMBERS_DIR}/{number}"
        )

    def _is_complete(self, version: TableVersion) -> bool:
        return filesystem.exists(self.spark, f"{version.path}/_SUCCESS")

    def _existing(self, name: str, versions: list[TableVersion]) -> list[TableVersion]:
        if not versions:
            raise LookupError(f"no table {name} has been written to {self.folder}")
        return versions

    def _open(self, version: TableVersion) -> tuple[DataFrame, TableLayout]:
        """Load a version's DataFrame and layout.

        The stored schema preserves the position and type of partition columns, even with no rows.
        """
        path = escape_glob(version.path)
        metadata_paths = find(self.spark, version.path, _METADATA_FILE)
        if not metadata_paths:
            return self.spark.read.parquet(path), TableLayout()
        metadata = json.loads(filesystem.read_text(self.spark, *metadata_paths))
        schema = StructType.fromJson(metadata.pop("schema"))
        df = self.spark.read.schema(schema).parquet(path)
        return df.selectExpr(*map(quote_name, schema.names)), TableLayout(**metadata)

    def _select(self, version: TableVersion) -> str:
        schema = self.scan([version]).drop(BUCKET_COLUMN).schema
        source = f"parquet.{quote_name(escape_glob(version.path))}"
        if not find(self.spark, version.path, "[^_.]*"):
            source = _empty_relation_sql(schema.toDDL())
        return f"SELECT {', '.join(map(quote_name, schema.names))} FROM {source}"

    def _kind(self, name: str) -> str | None:
        """Return the catalog table type, or None if the table does not exist.

        Only ``EXTERNAL`` and ``VIEW`` are allowed, because neither owns its data files.
        """
        table = self.qualified(name)
        catalog = self.spark.catalog
        table_type = (
            catalog.getTable(table).tableType if catalog.tableExists(table) else None
        )
        if table_type not in (None, "EXTERNAL", "VIEW"):
            raise ValueError(
                f"{table} was not made by this warehouse and is left alone"
            )
        return table_type

    def _define_view(self, name: str, query: str) -> None:
        """Create or alter a view.

        Avoids ``CREATE OR REPLACE``, which drops the view first and could fail concurrent readers.
        """
        view = self.qualified(name)
        table_type = self._kind(name)
        if table_type == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {view}")
        self.spark.sql(
            f"{'ALTER' if table_type == 'VIEW' else 'CREATE'} VIEW {view} AS {query}"
        )

    def _recreate(self, name: str, ddl: str, path: str) -> None:
        table = self.qualified(name)
        if table_type := self._kind(name):
            self.spark.sql(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {table}"
            )
        self.spark.sql(
            f"CREATE TABLE {table} ({ddl}) USING parquet LOCATION {_escape_location(path)}"
        )


def _version(path: str) -> TableVersion:
    match = _VERSION_DIR_PATTERN.fullmatch(path)
    return TableVersion(int(match["number"]), match["label"], path)


def _escape_location(path: str) -> str:
    """Return a path as a glob-escaped SQL literal, since Spark treats table locations as globs."""
    return sql_literal(escape_glob(path))


def _empty_relation_sql(ddl: str) -> str:
    return f"inline(cast(array() AS array<struct<{ddl}>>))"
