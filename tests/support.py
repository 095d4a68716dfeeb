"""Helpers to build inputs and to compare results."""

import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelspark import schemas

TABLES = {
    table.name: table
    for table in (
        schemas.BUILDINGS,
        schemas.AREAS,
        schemas.OFFICES,
        *schemas.FEEDS.values(),
        schemas.CSV_FILES,
        schemas.WORKBOOK_FILES,
        schemas.REGISTRY_FILES,
        schemas.PLACES,
        schemas.GEOCODE_RESPONSES,
    )
}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "tinyint": pa.int8(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    schemas.COORDINATE_TYPE: pa.decimal128(10, 7),
}


def write_table(path: Path, name: str, records: list[dict]) -> None:
    """Write records to Parquet with the named input table's schema. Missing fields become null."""
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in TABLES[name].fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(input_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every input table and return the directory path. Omitted tables are written empty."""
    for name in TABLES:
        write_table(input_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(input_dir)


def frame(spark, ddl: str, values: Iterable[tuple]) -> DataFrame:
    """Create a small JVM-backed DataFrame, so that using it starts no Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in values]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
    return connection


def run_duckdb_query(input_dir: str, query: str) -> pa.Table:
    return connect_duckdb(input_dir).sql(query).to_arrow_table()


def rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect a result as a list of tuples, sorted by their non-float values."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return sorted(
        map(tuple, result),
        key=lambda row: [
            (0, 0) if v is None or isinstance(v, float) else (1, v) for v in row
        ],
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that two results match, ignoring row order and allowing a small float tolerance."""
    approx_expected = [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in row
        )
        for row in rows(expected)
    ]
    assert rows(actual) == approx_expected


def distance_km(
    lat: Decimal, lon: Decimal, lat2: Decimal, lon2: Decimal, fraction=0.0
) -> float:
    """Return the planar distance, scaling longitude at `fraction` of the way from lat to lat2."""
    lon_scale = math.cos(math.radians(lat + (lat2 - lat) * Decimal(fraction)))
    return 111.32 * math.sqrt(
        float(lat2 - lat) ** 2 + (float(lon2 - lon) * lon_scale) ** 2
    )


def connected_components(nodes: list, has_edge) -> list[list]:
    """Find the connected components of an undirected graph by comparing all pairs of nodes."""
    groups = []
    for node in nodes:
        adjacent = [
            group for group in groups if any(has_edge(node, other) for other in group)
        ]
        groups = [group for group in groups if group not in adjacent]
        groups.append([member for group in adjacent for member in group] + [node])
    return groups


@contextmanager
def configured(spark, values: Mapping[str, object]):
    """Temporarily set Spark session config values, unsetting them on exit."""
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@contextmanager
def recorded_plans(spark):
    """Capture the physical plan of every checkpoint, collect and Parquet write in the context."""
    plans, dummy_df = [], spark.range(0)

    def wrap_action(action):
        def wrapper(target, *args, **kwargs):
            query_execution = getattr(target, "_df", target)._jdf.queryExecution()
            plans.append(query_execution.sparkPlan().toString())
            return action(target, *args, **kwargs)

        return wrapper

    actions = (
        (dummy_df, "checkpoint"),
        (dummy_df, "collect"),
        (dummy_df.write, "parquet"),
    )
    with pytest.MonkeyPatch.context() as patch:
        for target, name in actions:
            patch.setattr(type(target), name, wrap_action(getattr(type(target), name)))
        with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            yield plans


def find_file_scans(plans: list[str], path: str) -> list[str]:
    """Return the FileScan lines in the plans that contain `path` as a substring."""
    return [
        line
        for line in "\n".join(plans).splitlines()
        if "FileScan" in line and path in line
    ]


def count_shuffled_rows(collected_df: DataFrame) -> int:
    """Return the total shuffle records written by a DataFrame that has already been collected."""

    def count_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_subtree(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            count_subtree(children.apply(n)) for n in range(children.size())
        )

    return count_subtree(
        collected_df._jdf.queryExecution().executedPlan().executedPlan()
    )


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )
