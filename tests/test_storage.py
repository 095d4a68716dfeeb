"""Tests for warehouse storage, the spreadsheet CSV export and the catalog."""

import csv
import os
from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, lit

from parcelspark import session
from parcelspark.queries import warehouse as warehouse_queries
from parcelspark.schemas import AREAS, BUILDINGS, OFFICES
from parcelspark.sources import filesystem
from parcelspark.sources.spreadsheet_csv import write_spreadsheet_csv
from parcelspark.sources.warehouse import Warehouse
from tests.support import configured, recorded_plans, rows


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "it's a [folder]", "failing_writes")
    original_df = warehouse.overwrite_table("numbers", spark.range(3))
    warehouse.publish_view("stable_name", "TABLE {}".format, "numbers")
    with pytest.raises(PySparkException):
        warehouse.overwrite_table(
            "numbers", spark.range(9).filter(assert_true("id < 8").isNull())
        )
    assert warehouse.read("numbers").count() == 3
    assert spark.table("failing_writes.stable_name").count() == 3

    warehouse.overwrite_table("numbers", original_df.union(original_df))
    assert Warehouse(spark, warehouse.folder).read("numbers").count() == 6
    assert spark.table("failing_writes.stable_name").count() == 6
    assert original_df.count() == 3


def test_version_cache_is_refreshed_only_after_external_write(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path)
    other_writer = Warehouse(spark, tmp_path)
    listings = []

    def find_spy(spark, folder, pattern):
        listings.extend([pattern] if "*" in pattern else [])
        return filesystem.find(spark, folder, pattern)

    warehouse.save("numbers", spark.range(1), "first")
    monkeypatch.setattr("parcelspark.sources.warehouse.find", find_spy)
    for label in ("batch-0", "batch-1", "batch-1"):
        saved_version = warehouse.save_once("numbers", label, lambda: spark.range(2))
        assert warehouse.current("numbers") == [saved_version]
    assert (saved_version.number, listings) == (3, [])

    other_writer.next_version("numbers", "never written")
    assert warehouse.current("numbers") == [saved_version]
    latest_version = Warehouse(spark, tmp_path).save("numbers", spark.range(3), "other")
    assert (
        warehouse.current("numbers")
        == other_writer.versions("numbers", "other")
        == [latest_version]
    )
    assert latest_version.number == 5


def test_dataset_filter_prunes_buildings_partitions(spark, new_run):
    run = new_run(database="partitioned")
    run.write_buildings(run.inputs.buildings.limit(0))
    assert (
        spark.table("partitioned.buildings").count()
        == run.stored(BUILDINGS).count()
        == 0
    )
    run.write_buildings(run.inputs.buildings)
    with recorded_plans(spark) as plans:
        for df in (spark.table("partitioned.buildings"), run.stored(BUILDINGS)):
            df.filter("dataset = 'amenity'").collect()
    assert ["PartitionFilters: [isnotnull(dataset" in plan for plan in plans] == [
        True,
        True,
    ]


def test_catalog_resolves_relative_warehouse_path(spark, tmp_path):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path), "relative")
    warehouse.overwrite_table("numbers", spark.range(3))
    assert spark.table("relative.numbers").count() == 3


def test_create_tables_registers_empty_typed_tables_and_preserves_files(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path, "recreated")
    original_df = warehouse.overwrite_table("areas", spark.range(3))
    warehouse.create_tables([AREAS])
    recreated_df = spark.table("recreated.areas")
    assert recreated_df.dtypes == [(field.name, field.type) for field in AREAS.fields]
    assert (recreated_df.count(), original_df.count()) == (0, 3)


def test_managed_table_with_same_name_is_not_dropped(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, "shared_with_others")
    spark.range(2).write.saveAsTable("shared_with_others.areas")
    with pytest.raises(ValueError, match="left alone"):
        warehouse.create_tables([AREAS])
    assert spark.table("shared_with_others.areas").count() == 2


def test_scratch_paths_use_session_checkpoint_dir(spark):
    shared_dir = session.get_shared_dir(spark)
    assert spark.conf.get("spark.checkpoint.dir", "") in shared_dir
    assert session.new_scratch_path(spark).startswith(f"{shared_dir}/")
    assert session.get_shared_dir(spark) == shared_dir


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def format_spreadsheet_field(value) -> str:
    if isinstance(value, datetime):
        return f"{value:%d.%m.%Y %H:%M}"
    if isinstance(value, date):
        return f"{value:%d.%m.%Y}"
    if isinstance(value, Decimal):
        return f"{value.normalize():f}".replace(".", ",")
    text = "" if value is None else str(value)
    return '"' + text.replace('"', '""') + '"' if set(text) & set(';"\r\n') else text


def test_csv_export_uses_spreadsheet_formatting(spark, odd_dir, odd_tables):
    # The stored creation timestamp falls in this time zone's spring DST gap.
    with configured(spark, {"spark.sql.session.timeZone": "Europe/Prague"}):
        exported = rows(warehouse_queries.export_buildings_csv(spark, odd_dir))
    assert exported == sorted(
        (
            row["id"],
            row["dataset"],
            ";".join(format_spreadsheet_field(row[c]) for c in BUILDINGS.columns),
        )
        for row in odd_tables["buildings"]
    )


def test_every_export_file_starts_with_bom_and_header(spark, tmp_path):
    export_dir, records = tmp_path / "export", []
    write_spreadsheet_csv(
        spark.range(20).withColumn("text", lit("a\r\nb")), str(export_dir), 3
    )
    for path in export_dir.glob("*.csv"):
        assert path.read_bytes().startswith(b"\xef\xbb\xbfid;text\n")
        with path.open(newline="") as file:
            records += list(csv.reader(file, delimiter=";"))[1:]
    assert sorted(records) == sorted([str(n), "a\r\nb"] for n in range(20))
