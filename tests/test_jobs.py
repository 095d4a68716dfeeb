"""Tests for batch job behavior: restarts, reruns, quarantined records and metrics."""

import logging
import re
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from parcelspark import cli
from parcelspark.jobs import backfills, loads
from parcelspark.operators.merge import select_keys
from parcelspark.operators.sizing import measure
from parcelspark.queries import geocoding_sql
from parcelspark.queries.common_sql import with_audit_timestamps
from parcelspark.queries.feeds_sql import BUILDING_VALUES
from parcelspark.schemas import AREAS, BUILDINGS, BUILDING_KEY, OFFICES, SOURCE_COLUMNS
from parcelspark.settings import BROADCAST_BYTES
from parcelspark.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    configured,
    recorded_plans,
    rows,
    find_file_scans,
    run_duckdb_query,
    write_tables,
)


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@pytest.mark.parametrize(
    "job",
    [
        loads.load_areas,
        loads.upsert_feeds,
    ],
)
def test_job_rerun_is_idempotent(new_run, job):
    first_result_df = job(new_run())
    rerun = new_run(time=datetime(2026, 1, 1))
    assert_same_rows(job(rerun), first_result_df)
    change_counts = {
        k: n for k, n in rerun.figures.get("buildings", {}).items() if k != "rows"
    }
    assert not any(change_counts.values())


@pytest.mark.parametrize("earlier", [loads.load_buildings_csv])
def test_restarting_completed_run_does_not_restore_stale_rows(spark, new_run, earlier):
    original_rows = rows(earlier(new_run(database="restarted")))
    latest_df = loads.upsert_feeds(new_run(database="restarted"))
    assert rows(earlier(new_run(database="restarted"))) == original_rows
    assert_same_rows(spark.table("restarted.buildings"), latest_df)
    assert_same_rows(new_run().stored(BUILDINGS), latest_df)


def test_upsert_does_not_rescan_batch_to_measure_keys(spark, new_run):
    batch = loads.load_feed_batch(new_run())
    with configured(spark, {BROADCAST_BYTES.key: 0}), recorded_plans(spark) as plans:
        keys = select_keys(batch, BUILDING_KEY)
    measured = measure(batch.frame.select(*BUILDING_KEY))
    assert (plans, keys.rows, keys.bytes) == ([], measured.rows, measured.bytes)


def test_rejected_feed_rows_are_quarantined_unchanged(new_run):
    run = new_run()
    invalid_keys_df = loads.validate_feeds(run).select("dataset", "row_id")
    columns = ["dataset", "row_id", "exported_at", *SOURCE_COLUMNS]
    invalid_df = run.inputs.feeds.join(
        invalid_keys_df, invalid_keys_df.columns, "semi"
    ).select(*columns)
    assert_same_rows(
        run.warehouse.read("rejected_feed_rows").select(*columns), invalid_df
    )
    assert (
        run.figures["feeds"]["accepted"] + invalid_df.count()
        == run.inputs.feeds.count()
    )


def test_unreadable_files_are_reported_and_skipped(new_run, caplog):
    run = new_run()
    assert {
        row.file_id for row in loads.read_registry_versions(run, AREAS).collect()
    } == {1, 3}
    assert [record.levelno for record in caplog.records].count(logging.ERROR) == 1
    (unreadable,) = run.warehouse.read("unreadable_areas_files").collect()
    assert unreadable.reason == "missing headers: KRAJ_KOD"
    assert loads.stage_workbooks(run).count() == 112
    assert [
        row.file_id for row in run.warehouse.read("rejected_workbooks").collect()
    ] == [4]


def test_missing_or_unreadable_file_does_not_truncate_registry(
    new_run, odd_tables, tmp_path
):
    input_dir = write_tables(
        tmp_path / "in", {"registry_files": odd_tables["registry_files"][:1]}
    )
    run = new_run(inputs=input_dir)
    with pytest.raises(LookupError):
        loads.load_offices(run)
    with pytest.raises(ValueError, match="lacks headers"):
        loads.load_areas(run, by_header=True)
    assert run.warehouse.versions("offices") == run.warehouse.versions("areas") == []


def test_backfill_is_independent_of_batch_size_and_interruptions(new_run, odd_dir):
    assert backfills.backfill_in_batches(new_run(), batch_size=8, max_batches=1) is None
    assert new_run().warehouse.versions("buildings") == []
    while (
        result_df := backfills.backfill_in_batches(new_run(), 30, max_batches=2)
    ) is None:
        pass

    warehouse = new_run().warehouse
    assert_same_rows(
        result_df, run_duckdb_query(odd_dir, geocoding_sql.GEOCODE_BACKFILL_RESUME)
    )
    backfill_sql = geocoding_sql.with_reverse_geocoding(
        geocoding_sql.with_forward_geocoding("buildings")
    )
    expected = run_duckdb_query(
        odd_dir, with_audit_timestamps(backfill_sql, BUILDING_VALUES)
    )
    assert_same_rows(warehouse.read("buildings").drop("area_key"), expected)
    for table in ("forward_batches", "reverse_batches"):
        labels = [version.label for version in warehouse.versions(table)]
        assert 1 < len(labels) == len(set(labels))


def test_backfill_batches_prune_partitions_and_stay_bounded_under_request_skew(
    spark, new_run
):
    run = new_run()
    null_columns = {
        "lat": lit(None).cast("decimal(10,7)"),
        "street": lit(None).cast("string"),
    }
    shared_request = {"town": lit("Lhota"), "postcode": lit("1"), **null_columns}
    run.write_buildings(run.inputs.buildings.withColumns(shared_request))
    backfills.backfill_in_batches(run, batch_size=50, max_batches=0)
    with recorded_plans(spark) as plans:
        backfills.backfill_in_batches(run, batch_size=50, max_batches=5)

    sizes = [
        run.warehouse.scan([v]).count()
        for v in run.warehouse.versions("forward_batches")
    ]
    assert len(sizes) == 5 and max(sizes) < 75
    _, *scans = find_file_scans(plans, "/forward_backlog/") + find_file_scans(
        plans, "/forward_batch_answers/"
    )
    assert scans and all(
        re.search(r"Filters: \[[^\]]*\(batch#\d+ = \d", scan) for scan in scans
    )
    assert sum("PartitionFilters: [isnotnull(batch" in scan for scan in scans) >= 5


def test_cli_runs_job_stream_and_query_commands(spark, odd_dir, tmp_path):
    path_args = ["--inputs", odd_dir, "--warehouse", str(tmp_path)]
    cli.main(
        [
            "job",
            "backfill-addresses",
            *path_args,
            "--on-null=keep",
            "--run-time=2030-01-02",
        ]
    )
    cli.main(["stream", "daily-quality", *path_args])
    cli.main(
        [
            "query",
            "table_counts",
            "--inputs",
            odd_dir,
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    warehouse = Warehouse(spark, tmp_path)
    timestamps = {row.updated_at for row in warehouse.read("buildings").collect()}
    assert max(timestamps) == datetime(2030, 1, 2)
    assert warehouse.read("daily_quality").count() > 0
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 4


@pytest.mark.parametrize(
    "job", [backfills.backfill_positions, backfills.backfill_addresses]
)
def test_small_geocoding_result_is_merged_in_one_scan(spark, new_run, job):
    with recorded_plans(spark) as plans:
        job(new_run())
    assert len(find_file_scans(plans[-1:], "/buildings.parquet")) == 1
