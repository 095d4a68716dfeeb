"""The streams with shuffled rows, several batches, a restart and a replayed batch."""

import re
from random import Random

import pytest

from parcelspark.plans import deliveries
from parcelspark.queries import streams_sql
from parcelspark.schemas import BUILDINGS, BUILDING_KEY
from parcelspark.settings import BROADCAST_BYTES, BUCKET_BYTES
from parcelspark.sources.keyed_table import KeyedTable
from parcelspark.sources.warehouse import Warehouse
from parcelspark.streaming import enrichment, ingest, monitoring
from tests.support import (
    assert_same_rows,
    configured,
    frame,
    recorded_plans,
    rows,
    find_file_scans,
    run_duckdb_query,
    write_table,
)

STREAMED_TABLES = ["amenity_feed", "apartment_feed", "csv_files", "geocode_responses"]
NUM_BATCHES = 3

REFERENCE_SQL = {
    ingest.upsert_buildings: streams_sql.STREAM_UPSERT_BUILDINGS,
    ingest.ingest_csv_files: streams_sql.STREAM_CSV_INGEST,
    ingest.drop_repeats: streams_sql.STREAM_DROP_REPEATS,
    monitoring.daily_quality: streams_sql.STREAM_DAILY_QUALITY,
    monitoring.geocoder_health: streams_sql.STREAM_GEOCODER_HEALTH,
    enrichment.route_to_offices: streams_sql.STREAM_OFFICE_ROUTING,
    enrichment.count_for_new_houses: streams_sql.STREAM_NEW_HOUSE_COUNTS,
    enrichment.track_amenity_counts: streams_sql.STREAM_AMENITY_COUNTS,
    enrichment.pair_with_geocoder_answers: streams_sql.STREAM_GEOCODE_ANSWERS,
}


@pytest.mark.parametrize("define", REFERENCE_SQL, ids=lambda define: define.__name__)
def test_result_is_independent_of_order_batches_and_restarts(
    new_run, odd_tables, odd_dir, tmp_path, define
):
    inbox = tmp_path / "inbox"
    shuffled = {
        name: Random(1).sample(table, len(table)) for name, table in odd_tables.items()
    }
    for name in shuffled.keys() - STREAMED_TABLES:
        write_table(inbox / f"{name}.parquet", name, shuffled[name])

    def deliver(part: int) -> None:
        for name in STREAMED_TABLES:
            path = inbox / f"{name}.parquet" / f"delivery-{part}.parquet"
            write_table(path, name, shuffled[name][part::NUM_BATCHES])

    def restarted():
        return define(new_run(inputs=inbox).taking(files_per_batch=1))

    deliver(0)
    deliver(1)
    stream = restarted()
    stream.catch_up()
    # Without its commit mark the last batch runs again, as after a crash just before the commit.
    commits = tmp_path / "warehouse" / "_streams" / stream.name / "commits"
    (commits / "1").unlink()
    (commits / ".1.crc").unlink(missing_ok=True)
    deliver(2)

    expected = run_duckdb_query(odd_dir, REFERENCE_SQL[define])
    assert_same_rows(restarted().catch_up().select(*expected.column_names), expected)


def test_a_keyed_table_shows_its_changes_to_all_readers_and_ignores_a_replay(
    spark, tmp_path
):
    def values(*pairs):
        return lambda: frame(spark, "id long, value string", pairs)

    warehouse = Warehouse(spark, tmp_path / "it's a [folder]", "keyed")
    stored = spark.range(1, 5001).selectExpr("id", "md5(string(id)) AS value")
    table = KeyedTable(warehouse, "live", ["id"], lambda: stored)
    batches = [
        [(1, "a")],
        [(1, None), (-3, "b")],
        [],
        [(-3, "c")],
        [(-3, "d"), (-4, "d")],
    ]
    for number, pairs in enumerate(batches):
        table.merge(f"batch-{number}", values(*pairs))
    table.merge("batch-4", values((1, "replayed")))

    expected = [(-4, "d"), (-3, "d"), (1, None), *rows(stored)[1:]]
    assert rows(table.read()) == rows(spark.table("keyed.live")) == expected
    assert rows(Warehouse(spark, warehouse.folder).read("live")) == expected
    assert [v.label for v in warehouse.current("live")] == [
        "initial",
        "changes-batch-4",
    ]

    table.merge("large", lambda: stored)
    assert [v.label for v in warehouse.current("live")] == ["compacted"]
    assert rows(spark.table("keyed.live")) == expected[:2] + rows(stored)


@pytest.mark.parametrize(
    "define, table",
    [
        (ingest.upsert_buildings, "buildings"),
        (enrichment.count_for_new_houses, "amenities_by_region"),
        (enrichment.track_amenity_counts, "live_amenity_counts"),
        (enrichment.pair_with_geocoder_answers, "geocode_days"),
    ],
)
def test_a_small_batch_reads_only_the_buckets_it_touches(
    spark, new_run, odd_tables, odd_dir, tmp_path, define, table
):
    inbox = tmp_path / "inbox"
    feeds = STREAMED_TABLES[:2]
    for name in odd_tables.keys() - feeds:
        write_table(inbox / f"{name}.parquet", name, odd_tables[name])

    def deliver_and_catch_up(file: str, part: slice):
        for name in feeds:
            write_table(inbox / f"{name}.parquet" / file, name, odd_tables[name][part])
        return define(new_run(inputs=inbox)).catch_up()

    with configured(spark, {BUCKET_BYTES.key: 600}):
        deliver_and_catch_up("large.parquet", slice(3, None))
    with configured(spark, {BUCKET_BYTES.key: 10**6}), recorded_plans(spark) as plans:
        result = deliver_and_catch_up("small.parquet", slice(3))

    scans = [
        scan for scan in find_file_scans(plans, f"/{table}/") if "-changes-" not in scan
    ]
    assert scans and all(
        re.search(r"PartitionFilters: \[[^\]]*key_bucket", scan) for scan in scans
    )
    assert not find_file_scans(plans, "/buildings.parquet")
    expected = run_duckdb_query(odd_dir, REFERENCE_SQL[define])
    assert_same_rows(result.select(*expected.column_names), expected)


@pytest.mark.parametrize("define", [ingest.drop_repeats, monitoring.geocoder_health])
def test_state_that_only_grows_is_kept_off_the_heap(spark, new_run, define):
    query = define(new_run()).start()
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_a_large_batch_reads_and_writes_the_buildings_once(
    spark, new_run, odd_dir, as_if_huge
):
    run = new_run()
    with recorded_plans(spark) as plans:
        result = ingest.upsert_buildings(run).catch_up()

    # The area lookup first counts its hot keys, for which it needs no whole rows.
    assert ["gps_text" in scan for scan in find_file_scans(plans, "/buildings")] == [
        False,
        True,
    ]
    assert len(run.warehouse.versions("buildings")) == 1
    expected = run_duckdb_query(odd_dir, streams_sql.STREAM_UPSERT_BUILDINGS)
    assert_same_rows(result.select(*expected.column_names), expected)


def test_a_first_small_batch_reads_the_buildings_once_and_no_sources(spark, new_run):
    run = new_run()
    run.adopt(BUILDINGS)
    with recorded_plans(spark) as plans:
        ingest.upsert_buildings(run).start().awaitTermination()

    assert len(find_file_scans(plans, "/buildings/v")) == 1
    assert not find_file_scans(plans, "/merged_feed_rows/")
    assert len(run.warehouse.versions("merged_feed_rows")) == 1
    latest = deliveries.build_feed_batch(run.inputs.feeds).select(
        *BUILDING_KEY, "row_id"
    )
    assert_same_rows(run.warehouse.read("merged_feed_rows"), latest)


def test_changes_are_measured_in_one_scan_of_their_keys(spark, tmp_path, any_size):
    stored = spark.range(1, 1001).selectExpr("id", "md5(string(id)) AS value")
    table = KeyedTable(Warehouse(spark, tmp_path), "live", ["id"], lambda: stored)
    changes = [(None, "a"), (1, None)]
    table.merge("batch-0", lambda: frame(spark, "id long, value string", changes))
    with recorded_plans(spark) as plans:
        current = table.read()
    assert ["value" in scan for scan in find_file_scans(plans, "/live/")] == [False]
    assert rows(current) == changes + rows(stored)[1:]


def test_large_and_small_batches_mix_and_a_replay_writes_no_buildings(
    spark, new_run, odd_tables, odd_dir, tmp_path
):
    inbox = tmp_path / "inbox"
    feeds = STREAMED_TABLES[:2]
    for name in odd_tables.keys() - feeds:
        write_table(inbox / f"{name}.parquet", name, odd_tables[name])

    def deliver(part: int) -> None:
        for name in feeds:
            path = inbox / f"{name}.parquet" / f"delivery-{part}.parquet"
            write_table(path, name, odd_tables[name][part::NUM_BATCHES])

    def catch_up(broadcast_bytes: int):
        with configured(spark, {BROADCAST_BYTES.key: broadcast_bytes}):
            return ingest.upsert_buildings(new_run(inputs=inbox)).catch_up()

    for part, broadcast_bytes in enumerate([BROADCAST_BYTES.default, 0]):
        deliver(part)
        catch_up(broadcast_bytes)
    commits = tmp_path / "warehouse" / "_streams" / "upsert_buildings" / "commits"
    (commits / "1").unlink()
    (commits / ".1.crc").unlink(missing_ok=True)
    deliver(2)
    result = catch_up(BROADCAST_BYTES.default)

    labels = [version.label for version in new_run().warehouse.versions("buildings")]
    assert [label for label in labels if label.endswith("batch-1")] == ["batch-1"]
    expected = run_duckdb_query(odd_dir, streams_sql.STREAM_UPSERT_BUILDINGS)
    assert_same_rows(result.select(*expected.column_names), expected)
