"""Streaming jobs that ingest feed rows and CSV files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from parcelspark.jobs.run import Run
from parcelspark.operators.columns import union_sources
from parcelspark.operators.merge import (
    select_keys,
    filter_newer_records,
    set_audit_timestamps,
)
from parcelspark.operators.sizing import checkpoint, materialize_with_key_size
from parcelspark.operators.validation import (
    REASON_COLUMN,
    get_valid_rows,
    get_rejected_rows,
)
from parcelspark.plans import deliveries
from parcelspark.schemas import (
    BUILDINGS,
    CSV_FILES,
    BUILDING_KEY,
    BUILDINGS_WITH_AREA_KEY,
)
from parcelspark.sources.inputs import empty_table
from parcelspark.sources.keyed_table import KeyedTable
from parcelspark.streaming.repeats import deduplicate_stream
from parcelspark.streaming.sinks import BatchTable
from parcelspark.streaming.stream import Stream

_MERGED_ROWS_TABLE = "merged_feed_rows"


def upsert_buildings(run: Run) -> Stream:
    """Upsert incoming feed rows into the buildings table.

    The ``merged_feed_rows`` table tracks each building's source ``row_id``, so a late row cannot
    overwrite a newer one. A batch with too many keys to broadcast rewrites the whole buildings
    table, because every reader would otherwise need a shuffle to apply the delta.
    """
    empty_lineage = partial(
        empty_table, run.spark, "id bigint, dataset string, row_id bigint"
    )
    lineage_table = KeyedTable(
        run.warehouse, _MERGED_ROWS_TABLE, BUILDING_KEY, empty_lineage
    )
    quarantine_table = BatchTable(run.warehouse, "rejected_live_feed_rows")

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        is_initial_load = not run.warehouse.current(_MERGED_ROWS_TABLE)
        batch = materialize_with_key_size(
            deliveries.build_feed_batch(batch_df), BUILDING_KEY
        )
        lineage_df = (
            lineage_table.read()
            if is_initial_load
            else lineage_table.read_near(batch.frame)
        )
        updates = materialize_with_key_size(
            filter_newer_records(lineage_df, batch, BUILDING_KEY, "row_id"),
            BUILDING_KEY,
        )
        keys = select_keys(updates, BUILDING_KEY)

        def apply_upsert(
            target_df: DataFrame, only_delivered: bool = False
        ) -> DataFrame:
            merged_df = run.fill_area_keys(
                deliveries.upsert(target_df, updates, only_delivered)
            )
            return set_audit_timestamps(merged_df, run.time).select(
                *BUILDINGS_WITH_AREA_KEY.columns
            )

        def compute_delta() -> DataFrame:
            return apply_upsert(
                run.buildings.read_near(updates.frame), only_delivered=True
            )

        # Write buildings first: until the lineage is recorded, a replay finds the same updates.
        if keys.is_small:
            run.buildings.merge(label, compute_delta)
        else:
            run.buildings.overwrite(label, lambda: apply_upsert(run.stored(BUILDINGS)))
        write_lineage = (
            lineage_table.overwrite if is_initial_load else lineage_table.merge
        )
        write_lineage(label, lambda: updates.frame.select(*lineage_df.columns))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run.together(
            lambda: quarantine_table.save(
                batch_id, lambda: deliveries.get_rejected_feed_rows(batch_df)
            ),
            lambda: merge_batch(batch_df, f"batch-{batch_id}"),
        )

    writer = run.inputs.stream_feeds().writeStream.foreachBatch(process_batch)
    return Stream(run, "upsert_buildings", writer, run.buildings.read)


def ingest_csv_files(run: Run) -> Stream:
    """Stage valid records from new CSV files, quarantine the rest, and record per-file counts."""
    ledger_table = BatchTable(run.warehouse, "csv_ledger")
    staging_table = BatchTable(run.warehouse, "accepted_csv_records")
    quarantine_table = BatchTable(run.warehouse, "rejected_live_csv_records")

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        records_df = checkpoint(
            deliveries.validate_source_rows(deliveries.parse_csv_records(files_df))
        )
        run.together(
            lambda: staging_table.save(
                batch_id, lambda: get_valid_rows(records_df).drop("record_text")
            ),
            lambda: quarantine_table.save(
                batch_id, lambda: get_rejected_rows(records_df)
            ),
        )
        ledger_table.save(
            batch_id, lambda: _count_records_by_outcome(files_df, records_df)
        )

    writer = run.inputs.stream_table(CSV_FILES).writeStream.foreachBatch(process_batch)
    return Stream(run, "ingest_csv_files", writer, ledger_table.all_rows)


def drop_repeats(run: Run) -> Stream:
    """Append deduplicated feed rows to ``distinct_feed_rows``, however late duplicates arrive."""
    table = BatchTable(run.warehouse, "distinct_feed_rows")
    distinct_df = deduplicate_stream(run.inputs.stream_feeds().drop("row_id"))
    writer = distinct_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.save_stateful(batch_id, batch_df)
    )
    return Stream(run, "drop_repeats", writer, table.all_rows, growing_state=True)


def _count_records_by_outcome(
    files_df: DataFrame, validated_df: DataFrame
) -> DataFrame:
    """Count each file's records by validation outcome. Files without records get zero counts."""
    outcome = (
        when(col("record_text").isNotNull(), "malformed")
        .when(col(REASON_COLUMN).isNotNull(), "invalid")
        .otherwise("accepted")
    )
    file_key = ["file_id", "dataset"]
    combined_df = union_sources(
        validated_df.select(*file_key, outcome.alias("fate")),
        files_df.select(*file_key),
    )
    counts = [
        count_if(col("fate") == name).alias(f"n_{name}")
        for name in ("malformed", "invalid", "accepted")
    ]
    return combined_df.groupBy(*file_key).agg(count("fate").alias("n_records"), *counts)
