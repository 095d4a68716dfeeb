"""Load registries and building source data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from parcelspark.jobs.run import Run, log
from parcelspark.operators.linking import AreaRegistry
from parcelspark.operators.merge import replace_by_key, timestamp_ntz_literal
from parcelspark.operators.sizing import (
    Sized,
    checkpoint,
    materialize,
    materialize_with_key_size,
)
from parcelspark.operators.validation import (
    REASON_COLUMN,
    get_valid_rows,
    get_rejected_rows,
)
from parcelspark.plans import deliveries, delivery_audit, registries
from parcelspark.schemas import (
    AREAS,
    BUILDINGS,
    DATASETS,
    BUILDING_KEY,
    OFFICES,
    SOURCE_VALUE_COLUMNS,
    AUDIT_COLUMNS,
    Table,
)

REJECTED_FEED_ROWS = "rejected_feed_rows"


def load_offices(run: Run, by_header: bool = False) -> DataFrame:
    """Overwrite the office table from the latest registry file."""
    return load_registry(run.named("offices"), OFFICES, by_header)


def load_areas(run: Run, by_header: bool = False) -> DataFrame:
    """Overwrite the cadastral area table from the latest registry file and update area keys."""
    run = run.named("areas")
    areas = load_registry(run, AREAS, by_header)

    def get_area_key_updates() -> DataFrame:
        buildings = run.stored(BUILDINGS).withColumnRenamed("area_key", "old_key")
        resolved = AreaRegistry(run.stored(AREAS)).resolve_area_key(buildings)
        return resolved.filter("area_key IS DISTINCT FROM old_key")

    if run.warehouse.current(BUILDINGS.name):
        run.buildings.merge(run.label, get_area_key_updates)
    return areas


def load_registry(run: Run, table: Table, by_header: bool = False) -> DataFrame:
    """Overwrite a registry from its latest file. The calling job is responsible for area keys."""

    def load() -> DataFrame:
        latest_file = registries.newest_edition(run.inputs.registry_files, table)
        if by_header and _report_unreadable(run, latest_file, table):
            raise ValueError(
                f"the newest {table.name} file lacks headers; the table is unchanged"
            )
        validated = checkpoint(registries.screen_records(latest_file, table, by_header))
        run.write(f"rejected_{table.name}", get_rejected_rows(validated))
        return run.write(
            table.name, registries.entries(validated, table).drop("file_id")
        )

    return run.resume(table.name, load)


def read_registry_versions(run: Run, table: Table) -> DataFrame:
    """Read all registry versions, mapping columns by header. Log an error for unreadable files."""
    files = registries.editions(run.inputs.registry_files, table)
    _report_unreadable(run, files, table)
    return registries.entries(
        registries.screen_records(files, table, by_header=True), table
    )


def stage_csv_files(run: Run) -> DataFrame:
    """Write all CSV records to a staging table as strings. Malformed ones keep their raw text."""
    records = deliveries.parse_csv_records(run.inputs.csv_files)
    return run.write("staged_csv_records", records, malformed=count(REASON_COLUMN))


def stage_workbooks(run: Run, sheet: str = deliveries.BUILDING_SHEET) -> DataFrame:
    """Return the rows of all readable workbooks as strings and quarantine unreadable files."""
    rows = checkpoint(deliveries.workbook_rows(run.inputs.workbook_files, sheet))
    unreadable = rows.dropna(subset=REASON_COLUMN).select(
        "file_id", "dataset", "file_name", REASON_COLUMN
    )
    run.write("rejected_workbooks", unreadable)
    return rows.filter(col(REASON_COLUMN).isNull()).drop(REASON_COLUMN)


def validate_feeds(run: Run) -> DataFrame:
    """Quarantine feed rows that fail building table validation and return their rule violations."""
    feeds = run.inputs.feeds
    rejected, n_accepted = run.together(
        lambda: run.write(REJECTED_FEED_ROWS, deliveries.get_rejected_feed_rows(feeds)),
        get_valid_rows(deliveries.validate_source_rows(feeds)).count,
    )
    n_rejected = run.figures[REJECTED_FEED_ROWS]["rows"]
    run.report("feeds", rows=feeds.count(), accepted=n_accepted, rejected=n_rejected)
    return delivery_audit.find_rule_violations(
        deliveries.validate_source_rows(rejected)
    ).drop("exported_at")


def load_feed_batch(run: Run) -> Sized:
    """Return the latest valid feed row per building and quarantine rejected rows."""
    feeds = run.inputs.feeds
    _, batch = run.together(
        lambda: run.write(REJECTED_FEED_ROWS, deliveries.get_rejected_feed_rows(feeds)),
        lambda: materialize_with_key_size(
            deliveries.build_feed_batch(feeds), BUILDING_KEY
        ),
    )
    return batch


def load_csv_batch(run: Run) -> Sized:
    """Return the latest valid CSV record per building and quarantine rejected records."""
    records = deliveries.parse_csv_records(run.inputs.csv_files)
    return _build_file_batch(run, records, deliveries.CSV_ORDER, "rejected_csv_records")


def load_workbook_batch(run: Run, sheet: str = deliveries.BUILDING_SHEET) -> Sized:
    """Return the latest valid workbook row per building and quarantine rejected rows and files."""
    rows = stage_workbooks(run, sheet)
    return _build_file_batch(
        run, rows, deliveries.WORKBOOK_ORDER, "rejected_workbook_rows"
    )


def replace_buildings(run: Run, buildings: DataFrame, batch: Sized) -> DataFrame:
    """Upsert a batch into the buildings, replacing whole rows and resetting derived columns."""
    audit_timestamps = [
        timestamp_ntz_literal(run.time).alias(name) for name in AUDIT_COLUMNS
    ]
    updates = batch.narrowed(
        lambda df: df.select(*BUILDING_KEY, *SOURCE_VALUE_COLUMNS, *audit_timestamps)
    )
    return replace_by_key(buildings, updates, BUILDING_KEY)


def load_buildings_csv(run: Run) -> DataFrame:
    """Import the CSV exports into the building table, replacing existing rows by key."""
    run = run.named("csv")

    def load() -> DataFrame:
        dataset_counts = {name: count_if(col("dataset") == name) for name in DATASETS}
        buildings = replace_buildings(run, run.stored(BUILDINGS), load_csv_batch(run))
        return run.write_buildings(run.fill_area_keys(buildings), **dataset_counts)

    return run.resume(BUILDINGS.name, load)


def upsert_feeds(run: Run) -> DataFrame:
    """Upsert feeds into the building table, preserving geocoding labels and creation timestamps."""
    run = run.named("upsert")

    def merge() -> DataFrame:
        merged = deliveries.upsert(run.stored(BUILDINGS), load_feed_batch(run))
        return run.update_buildings(run.fill_area_keys(merged))

    return run.resume(BUILDINGS.name, merge)


def reconcile_routes(run: Run) -> DataFrame:
    """Reconcile buildings between the CSV exports and the workbooks and write the differences."""
    csv_batch, workbook_batch = run.together(
        lambda: load_csv_batch(run), lambda: load_workbook_batch(run)
    )
    comparison = delivery_audit.reconcile_batches(csv_batch.frame, workbook_batch.frame)
    return run.write(
        "route_differences", comparison, different=count("differing_columns")
    )


def _build_file_batch(
    run: Run, staged: DataFrame, order_by: list[str], quarantine_table: str
) -> Sized:
    validated = checkpoint(deliveries.validate_source_rows(staged))
    _, batch = run.together(
        lambda: run.write(quarantine_table, get_rejected_rows(validated)),
        lambda: materialize(deliveries.get_latest_valid_rows(validated, order_by)),
    )
    return batch


def _report_unreadable(run: Run, files: DataFrame, table: Table) -> int:
    error_table = f"unreadable_{table.name}_files"
    run.write(error_table, registries.unreadable_editions(files, table))
    if n_unreadable := run.figures[error_table]["rows"]:
        log.error(
            "%d files lack a needed header; see the table %s", n_unreadable, error_table
        )
    return n_unreadable
