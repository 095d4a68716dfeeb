"""Streaming jobs that enrich incoming rows with offices, amenity counts and geocoder responses."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    floor,
    lit,
    sequence,
    struct,
    unix_seconds,
)

from parcelspark.jobs.run import Run
from parcelspark.operators.columns import union_sources
from parcelspark.operators.joins import lookup_join
from parcelspark.operators.linking import AreaRegistry
from parcelspark.operators.merge import filter_newer_records, replace_by_key
from parcelspark.operators.sequences import with_next_event
from parcelspark.operators.sizing import checkpoint, materialize, measure
from parcelspark.operators.spatial.grid import CELL_COL, Grid
from parcelspark.operators.spatial.radius import (
    prefilter_by_proximity,
    with_sums_within_radius,
)
from parcelspark.plans import deliveries, geocoding
from parcelspark.plans.amenities import (
    SERVICE_RADIUS_KM,
    count_within_radius,
    located_points,
    with_amenity_count,
)
from parcelspark.plans.report import link_to_offices
from parcelspark.schemas import (
    AMENITY,
    AREAS,
    BUILDINGS,
    COORDINATE_TYPE,
    GEOCODE_RESPONSES,
    HOUSE,
    BUILDING_KEY,
    OFFICES,
    POSITION_COLUMNS,
)
from parcelspark.sources.inputs import empty_table
from parcelspark.sources.keyed_table import KeyedTable
from parcelspark.streaming.sinks import BatchTable
from parcelspark.streaming.stream import Stream

# Point tables use this grid's cells as their storage locality key.
_REGION_GRID = Grid(cell_km=50.0)

_FEED_ROW_KEY = ["dataset", "row_id"]
_EVENT_COLUMNS = ["query_text", "at"]
_RESPONSE_COLUMNS = ["response_id", *POSITION_COLUMNS]
_MATCHED_ROW_SCHEMA = (
    "dataset string, row_id bigint, query_text string, "
    f"response_id bigint, lat {COORDINATE_TYPE}, lon {COORDINATE_TYPE}"
)
_STORED_EVENT_SCHEMA = f"event_id string, at timestamp, {_MATCHED_ROW_SCHEMA}"


def route_to_offices(run: Run) -> Stream:
    """Append each incoming row with its responsible office, once per matching area."""

    def route_batch(batch_df: DataFrame) -> DataFrame:
        linked_df = link_to_offices(
            batch_df, AreaRegistry(run.stored(AREAS)), run.stored(OFFICES)
        )
        routing_cols = ["area_key", "area_code", "office_code", "office_email"]
        return linked_df.select(*_FEED_ROW_KEY, "id", *routing_cols)

    cleaned_df = deliveries.clean_source_rows(run.inputs.stream_feeds())
    stream_df = cleaned_df.select(*_FEED_ROW_KEY, "id", "area_text", "district")
    return _append_each_batch(run, "routed_rows", stream_df, route_batch)


def count_for_new_houses(run: Run) -> Stream:
    """Append each incoming house with the count of stored amenities within the service radius.

    Amenities are stored by region once per full snapshot of the buildings table, so each batch
    reads only the regions near its houses, plus any deltas that streams have written since.
    """
    warehouse = run.warehouse
    name = "amenities_by_region"
    point_cols = [*BUILDING_KEY, *POSITION_COLUMNS]

    def count_amenities(batch_df: DataFrame) -> DataFrame:
        batch_df = checkpoint(batch_df)
        versions = warehouse.current(BUILDINGS.name)
        snapshot_df = warehouse.scan(versions[:1]) if versions else run.inputs.buildings
        load_amenities = partial(
            located_points, snapshot_df.select(*point_cols), AMENITY
        )
        warehouse.save_once(
            name, f"of-version-{versions[0].number if versions else 0}", load_amenities
        )
        table = KeyedTable(
            warehouse,
            name,
            BUILDING_KEY,
            load_amenities,
            locality=_REGION_GRID.own_cell(),
        )
        regional_df = _filter_nearby_regions(table, batch_df)
        if versions[1:]:
            changes = measure(warehouse.scan(versions[1:]).select(*point_cols))
            regional_df = located_points(
                replace_by_key(regional_df, changes, BUILDING_KEY), AMENITY
            )
        nearby_df = checkpoint(
            prefilter_by_proximity(regional_df, batch_df, SERVICE_RADIUS_KM)
        )
        return with_amenity_count(batch_df, nearby_df)

    incoming_df = deliveries.with_coordinates(
        deliveries.clean_source_rows(run.inputs.stream_feeds(HOUSE))
    )
    houses_df = incoming_df.select("row_id", "id", *POSITION_COLUMNS)
    return _append_each_batch(run, "new_house_counts", houses_df, count_amenities)


def track_amenity_counts(run: Run) -> Stream:
    """Maintain each stored house's amenity count as amenities are added, moved or removed.

    Counts are computed in full once, then updated incrementally: a move decrements counts around
    the old position and increments them around the new one, so a batch updates only the houses
    near its amenities.
    """

    def load_initial_points(dataset: str) -> DataFrame:
        def compute_counts() -> DataFrame:
            return count_within_radius(
                run.stored(BUILDINGS).select(*BUILDING_KEY, *POSITION_COLUMNS)
            )

        version = run.warehouse.save_once("live_count_start", "start", compute_counts)
        return located_points(run.warehouse.scan([version]), dataset).drop("dataset")

    def load_amenities() -> DataFrame:
        return load_initial_points(AMENITY).selectExpr(
            "id", *POSITION_COLUMNS, "bigint(null) AS row_id"
        )

    amenities_table = KeyedTable(
        run.warehouse, "live_amenities", ["id"], load_amenities
    )
    load_houses = partial(load_initial_points, HOUSE)
    region = _REGION_GRID.own_cell()
    counts_table = KeyedTable(
        run.warehouse, "live_amenity_counts", ["id"], load_houses, locality=region
    )
    moves_table = BatchTable(run.warehouse, "amenity_moves")

    def compute_moves(batch_df: DataFrame) -> DataFrame:
        batch = materialize(
            deliveries.build_feed_batch(batch_df).select(
                "id", *POSITION_COLUMNS, "row_id"
            )
        )
        stored_df = amenities_table.read_near(batch.frame).withColumn(
            "was", struct(*POSITION_COLUMNS)
        )
        return filter_newer_records(stored_df, batch, ["id"], "row_id", ["was"])

    def compute_updated_counts(moves_df: DataFrame) -> DataFrame:
        deltas_df = moves_df.filter(
            ~col("was").eqNullSafe(struct(*POSITION_COLUMNS))
        ).selectExpr("stack(2, lat, lon, 1, was.lat, was.lon, -1) AS (lat, lon, step)")
        nearby_df = checkpoint(
            prefilter_by_proximity(
                _filter_nearby_regions(counts_table, deltas_df),
                deltas_df,
                SERVICE_RADIUS_KM,
            )
        )
        summed_df = with_sums_within_radius(
            nearby_df, deltas_df, SERVICE_RADIUS_KM, {"change": col("step")}
        )
        changed_df = summed_df.filter("change <> 0")
        return changed_df.selectExpr(
            "id", *POSITION_COLUMNS, "amenity_count + change AS amenity_count"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        moves_df = moves_table.save(batch_id, lambda: compute_moves(batch_df))
        run.together(
            lambda: amenities_table.merge(f"batch-{batch_id}", lambda: moves_df),
            lambda: counts_table.merge(
                f"batch-{batch_id}", lambda: compute_updated_counts(moves_df)
            ),
        )

    writer = run.inputs.stream_feeds(AMENITY).writeStream.foreachBatch(process_batch)
    return Stream(run, "amenity_counts", writer, counts_table.read)


def pair_with_geocoder_answers(
    run: Run, patience: timedelta = timedelta(hours=24)
) -> Stream:
    """Match each incoming row without coordinates to the first geocoder hit after its export.

    ``patience`` is the maximum event-time gap between the export and the hit. Either side can
    arrive arbitrarily late, so a stream-stream join would need unbounded state. Instead, both
    sides are stored in a table by day, and each batch reads only the surrounding days to rematch
    the rows it affects by address and time.
    """
    empty_events = partial(empty_table, run.spark, _STORED_EVENT_SCHEMA)
    event_time = col("at")
    events_table = KeyedTable(
        run.warehouse,
        "geocode_days",
        ["event_id"],
        empty_events,
        locality=_epoch_day(event_time),
    )
    matches_table = KeyedTable(
        run.warehouse,
        "answered_rows",
        _FEED_ROW_KEY,
        lambda: empty_table(run.spark, _MATCHED_ROW_SCHEMA),
    )

    def rematch(new_events_df: DataFrame) -> DataFrame:
        margin = lit(2 * patience)
        days = explode(
            sequence(_epoch_day(event_time - margin), _epoch_day(event_time + margin))
        ).alias("day")
        history_df = events_table.read_near(new_events_df.select(days), col("day"))
        return _rematch_affected_rows(new_events_df, history_df, patience)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_id = concat_ws("-", *_FEED_ROW_KEY, "response_id")
        new_events_df = checkpoint(batch_df.distinct().withColumn("event_id", event_id))
        events_table.merge(f"batch-{batch_id}", lambda: new_events_df)
        matches_table.merge(f"batch-{batch_id}", lambda: rematch(new_events_df))

    feeds_df = deliveries.with_coordinates(
        deliveries.clean_source_rows(run.inputs.stream_feeds())
    )
    responses_df = run.inputs.stream_table(GEOCODE_RESPONSES)
    hits_df = geocoding.parse_responses(
        responses_df, geocoding.FORWARD_DIRECTION
    ).filter("hit")
    candidates_df = geocoding.forward_candidates(feeds_df).filter(
        "exported_at IS NOT NULL"
    )
    events_df = union_sources(
        candidates_df.withColumnRenamed("exported_at", "at").select(
            *_EVENT_COLUMNS, *_FEED_ROW_KEY
        ),
        hits_df.withColumnRenamed("requested_at", "at").select(
            *_EVENT_COLUMNS, *_RESPONSE_COLUMNS
        ),
    )
    return Stream(
        run,
        "geocode_answers",
        events_df.writeStream.foreachBatch(process_batch),
        matches_table.read,
    )


def _rematch_affected_rows(
    new_events_df: DataFrame, events_df: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Rematch the geocoding candidates affected by new events against the event history."""
    # An event can only affect events in the same or an adjacent time bucket.
    time_bucket = floor(unix_seconds("at") / max_gap.total_seconds())
    affected_buckets_df = (
        new_events_df.select(
            "query_text", explode(lit([-1, 0, 1])).alias("shift"), "at"
        )
        .groupBy("query_text", (time_bucket + col("shift")).alias("period"))
        .agg((F.min("shift") <= 0).alias("revise"))
    )
    history_df = events_df.withColumn("period", time_bucket)
    nearby_df = checkpoint(
        lookup_join(history_df, affected_buckets_df, ["query_text", "period"], "inner")
    )
    candidates_df = nearby_df.filter("revise AND row_id IS NOT NULL").select(
        *_EVENT_COLUMNS, *_FEED_ROW_KEY
    )
    hits_df = nearby_df.filter("response_id IS NOT NULL").select(
        *_EVENT_COLUMNS, *_RESPONSE_COLUMNS
    )
    matched_df = with_next_event(candidates_df, hits_df, ["query_text"], "at", max_gap)
    return matched_df.select(
        *_FEED_ROW_KEY, "query_text", *[f"event.{name}" for name in _RESPONSE_COLUMNS]
    )


def _epoch_day(timestamp: Column) -> Column:
    return floor(unix_seconds(timestamp) / timedelta(days=1).total_seconds())


def _filter_nearby_regions(table: KeyedTable, points_df: DataFrame) -> DataFrame:
    """Read the regions of ``table`` that may lie within the service radius of the given points."""
    return table.read_near(
        _REGION_GRID.cover(points_df, SERVICE_RADIUS_KM), col(CELL_COL)
    )


def _append_each_batch(
    run: Run,
    name: str,
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> Stream:
    table = BatchTable(run.warehouse, name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.save(batch_id, lambda: transform(batch_df))

    return Stream(
        run, name, stream_df.writeStream.foreachBatch(process_batch), table.all_rows
    )
