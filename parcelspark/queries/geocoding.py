"""Queries that look up missing coordinates and addresses in the geocoder log or a gazetteer."""

from pyspark.sql import DataFrame, SparkSession

from parcelspark.jobs import backfills
from parcelspark.plans import address_search, derived_columns, gazetteer, geocoding
from parcelspark.plans.geocoding import (
    FORWARD_DIRECTION,
    REVERSE_DIRECTION,
    GEOCODED_COLUMNS,
)
from parcelspark.queries.trial import create_trial_run
from parcelspark.schemas import ADDRESS_SEARCHES, BUILDING_KEY
from parcelspark.sources.inputs import InputTables


def geocode_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buildings eligible for geocoding, with the request for each."""
    return geocoding.get_backlog(InputTables(spark, data_dir).buildings)


def geocode_next_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next batch of buildings to send to the rate-limited geocoder."""
    return geocoding.get_next_batch(InputTables(spark, data_dir).buildings)


def geocode_open_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that have never succeeded, deduplicated to avoid paying for any twice."""
    inputs = InputTables(spark, data_dir)
    return geocoding.get_unresolved_requests(inputs.buildings, inputs.geocode_responses)


def parse_forward_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the coordinates and address from each logged forward geocoding response."""
    return geocoding.deduplicate_responses(
        InputTables(spark, data_dir).geocode_responses, FORWARD_DIRECTION
    )


def parse_reverse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the best address from each logged reverse geocoding response."""
    return geocoding.deduplicate_responses(
        InputTables(spark, data_dir).geocode_responses, REVERSE_DIRECTION
    )


def geocode_forward_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing coordinates from the response log and return all buildings."""
    buildings = backfills.backfill_positions(create_trial_run(spark, data_dir))
    return buildings.select(*BUILDING_KEY, *GEOCODED_COLUMNS, "updated_at")


def geocode_reverse_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing streets from the response log and return all buildings."""
    buildings = backfills.backfill_addresses(create_trial_run(spark, data_dir))
    return buildings.select(*BUILDING_KEY, *GEOCODED_COLUMNS, "updated_at")


def geocode_reverse_keep_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``geocode_reverse_backfill``, but never overwrite an existing town or postcode with null."""
    buildings = backfills.backfill_addresses(
        create_trial_run(spark, data_dir), on_null="keep"
    )
    return buildings.select(*BUILDING_KEY, *GEOCODED_COLUMNS, "updated_at")


def geocode_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a backfill after its first batch, resume it and return its progress log."""
    run = create_trial_run(spark, data_dir)
    backfills.backfill_in_batches(run, max_batches=1)
    return backfills.backfill_in_batches(run)


def geocoding_count_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the amenity counts that would be stale if computed before geocoding."""
    inputs = InputTables(spark, data_dir)
    attempts = geocoding.get_logged_attempts(
        inputs.buildings, inputs.geocode_responses, FORWARD_DIRECTION
    )
    changes = derived_columns.count_changes(
        inputs.buildings, geocoding.filter_answered(attempts)
    )
    return changes.drop("delivered")


def gazetteer_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up missing building coordinates in the gazetteer."""
    return backfills.locate_from_gazetteer(create_trial_run(spark, data_dir))


def gazetteer_reverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest gazetteer address for each building with a missing street."""
    return backfills.address_from_gazetteer(create_trial_run(spark, data_dir))


def address_position_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each building's coordinates against the gazetteer coordinates for its address."""
    inputs = InputTables(spark, data_dir)
    return gazetteer.check_positions(inputs.buildings, inputs.places)


def similar_street_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fuzzy gazetteer matches for streets that have no exact match."""
    inputs = InputTables(spark, data_dir)
    return gazetteer.find_similar_streets(inputs.buildings, inputs.places)


def rank_address_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three gazetteer matches for each address in a pending or logged geocoding request."""
    inputs = InputTables(spark, data_dir)
    addresses = address_search.wanted_addresses(
        inputs.buildings, inputs.geocode_responses
    )
    return address_search.rank_candidates(addresses, inputs.places)


def answer_address_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three gazetteer matches for each user-entered address search."""
    inputs = InputTables(spark, data_dir)
    return address_search.answer_searches(
        inputs.scan_table(ADDRESS_SEARCHES), inputs.places
    )
