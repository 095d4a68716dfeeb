"""Backfill missing coordinates and addresses in the building table."""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod

from parcelspark.jobs.run import Run
from parcelspark.operators.columns import union_sources
from parcelspark.operators.joins import lookup_join
from parcelspark.operators.merge import snapshot_columns, update_where
from parcelspark.operators.sizing import Sized, materialize, measure
from parcelspark.plans import gazetteer, geocoding
from parcelspark.plans.geocoding import (
    FORWARD_DIRECTION,
    REVERSE_DIRECTION,
    GEOCODED_COLUMNS,
    Direction,
)
from parcelspark.schemas import BUILDINGS, BUILDING_KEY
from parcelspark.sources.warehouse import TableLayout

LEDGER = "geocode_ledger"

_BATCH_LAYOUT = TableLayout(partition_by=["batch"])


def backfill_positions(run: Run) -> DataFrame:
    """Backfill missing coordinates from logged geocoder responses."""
    return _backfill_from_log(run, FORWARD_DIRECTION)


def backfill_addresses(run: Run, on_null: str = "clear") -> DataFrame:
    """Backfill missing streets from logged reverse-geocoder responses.

    A response overwrites the whole address, so one with no match clears the stored town and
    postcode unless ``on_null`` is ``keep``.
    """
    apply_results = partial(geocoding.apply_reverse, on_null=on_null)
    return _backfill_from_log(run, replace(REVERSE_DIRECTION, apply=apply_results))


def locate_from_gazetteer(run: Run) -> DataFrame:
    """Backfill missing coordinates from the gazetteer and return all lookup attempts."""
    results = materialize(
        gazetteer.geocode_forward(run.stored(BUILDINGS), run.inputs.places)
    )
    _update_buildings(
        run.named("forward-gazetteer"), lambda: results, FORWARD_DIRECTION
    )
    return results.frame


def address_from_gazetteer(run: Run) -> DataFrame:
    """Backfill missing streets from the gazetteer and return all lookup attempts."""
    results = materialize(
        gazetteer.geocode_reverse(run.stored(BUILDINGS), run.inputs.places)
    )
    _update_buildings(
        run.named("reverse-gazetteer"), lambda: results, REVERSE_DIRECTION
    )
    return results.frame


def snapshot_responses(run: Run, direction: Direction) -> Sized:
    """Snapshot the latest logged responses so a restart sees the same data if the log grows."""
    get_responses = partial(
        geocoding.latest_answers, run.inputs.geocode_responses, direction
    )
    return run.write_measured(f"{direction.name}_answers", get_responses)


def write_attempts(
    run: Run, buildings: DataFrame, responses: DataFrame | Sized, direction: Direction
) -> DataFrame:
    """Join all candidates to the responses, write the attempts and report counts by outcome."""
    attempts = geocoding.join_responses(
        geocoding.build_requests(buildings, direction), responses, direction
    )
    outcome_counts = {
        name: count_if(col("outcome") == name) for name in geocoding.OUTCOMES
    }
    return run.write(attempts_table(direction), attempts, **outcome_counts)


def attempts_table(direction: Direction) -> str:
    return f"{direction.name}_attempts"


def backfill_in_batches(
    run: Run, batch_size: int = 10_000_000, max_batches: int | None = None
) -> DataFrame | None:
    """Process both geocoding backlogs in checkpointed batches and return the attempt ledger.

    Batches average ``batch_size`` buildings. Returns None if work remains after ``max_batches``
    batches. Rerunning with the same run time resumes after the last saved batch, even after a
    crash. The building table is updated once, at the end.
    """
    run = run.named("geocode")
    budget = _BatchBudget(math.inf if max_batches is None else max_batches)
    buildings, ledgers = snapshot_columns(run.stored(BUILDINGS), GEOCODED_COLUMNS), []
    for direction in geocoding.DIRECTIONS:
        attempts = _process_backlog(run, buildings, direction, batch_size, budget)
        if attempts is None:
            return None
        buildings = direction.apply(
            buildings, measure(geocoding.filter_answered(attempts))
        )
        direction_col = lit(direction.name).alias("direction")
        ledgers.append(
            attempts.select(*BUILDING_KEY, direction_col, "response_id", "outcome")
        )
    _, ledger = run.together(
        lambda: run.resume(BUILDINGS.name, lambda: run.update_buildings(buildings)),
        lambda: run.write_once(LEDGER, lambda: union_sources(*ledgers)),
    )
    return ledger


@dataclass
class _BatchBudget:
    """The remaining number of batches this invocation may process."""

    batches: float


def _process_backlog(
    run: Run,
    buildings: DataFrame,
    direction: Direction,
    batch_size: int,
    budget: _BatchBudget,
) -> DataFrame | None:
    """Process one direction's backlog and return all attempts, or None if the budget runs out.

    The backlog is hash-partitioned by building key, so a request shared by many buildings causes
    no skew. The backlog and the responses it needs are both written with one partition per batch.
    A batch's fully written output directory also serves as its completion marker.
    """

    def plan_backlog() -> DataFrame:
        requests = materialize(geocoding.build_requests(buildings, direction))
        n_batches = lit(math.ceil(requests.rows / batch_size))
        batch_columns = {
            "batches": n_batches,
            "batch": pmod(F.hash(*BUILDING_KEY), n_batches),
        }
        return requests.frame.withColumns(batch_columns).hint("rebalance", "batch")

    def partition_responses() -> DataFrame:
        requests = backlog.select("batch", *direction.request).distinct()
        latest = geocoding.latest_answers(run.inputs.geocode_responses, direction)
        return lookup_join(requests, latest, direction.request, "inner").hint(
            "rebalance", "batch"
        )

    backlog = run.write_once(f"{direction.name}_backlog", plan_backlog, _BATCH_LAYOUT)
    responses = run.write_once(
        f"{direction.name}_batch_answers", partition_responses, _BATCH_LAYOUT
    )
    first_row = backlog.select("batches").first()
    n_batches = first_row.batches if first_row else 1
    table = f"{direction.name}_batches"
    completed = {version.label: version for version in run.warehouse.versions(table)}
    labels = [f"{run.label}-{batch_id}" for batch_id in range(n_batches)]
    for batch_id, label in enumerate(labels):
        if label in completed:
            continue
        if not budget.batches:
            return None
        batch_requests, batch_responses = (
            df.filter(col("batch") == batch_id) for df in (backlog, responses)
        )
        attempts = geocoding.join_responses(
            batch_requests, measure(batch_responses.drop("batch")), direction
        )
        completed[label] = run.warehouse.save(table, attempts, label)
        budget.batches -= 1
        run.report(table, done=batch_id + 1, planned=n_batches)
    return run.warehouse.scan([completed[label] for label in labels])


def _backfill_from_log(run: Run, direction: Direction) -> DataFrame:
    run = run.named(f"{direction.name}-log")

    def look_up_results() -> Sized:
        responses = geocoding.latest_answers(run.inputs.geocode_responses, direction)
        attempts = write_attempts(run, run.stored(BUILDINGS), responses, direction)
        return measure(geocoding.filter_answered(attempts))

    return _update_buildings(run, look_up_results, direction)


def _update_buildings(
    run: Run, look_up_results: Callable[[], Sized], direction: Direction
) -> DataFrame:
    def update() -> DataFrame:
        buildings = snapshot_columns(run.stored(BUILDINGS), GEOCODED_COLUMNS)
        results = look_up_results()
        apply_results = partial(direction.apply, results=results)
        if results.is_small:
            # With no shuffle to avoid, splitting out the candidates only adds a second table scan.
            return run.update_buildings(apply_results(buildings))
        return run.update_buildings(
            update_where(buildings, direction.is_candidate(), apply_results)
        )

    return run.resume(BUILDINGS.name, update)
