"""Run the jobs, streams and queries of the building register."""

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import UTC, datetime

from parcelspark.jobs import backfills, end_to_end, loads, maintenance, publishing
from parcelspark.jobs.run import Run, log
from parcelspark.plans.deliveries import BUILDING_SHEET
from parcelspark.queries.index import QUERIES
from parcelspark.session import build_session
from parcelspark.sources.database import Database
from parcelspark.streaming import enrichment, ingest, monitoring

JOBS = {
    "rebuild-warehouse": end_to_end.rebuild_warehouse,
    "refresh-warehouse": end_to_end.refresh_warehouse,
    "feed-to-report": end_to_end.feed_to_report,
    "load-workbooks": end_to_end.load_workbooks,
    "publish-report": end_to_end.publish_report,
    "load-offices": loads.load_offices,
    "load-areas": loads.load_areas,
    "load-csv": loads.load_buildings_csv,
    "validate-feeds": loads.validate_feeds,
    "upsert-feeds": loads.upsert_feeds,
    "reconcile-routes": loads.reconcile_routes,
    "transform": maintenance.transform_buildings,
    "recount": maintenance.recount_houses,
    "count-patch": maintenance.write_count_patch,
    "history": maintenance.write_history,
    "backfill-positions": backfills.backfill_positions,
    "backfill-addresses": backfills.backfill_addresses,
    "backfill-in-batches": backfills.backfill_in_batches,
    "gazetteer-positions": backfills.locate_from_gazetteer,
    "gazetteer-addresses": backfills.address_from_gazetteer,
    "contact-list": publishing.publish_contact_list,
    "map-points": publishing.publish_map_points,
    "service-zones": publishing.publish_service_zones,
    "predict-uses": publishing.predict_uses,
    "predict-years": publishing.predict_years,
    "export-csv": publishing.export_buildings,
    "publish-database": publishing.publish_report_to_database,
}

STREAMS = {
    "upsert-buildings": ingest.upsert_buildings,
    "ingest-csv": ingest.ingest_csv_files,
    "drop-repeats": ingest.drop_repeats,
    "daily-quality": monitoring.daily_quality,
    "geocoder-health": monitoring.geocoder_health,
    "office-routing": enrichment.route_to_offices,
    "new-house-counts": enrichment.count_for_new_houses,
    "amenity-counts": enrichment.track_amenity_counts,
    "geocode-answers": enrichment.pair_with_geocoder_answers,
}

# Database credentials come from the environment, which keeps them out of process listings.
_CREDENTIALS = {"user": "PARCELSPARK_DB_USER", "password": "PARCELSPARK_DB_PASSWORD"}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    options.pop("command")(**options)


def _run_job(name: str, **options) -> None:
    run = _build_run_from_options(options)
    if url := options.pop("jdbc_url", None):
        credentials = {
            key: os.environ[v] for key, v in _CREDENTIALS.items() if v in os.environ
        }
        options["database"] = Database(url, credentials)
    JOBS[name](run, **options)


def _run_stream(
    name: str, interval: str | None, files_per_batch: int | None, **options
) -> None:
    run = _build_run_from_options(options).taking(files_per_batch)
    STREAMS[name](run).start(interval).awaitTermination()


def _run_query(name: str, inputs: str, output: str | None) -> None:
    result = QUERIES[name](build_session(), inputs)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _build_run_from_options(options: dict) -> Run:
    inputs, warehouse, run_time, database = map(
        options.pop, ("inputs", "warehouse", "run_time", "database")
    )
    log.info("to resume this run after a stop, add --run-time %s", run_time.isoformat())
    return Run.at(build_session(), inputs, warehouse, run_time, database)


def _build_parser() -> argparse.ArgumentParser:
    read_parser = argparse.ArgumentParser(add_help=False)
    read_parser.add_argument("--inputs", required=True, help="folder of input tables")
    write_parser = argparse.ArgumentParser(add_help=False, parents=[read_parser])
    write_parser.add_argument(
        "--warehouse", required=True, help="folder of output tables"
    )
    write_parser.add_argument(
        "--database", help="catalog database in which to publish the tables"
    )
    write_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC).replace(tzinfo=None, microsecond=0),
        help="stamp of changed rows, which also identifies the run (default: now, in UTC)",
    )

    parser = argparse.ArgumentParser(prog="parcelspark", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add_command(
        command, summary, handler, funcs, parent
    ) -> dict[str, argparse.ArgumentParser]:
        command_parser = commands.add_parser(command, help=summary)
        command_parser.set_defaults(command=handler)
        subparsers = command_parser.add_subparsers(
            dest="name", required=True, metavar="NAME"
        )
        return {
            name: subparsers.add_parser(
                name, parents=[parent], help=func.__doc__.splitlines()[0]
            )
            for name, func in funcs.items()
        }

    jobs = add_command("job", "run a batch job", _run_job, JOBS, write_parser)
    jobs["load-workbooks"].add_argument("--sheet", default=BUILDING_SHEET)
    jobs["backfill-addresses"].add_argument(
        "--on-null", choices=["clear", "keep"], default="clear"
    )
    jobs["backfill-in-batches"].add_argument(
        "--batch-size", type=int, default=argparse.SUPPRESS
    )
    jobs["backfill-in-batches"].add_argument("--max-batches", type=int)
    jobs["publish-database"].add_argument("--jdbc-url", required=True)
    for stream in add_command(
        "stream", "run a streaming job", _run_stream, STREAMS, write_parser
    ).values():
        stream.add_argument(
            "--interval", help="such as '1 minute' (default: catch up and stop)"
        )
        stream.add_argument(
            "--files-per-batch", type=int, help="default: all new files"
        )
    for query in add_command(
        "query", "show or save a query", _run_query, QUERIES, read_parser
    ).values():
        query.add_argument(
            "--output", help="new Parquet folder (default: show the first rows)"
        )
    return parser
