"""Reset, load, maintain and query a music-streaming data warehouse.

Arguments can also be stored in a file, one per line, and passed as @FILE.
"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from inspect import signature

from pyspark.sql import DataFrame

from playmart.jobs import JOBS
from playmart.maintenance.erasure import find_closed_accounts, erase_users
from playmart.plans.census import describe_tables, build_load_report
from playmart.plans.increments import load_incremental_delivery
from playmart.plans.load import LoadJob
from playmart.plans.nightly import apply_deliveries
from playmart.plans.reset import reset
from playmart.plans.staging import LoadError
from playmart.quality import declarations, fact
from playmart.reports import artists, everyday, periods
from playmart.session import build_session
from playmart.sources.datasets import read_catalog, read_events
from playmart.sources.field_map import field_map_from_file
from playmart.sources.json_files import read_json_delivery, stream_log_files
from playmart.star import StoredStar
from playmart.streaming.ingest import create_log_ingest_job
from playmart.warehouse import MissingTableError, Warehouse
from playmart.warehouse.merging import compact
from playmart.warehouse.schema import STAGING_EVENTS
from playmart.warehouse.sql import run_sql

log = logging.getLogger("playmart")

REPORTS = {
    "top-songs": everyday.top_songs,
    "daily-plays": everyday.daily_plays,
    "active-users": everyday.active_users,
    "user-songs": everyday.user_songs,
    "top-artists": artists.most_played,
    "artists-by-location": artists.favourites_by_location,
    "listening-share": artists.paid_listening_share,
    "weekday-hours": periods.plays_by_hour_of_week,
    "calendar": periods.calendar_rollup,
    "weekly-chart": periods.weekly_chart,
    "repeated-keys": declarations.repeated_keys,
    "join-outcomes": fact.join_outcomes,
    "key-skew": fact.heaviest_key_values,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = options.command(options)
    except (LoadError, MissingTableError, FileExistsError) as error:
        log.error("%s", error)
        return 1
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.rows, truncate=False)
    return 0


def _reset(options: Namespace) -> DataFrame:
    """Drop and recreate the staging and star schema tables."""
    warehouse = _warehouse(options)
    reset(warehouse)
    return describe_tables(warehouse)


def _load(options: Namespace) -> DataFrame:
    """Append JSON logs and song files to the staging tables, then populate the star schema."""
    warehouse = _warehouse(options)
    delivery = read_json_delivery(
        warehouse.spark, options.logs, options.songs, options.field_map
    )
    load_job = LoadJob(warehouse, delivery, options.load_id, options.strict)
    load_job.run()
    return build_load_report(warehouse, load_job.load_id)


def _add(options: Namespace) -> None:
    """Incrementally load unprocessed JSON files into the staging and star schema tables."""
    warehouse = _warehouse(options)
    delivery = read_json_delivery(
        warehouse.spark, options.logs, options.songs, options.field_map
    )
    load_incremental_delivery(warehouse, delivery)


def _stage(options: Namespace) -> None:
    """Append unprocessed log files to the event staging table."""
    warehouse = _warehouse(options)
    job = create_log_ingest_job(field_map_from_file(warehouse.spark, options.field_map))
    job.catch_up(stream_log_files(warehouse.spark, options.logs), warehouse)


def _nightly(options: Namespace) -> None:
    """Incrementally apply the parsed records that arrived within a date range."""
    warehouse = _warehouse(options)
    events = read_events(warehouse.spark, options.data)
    catalog = read_catalog(warehouse.spark, options.data)
    apply_deliveries(warehouse, events, catalog, options.after, options.through)


def _report(options: Namespace) -> DataFrame:
    """Run a report or data quality check on the stored star schema."""
    return REPORTS[options.name](StoredStar(_warehouse(options)))


def _sql(options: Namespace) -> DataFrame:
    """Run a Spark SQL query on the stored tables."""
    return run_sql(_warehouse(options), options.statement)


def _tables(options: Namespace) -> DataFrame:
    """List the stored tables with their columns and sizes."""
    return describe_tables(_warehouse(options))


def _compact(options: Namespace) -> None:
    """Compact tables with many appends and print unreferenced directories."""
    warehouse = _warehouse(options)
    for table in warehouse.tables().values():
        compact(warehouse, table, options.max_writes)
        for directory in warehouse.unused_folders(table):
            print(directory)


def _erase(options: Namespace) -> None:
    """Delete closed accounts from all tables and print unreferenced directories that may hold them."""
    warehouse = _warehouse(options)
    if options.data:
        events = read_events(warehouse.spark, options.data)
    else:
        events = warehouse.read(STAGING_EVENTS)
    for directory in erase_users(warehouse, find_closed_accounts(events)):
        print(directory)


def _job(options: Namespace) -> DataFrame:
    """Run a built-in job on a directory of Parquet datasets."""
    job = JOBS[options.name]
    job_kwargs = (
        {"location": options.warehouse}
        if "location" in signature(job).parameters
        else {}
    )
    return job(build_session(), options.data, **job_kwargs)


def _jobs(options: Namespace) -> None:
    """List the built-in jobs."""
    for name, job in JOBS.items():
        print(f"{name:26}{job.__doc__.splitlines()[0]}")


def _warehouse(options: Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse, options.buckets)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("playmart", description=__doc__, fromfile_prefix_chars="@")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    warehouse_args = ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder or URI of the warehouse"
    )
    warehouse_args.add_argument(
        "--buckets", type=int, help="the least number for new tables; default: 8"
    )
    output_args = ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_args.add_argument(
        "--rows", type=int, default=50, help="rows to print otherwise"
    )
    log_args = ArgumentParser(add_help=False)
    log_args.add_argument(
        "--logs", required=True, help="folder of JSON log files, at any depth"
    )
    log_args.add_argument(
        "--field-map", required=True, help="JSON file that maps log keys to columns"
    )
    song_args = ArgumentParser(add_help=False)
    song_args.add_argument(
        "--songs", required=True, help="folder of JSON song files, at any depth"
    )

    add_command("reset", _reset, warehouse_args, output_args)

    load_parser = add_command(
        "load", _load, warehouse_args, output_args, log_args, song_args
    )
    load_parser.add_argument(
        "--load-id", help="a name under which a stopped load can be finished"
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="fail on any bad record or row"
    )

    add_command("add", _add, warehouse_args, log_args, song_args)
    add_command("stage", _stage, warehouse_args, log_args)

    nightly_parser = add_command("nightly", _nightly, warehouse_args)
    nightly_parser.add_argument(
        "--data", required=True, help="folder of Parquet datasets"
    )
    nightly_parser.add_argument(
        "--after", type=date.fromisoformat, help="last day applied before"
    )
    nightly_parser.add_argument(
        "--through", type=date.fromisoformat, required=True, help="last new day"
    )

    add_command("report", _report, warehouse_args, output_args).add_argument(
        "name", choices=REPORTS
    )
    add_command("sql", _sql, warehouse_args, output_args).add_argument("statement")
    add_command("tables", _tables, warehouse_args, output_args)

    compact_parser = add_command("compact", _compact, warehouse_args)
    compact_parser.add_argument(
        "--max-writes", type=int, default=10, help="appends that may stay apart"
    )

    erase_parser = add_command("erase", _erase, warehouse_args)
    erase_parser.add_argument(
        "--data", help="find closed accounts in these datasets, not in staging"
    )

    job_parser = add_command("job", _job, output_args)
    job_parser.add_argument("name", choices=JOBS, metavar="NAME")
    job_parser.add_argument("--data", required=True, help="folder of Parquet datasets")
    job_parser.add_argument(
        "--warehouse", help="where the job keeps its tables; default: temporary"
    )
    add_command("jobs", _jobs)
    return parser
