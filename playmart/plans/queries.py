"""Entry points that load the deliveries in a dataset directory.

Tables are written to the warehouse at `location`, or to a temporary warehouse if it is omitted. A
`source` is a dataset directory, or the `Delivery` that `read_json_delivery` builds from directories
of JSON files.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.plans.census import (
    lookup_by_table_name,
    count_rows_by_table,
    distinct_keys,
    build_load_report,
    stored_rows,
)
from playmart.plans.increments import load_incremental_delivery
from playmart.plans.load import LoadJob
from playmart.plans.nightly import MAINTAINED_TABLES, apply_deliveries
from playmart.plans.staging import (
    FILE_LOADS,
    LOAD_REJECTS,
    stage_valid_records,
    stage_valid_files,
)
from playmart.plans.strict import insert_until_failure
from playmart.reports.decades import plays_by_decade
from playmart.reports.everyday import union_all_reports
from playmart.sources import datasets
from playmart.sources.records import (
    Delivery,
    filter_invalid_records,
    decode_events,
    decode_songs,
)
from playmart.star import StagedStar, StoredStar
from playmart.warehouse import Table, Warehouse
from playmart.warehouse.schema import (
    ALL_TABLES,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
)


def load_event_logs(
    spark: SparkSession, source: str | Delivery, location: str | None = None
) -> DataFrame:
    """Load JSON log lines using the field mapping, and return the event staging table."""
    warehouse = Warehouse.open(spark, location)
    stage_valid_records(
        warehouse,
        STAGING_EVENTS,
        _resolve_delivery(spark, source).decoded(STAGING_EVENTS),
    )
    return warehouse.read(STAGING_EVENTS)


def load_song_files(
    spark: SparkSession, source: str | Delivery, location: str | None = None
) -> DataFrame:
    """Load small JSON files whose keys match the columns, and return the song staging table."""
    warehouse = Warehouse.open(spark, location)
    is_path = isinstance(source, str)
    songs_df = (
        _read_decoded_songs(spark, source) if is_path else source.decoded(STAGING_SONGS)
    )
    stage_valid_records(warehouse, STAGING_SONGS, songs_df)
    return warehouse.read(STAGING_SONGS)


def load_files_strict(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load each log file atomically, and report the status per file."""
    warehouse = Warehouse.open(spark, location)
    stage_valid_files(warehouse, STAGING_EVENTS, _read_decoded_events(spark, data_dir))
    return warehouse.read(FILE_LOADS)


def load_rejects(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load and return the reject table: each invalid JSON record with its position and reason."""
    warehouse = Warehouse.open(spark, location)
    rejected_events_df = LOAD_REJECTS.conform(
        filter_invalid_records(_read_decoded_events(spark, data_dir))
    )
    rejected_songs_df = LOAD_REJECTS.conform(
        filter_invalid_records(_read_decoded_songs(spark, data_dir))
    )
    warehouse.append(LOAD_REJECTS, rejected_events_df.union(rejected_songs_df))
    return warehouse.read(LOAD_REJECTS)


def run_warehouse_load(
    spark: SparkSession, source: str | Delivery, location: str | None = None
) -> DataFrame:
    """Load all seven tables from JSON, and report stored and rejected row counts for each."""
    job = LoadJob(
        _open_empty_warehouse(spark, location), _resolve_delivery(spark, source)
    )
    job.run()
    return build_load_report(job.warehouse, job.load_id)


def refresh_star_reports(
    spark: SparkSession,
    source: str | Sequence[Delivery],
    location: str | None = None,
    first_logs: str = "log_data/2024/",
) -> DataFrame:
    """Load deliveries incrementally, and run the four standard star schema reports after each.

    A dataset directory is split into two deliveries: all songs plus the logs under `first_logs`,
    then the remaining logs.
    """
    warehouse = _open_empty_warehouse(spark, location)
    report_dfs = []
    if isinstance(source, str):
        source = datasets.split_delivery(
            datasets.read_delivery(spark, source), first_logs
        )
    for delivery_no, delivery in enumerate(source, start=1):
        load_incremental_delivery(warehouse, delivery)
        report_df = union_all_reports(StoredStar(warehouse))
        report_dfs.append(
            report_df.select(F.lit(delivery_no).alias("delivery_no"), "*")
        )
    return reduce(DataFrame.union, report_dfs)


def rerun_without_reset(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the same delivery twice without a reset, and count rows and keys after each run.

    The staging and dimension tables double. The fact table grows fivefold, since the second run
    joins duplicated plays to duplicated songs, but its ids stay unique.
    """
    warehouse = _open_empty_warehouse(spark, location)
    delivery = datasets.read_delivery(spark, data_dir)

    def load_and_count(run_no: int) -> DataFrame:
        LoadJob(warehouse, delivery).run()
        counts_df = count_rows_by_table(
            stored_rows=stored_rows(warehouse), distinct_keys=distinct_keys(warehouse)
        )
        return counts_df.select(F.lit(run_no).alias("run_no"), "*")

    return load_and_count(1).union(load_and_count(2))


def resume_stopped_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    stop_after: Table = SONGPLAYS,
) -> DataFrame:
    """Stop a load after `stop_after`, resume it from persisted state, and report both attempts."""
    warehouse = _open_empty_warehouse(spark, location)
    delivery = datasets.read_delivery(spark, data_dir)
    stopped_job = LoadJob(warehouse, delivery)
    stopped_job.run(until=stop_after)
    rows_at_stop = stored_rows(warehouse)

    reopened_warehouse = Warehouse(spark, warehouse.location)
    resumed_job = LoadJob(reopened_warehouse, delivery, stopped_job.load_id)
    resumed_job.run()
    attempt_col = lookup_by_table_name(resumed_job.attempts()).alias("attempt")
    counts_df = count_rows_by_table(
        rows_at_stop=rows_at_stop, stored_rows=stored_rows(reopened_warehouse)
    )
    return counts_df.select("table_name", attempt_col, "rows_at_stop", "stored_rows")


def insert_star_strict(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the star schema until the first NOT NULL violation, and report each table's status."""
    warehouse = _open_empty_warehouse(spark, location)
    LoadJob(warehouse, datasets.read_delivery(spark, data_dir)).run(until=STAGING_SONGS)
    return insert_until_failure(warehouse, StagedStar.from_staging(warehouse))


def run_nightly_loads(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    nights: Sequence[date] = (date(2024, 12, 31), date(2099, 12, 31)),
) -> DataFrame:
    """Run an incremental load per cutoff date in `nights`, and count the maintained tables' rows."""
    warehouse = Warehouse.open(spark, location)
    events_df = datasets.read_events(spark, data_dir)
    catalog_df = datasets.read_catalog(spark, data_dir)
    for after_date, through_date in pairwise([None, *nights]):
        apply_deliveries(warehouse, events_df, catalog_df, after_date, through_date)
    return count_rows_by_table(stored_rows=stored_rows(warehouse, MAINTAINED_TABLES))


def decades_by_weekday(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the JSON, then query the star schema in SQL for plays by release decade and weekday."""
    warehouse = _open_empty_warehouse(spark, location)
    LoadJob(warehouse, datasets.read_delivery(spark, data_dir)).run()
    return plays_by_decade(warehouse)


def _open_empty_warehouse(spark: SparkSession, location: str | None) -> Warehouse:
    """Open a warehouse with seven empty tables, raising rather than dropping existing data."""
    warehouse = Warehouse.open(spark, location)
    if any(map(warehouse.is_filled, ALL_TABLES)):
        raise FileExistsError(
            f"{warehouse.location} holds rows; reset it before this job"
        )
    for table in ALL_TABLES:
        warehouse.create(table)
    return warehouse


def _resolve_delivery(spark: SparkSession, source: str | Delivery) -> Delivery:
    return datasets.read_delivery(spark, source) if isinstance(source, str) else source


def _read_decoded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_df = datasets.read_log_lines(spark, data_dir)
    return decode_events(lines_df, datasets.read_field_map(spark, data_dir))


def _read_decoded_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_songs(datasets.read_song_bodies(spark, data_dir))
