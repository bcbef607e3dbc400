"""Stream the files in a dataset directory into a warehouse and return the result table.

Without a `location`, each call creates a new warehouse. With one, it resumes from the checkpoint
stored there and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from playmart.sources import datasets
from playmart.streaming import adverts, ingest, totals, users, visits
from playmart.streaming.job import StreamJob
from playmart.warehouse import Warehouse
from playmart.warehouse.schema import STAGING_EVENTS


def stream_load_logs(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load incoming log lines into the event staging table."""
    all_lines = datasets.stream_dataset(spark, data_dir, "log_lines")
    log_lines = datasets.filter_by_folder(all_lines, datasets.LOG_FOLDER)
    job = ingest.create_log_ingest_job(datasets.read_field_map(spark, data_dir))
    return job.catch_up(log_lines, Warehouse.open(spark, location))


def stream_songplays(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the fact table by joining incoming plays to the static song catalog."""
    job = ingest.create_fact_load_job(datasets.read_catalog(spark, data_dir))
    return _run_on_events(job, spark, data_dir, location)


def stream_dedupe_events(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Deduplicate events, including those redelivered days later."""
    unique_events = _run_on_events(
        ingest.create_deduplication_job(), spark, data_dir, location
    )
    return unique_events.select(*STAGING_EVENTS.columns)


def stream_hourly_plays(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return hourly play and listener counts per subscription level."""
    return _run_on_events(totals.create_hourly_totals_job(), spark, data_dir, location)


def stream_trending_songs(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the ten most played songs in each sliding 24-hour window."""
    return _run_on_events(totals.create_trending_chart_job(), spark, data_dir, location)


def stream_visits(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Sessionize each user's events into visits, using a 30-minute inactivity gap."""
    return _run_on_events(visits.create_visit_tracking_job(), spark, data_dir, location)


def stream_user_state(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return each user's current subscription level, last song and running play count."""
    return _run_on_events(users.create_user_state_job(), spark, data_dir, location)


def stream_advert_upgrades(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Join each upgrade to the adverts that the same user heard in the preceding hour."""
    return _run_on_events(
        adverts.create_advert_attribution_job(), spark, data_dir, location
    )


def _run_on_events(
    job: StreamJob, spark: SparkSession, data_dir: str, location: str | None
) -> DataFrame:
    events = datasets.stream_dataset(spark, data_dir, "activity_log")
    return job.catch_up(events, Warehouse.open(spark, location)).drop(
        *job.result.partition_by
    )
