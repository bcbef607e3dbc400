"""Entry points that run the data quality checks on a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playmart.quality import anomalies, declarations, deliveries, fact
from playmart.sources import datasets
from playmart.sources.datasets import read_catalog, read_events
from playmart.star import StagedStar


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls that would violate the star schema's NOT NULL constraints."""
    return declarations.count_missing_values(StagedStar.from_folder(spark, data_dir))


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count string values that exceed their column's declared length in bytes."""
    return declarations.count_length_violations(_read_sources(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate primary keys in the dimension tables."""
    return declarations.repeated_keys(StagedStar.from_folder(spark, data_dir))


def check_star_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows that each dimension join drops or duplicates."""
    return fact.join_outcomes(StagedStar.from_folder(spark, data_dir))


def distribution_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate distribution key's most frequent values and their fact row share."""
    return fact.heaviest_key_values(StagedStar.from_folder(spark, data_dir))


def reconcile_daily_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the daily difference between logged plays and fact table rows."""
    return fact.reconcile_plays(
        read_events(spark, data_dir), read_catalog(spark, data_dir)
    )


def unmatched_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played songs missing from the catalog, whose plays never reach the fact table."""
    events = read_events(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    return fact.find_songs_missing_from_catalog(events, catalog)


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, cardinality and top value frequency of every source column."""
    return deliveries.profile_columns(_read_sources(spark, data_dir))


def log_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON keys and value types in the logs, flagging keys the field mapping ignores."""
    lines = datasets.read_log_lines(spark, data_dir)
    return deliveries.profile_json_keys(lines, datasets.read_field_map(spark, data_dir))


def audit_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving, undated and duplicate records in each daily log delivery."""
    return deliveries.audit_by_day(read_events(spark, data_dir))


def repair_second_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events timestamped in epoch seconds, with their corrected event time."""
    return anomalies.find_epoch_second_events(read_events(spark, data_dir))


def flag_unusual_deliveries(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return daily log volumes, flagging deliveries that are missing or unusually small or large."""
    return anomalies.check_delivery_volumes(read_events(spark, data_dir), as_of)


def _read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    dataset_names = ("activity_log", "song_catalog")
    return {
        name: datasets.read_dataset(spark, data_dir, name) for name in dataset_names
    }
