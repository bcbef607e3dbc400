"""Read input datasets stored in a single folder, each as `<name>.parquet`.

`activity_log` and `song_catalog` hold parsed but unvalidated records with their arrival date.
`log_lines` and `song_files` hold raw JSON, and `log_field_map` the field mapping for the logs.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.session import create_file_stream_reader
from playmart.sources.field_map import FieldMap, field_map_from_rows
from playmart.sources.records import Delivery
from playmart.warehouse.schema import STAGING_EVENTS, STAGING_SONGS
from playmart.warehouse.table import to_schema_string

DATASETS = {
    "activity_log": {**STAGING_EVENTS.columns, "file_date": "date"},
    "song_catalog": {
        **STAGING_SONGS.columns,
        "duration": "double",
        "file_date": "date",
    },
    "log_lines": {"file_path": "string", "line_no": "bigint", "line": "string"},
    "song_files": {"file_path": "string", "body": "string"},
    "log_field_map": {"column_name": "string", "json_key": "string"},
}

# The trailing slash excludes sibling folders with stale copies, such as log_data_old.
LOG_FOLDER = "log_data/"
SONG_FOLDER = "song_data/"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(to_schema_string(DATASETS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a file stream."""
    reader = create_file_stream_reader(spark).schema(to_schema_string(DATASETS[name]))
    # The braces make the path a glob, so the stream accepts either a single file or a folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "activity_log")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "song_catalog")


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_folder(read_dataset(spark, data_dir, "log_lines"), LOG_FOLDER)


def read_song_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_folder(read_dataset(spark, data_dir, "song_files"), SONG_FOLDER)


def read_field_map(spark: SparkSession, data_dir: str) -> FieldMap:
    return field_map_from_rows(read_dataset(spark, data_dir, "log_field_map"))


def read_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    """Build a `Delivery` from the raw log and song JSON datasets."""
    return Delivery(
        log_lines=lambda: read_log_lines(spark, data_dir),
        song_files=lambda: read_song_bodies(spark, data_dir),
        field_map=read_field_map(spark, data_dir),
    )


def split_delivery(delivery: Delivery, log_folder: str) -> tuple[Delivery, Delivery]:
    """Split a delivery in two: all songs plus the logs under `log_folder`, and the other logs."""
    in_folder = F.col("file_path").startswith(log_folder)
    first = replace(delivery, log_lines=lambda: delivery.log_lines().where(in_folder))
    rest = replace(delivery, log_lines=lambda: delivery.log_lines().where(~in_folder))
    return first, replace(
        rest, song_files=lambda: delivery.song_files().where(F.lit(False))
    )


def filter_by_folder(df: DataFrame, folder: str) -> DataFrame:
    return df.where(F.col("file_path").startswith(folder))
