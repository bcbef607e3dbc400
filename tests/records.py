"""Build small test inputs. All users, songs and data errors in the tests are synthetic."""

import json
import uuid
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playmart.functions.clock import epoch_millis
from playmart.sources.datasets import DATASETS
from playmart.sources.records import Delivery
from playmart.warehouse.schema import STAGING_EVENTS, STAGING_SONGS

_MIXED_CASE_KEYS = (
    "firstName",
    "itemInSession",
    "lastName",
    "sessionId",
    "userAgent",
    "userId",
)
FIELD_MAP = {key.lower(): key for key in (*STAGING_EVENTS.columns, *_MIXED_CASE_KEYS)}

_ARROW_TYPES = {"int": "int32", "bigint": "int64", "date": "date32"}


def iso_to_millis(iso_timestamp: str) -> int:
    return epoch_millis(datetime.fromisoformat(iso_timestamp))


NOON_MS = iso_to_millis("2024-12-02 12:00")


def make_event(**changes: object) -> dict:
    """Return a play event for the default song from `record`, with `changes` as overrides."""
    return {
        "artist": "Band",
        "auth": "Logged In",
        "firstname": "Ana",
        "gender": "F",
        "iteminsession": 0,
        "lastname": "Lind",
        "length": 200.5,
        "level": "free",
        "location": "Town, North",
        "method": "PUT",
        "page": "NextSong",
        "registration": 1.7e12,
        "sessionid": 1,
        "song": "Tune",
        "status": 200,
        "ts": NOON_MS,
        "useragent": "Player/1.0 (os; phone) Kit/2",
        "userid": 1,
        "file_date": date(2024, 12, 2),
    } | changes


def record(**changes: object) -> dict:
    return {
        "num_songs": 1,
        "artist_id": "A1",
        "artist_latitude": 10.5,
        "artist_longitude": -20.5,
        "artist_location": "Harbour",
        "artist_name": "Band",
        "song_id": "S1",
        "title": "Tune",
        "duration": 200.5,
        "year": 1995,
        "file_date": date(2024, 11, 1),
    } | changes


def log_line(**changes: object) -> str:
    fields = make_event(**changes)
    return json.dumps({key: fields[column] for column, key in FIELD_MAP.items()})


def song_body(**changes: object) -> str:
    fields = record(**changes)
    return json.dumps(
        {column: fields[column] for column in STAGING_SONGS.columns}, indent=1
    )


def make_line_rows(lines: Iterable[str], path: str = "log_data/a.json") -> list[dict]:
    return [
        {"file_path": path, "line_no": n, "line": line}
        for n, line in enumerate(lines, 1)
    ]


def make_file_rows(bodies: Iterable[str], folder: str = "song_data") -> list[dict]:
    return [
        {"file_path": f"{folder}/{n}.json", "body": body}
        for n, body in enumerate(bodies)
    ]


def make_dataset_df(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(_make_arrow_table(name, rows))


def make_activity_log_df(spark: SparkSession, *events: dict) -> DataFrame:
    return make_dataset_df(spark, "activity_log", events)


def make_song_catalog_df(spark: SparkSession, *records: dict) -> DataFrame:
    return make_dataset_df(spark, "song_catalog", records)


def make_delivery(
    spark: SparkSession, lines: Sequence[str], bodies: Sequence[str]
) -> Delivery:
    return Delivery(
        lambda: make_dataset_df(spark, "log_lines", make_line_rows(lines)),
        lambda: make_dataset_df(spark, "song_files", make_file_rows(bodies)),
        FIELD_MAP,
    )


def make_inferred_df(
    spark: SparkSession, columns: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from space-separated column names and rows, inferring the schema."""
    row_dicts = [dict(zip(columns.split(), row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts))


def write_datasets(folder: Path, **datasets: Sequence[dict]) -> str:
    """Append one Parquet file to each named dataset in `folder` and write the field mapping."""
    for name, rows in datasets.items():
        dataset_dir = folder / f"{name}.parquet"
        dataset_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _make_arrow_table(name, rows), dataset_dir / f"{uuid.uuid4().hex}.parquet"
        )
    mapping = [
        {"column_name": column, "json_key": key} for column, key in FIELD_MAP.items()
    ]
    pq.write_table(
        _make_arrow_table("log_field_map", mapping), folder / "log_field_map.parquet"
    )
    return str(folder)


def _make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    fields = [
        (column, _ARROW_TYPES.get(data_type, data_type))
        for column, data_type in DATASETS[name].items()
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))
