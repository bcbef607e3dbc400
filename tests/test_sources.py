"""Test JSON decoding rules, field mapping and file reading. The corrupt input is synthetic."""

import gzip
import json
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playmart.plans.queries import load_event_logs
from playmart.plans.staging import LOAD_REJECTS
from playmart.session import materialize
from playmart.sources.field_map import field_map_from_file, field_map_from_rows
from playmart.sources.json_files import (
    resolve_line_numbers,
    read_log_files,
    read_song_files,
)
from playmart.sources.records import Delivery, decode_events, decode_songs
from tests.records import (
    FIELD_MAP,
    make_dataset_df,
    make_file_rows,
    make_inferred_df,
    make_line_rows,
)

# (input line, column to check, expected value)
VALID_LINE_CASES = [
    ('{"userId": 39}', "userid", 39),
    ('{"userId": "39"}', "userid", 39),
    ('{"userId": ""}', "userid", None),
    ('{"userId": null}', "userid", None),
    ('{"userid": 39, "USERID": "x"}', "userid", None),
    ('{"extra": {"userId": 1}, "userId": -9223372036854775808}', "userid", -(2**63)),
    ('{"status": 2147483647}', "status", 2**31 - 1),
    ('{"length": "1.5e2"}', "length", 150.0),
    ('{"registration": 1540919166796}', "registration", 1540919166796.0),
    ('{"song": ""}', "song", ""),
    ('{"song": " a\\"b\\u00e9\\ud83c\\udfb5\\n"}', "song", ' a"bé\U0001f3b5\n'),
    ('{"song": "}]}"}', "song", "}]}"),
    (json.dumps({"song": "é" * 128}), "song", "é" * 128),
    (json.dumps({"note": "x" * 999}), "song", None),
    (" {} \r", "song", None),
]

# (input line, expected reject reason, offending column)
INVALID_LINE_CASES = [
    ("", "blank", None),
    (" \t", "blank", None),
    ('{"song": "cut', "malformed", None),
    ('{"song": "a"} {"song": "b"}', "malformed", None),
    ('{"song": "a"}, {"song": "b"}', "malformed", None),
    ('{"song": "a"}]}', "malformed", None),
    ('{"song": "a",}', "malformed", None),
    ("{'song': 'a'}", "malformed", None),
    ('[{"song": "a"}]', "malformed", None),
    ('{"length": NaN}', "malformed", None),
    ("null", "malformed", None),
    ('""', "malformed", None),
    ("7", "malformed", None),
    ('{"userId": 39.0}', "bad_number", "userid"),
    ('{"userId": 1e2}', "bad_number", "userid"),
    ('{"userId": " 39"}', "bad_number", "userid"),
    ('{"userId": "39\\n"}', "bad_number", "userid"),
    ('{"userId": true}', "bad_number", "userid"),
    ('{"status": 2147483648}', "bad_number", "status"),
    ('{"length": "NaN"}', "bad_number", "length"),
    ('{"length": "1d"}', "bad_number", "length"),
    ('{"length": 1e999}', "bad_number", "length"),
    ('{"userId": "x", "ts": "x", "gender": "xx"}', "bad_number", "ts"),
    ('{"gender": "é"}', "too_long", "gender"),
    (json.dumps({"song": "é" * 129, "auth": "x" * 257}), "too_long", "auth"),
]


@pytest.fixture(scope="module")
def decoded(spark):
    lines = [case[0] for case in VALID_LINE_CASES + INVALID_LINE_CASES]
    rows = decode_events(
        make_dataset_df(spark, "log_lines", make_line_rows(lines)), FIELD_MAP
    ).collect()
    return {lines[row.line_no - 1]: row for row in rows}


@pytest.mark.parametrize(
    "line, column, value", VALID_LINE_CASES, ids=range(len(VALID_LINE_CASES))
)
def test_decodes_valid_line(decoded, line, column, value):
    assert (decoded[line].reason, decoded[line][column]) == (None, value)


@pytest.mark.parametrize(
    "line, reason, column", INVALID_LINE_CASES, ids=range(len(INVALID_LINE_CASES))
)
def test_rejects_invalid_line(decoded, line, reason, column):
    row = decoded[line]
    assert (row.reason, row.column_name, row.raw_text) == (reason, column, line)


def test_song_durations_are_truncated_and_overflow_is_rejected(spark):
    durations = ["218.93", '"-1.5"', "2.5e2", '""', "1e18", '"3:38"']
    file_rows = make_file_rows(
        '{\n"duration": ' + duration + "\n}\n" for duration in durations
    )
    songs_df = decode_songs(make_dataset_df(spark, "song_files", file_rows)).orderBy(
        "file_path"
    )
    assert songs_df.select("duration", "reason").collect() == [
        (Decimal(218), None),
        (Decimal(-1), None),
        (Decimal(250), None),
        (None, None),
        (None, "bad_number"),
        (None, "bad_number"),
    ]


def test_field_map_supports_arbitrary_json_keys(spark):
    field_map = FIELD_MAP | {
        "song": "a.b `c`",
        "artist": "Id",
        "userid": "id",
        "sessionid": "id",
    }
    lines = make_line_rows(
        ['{"a.b `c`": "Tune", "Id": "Band", "id": 5, "song": "other"}']
    )
    row = decode_events(make_dataset_df(spark, "log_lines", lines), field_map).first()
    assert (row.song, row.artist, row.userid, row.sessionid) == ("Tune", "Band", 5, 5)


def test_field_map_file_accepts_jsonpaths_or_key_mapping(spark, tmp_path):
    key_mapping_file = tmp_path / "keys.json"
    key_mapping_file.write_text(json.dumps(FIELD_MAP))
    jsonpaths_file = Path(__file__).parent.parent / "examples" / "log_paths.json"
    assert field_map_from_file(spark, str(key_mapping_file)) == FIELD_MAP
    assert field_map_from_file(spark, str(jsonpaths_file)) == FIELD_MAP


@pytest.mark.parametrize("paths", [["$.artist"], ["$.a.b"] * 18])
def test_rejects_missing_or_nested_jsonpaths(spark, tmp_path, paths):
    (tmp_path / "paths.json").write_text(json.dumps({"jsonpaths": paths}))
    with pytest.raises(ValueError):
        field_map_from_file(spark, str(tmp_path / "paths.json"))


def test_rejects_duplicate_column_mapping(spark):
    mapping_df = make_inferred_df(
        spark, "column_name json_key", [*FIELD_MAP.items(), ("song", "title")]
    )
    with pytest.raises(ValueError, match="exactly one key"):
        field_map_from_rows(mapping_df)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    text = "".join(f"{number}\n" for number in range(1, 1001))
    for path in ("logs/a.json", "logs/2024/12/b.json", "logs_old/c.json"):
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).write_text(text)
    (tmp_path / "logs/d.json.gz").write_bytes(gzip.compress(text.encode()))

    raw_lines_df = materialize(read_log_files(spark, str(tmp_path / "logs")))
    lines = resolve_line_numbers(raw_lines_df, raw_lines_df).collect()
    assert {Path(row.file_path).name for row in lines} == {
        "a.json",
        "b.json",
        "d.json.gz",
    }
    assert len(lines) == 3000 and all(row.line_no == int(row.line) for row in lines)


def test_multiline_song_file_is_read_as_one_record(spark, tmp_path):
    (tmp_path / "A/B").mkdir(parents=True)
    (tmp_path / "A/B/one.json").write_text('{\n"title": "Tune"\n}')
    songs_df = decode_songs(read_song_files(spark, str(tmp_path)))
    assert songs_df.select("title", "reason").collect() == [("Tune", None)]


def test_durations_are_truncated_without_float_rounding(spark):
    durations = [
        "218.99999999999999999",
        "999999999999999999.5",
        "2.1899999999999999999e2",
    ]
    file_rows = make_file_rows(
        f'{{"old": {{"duration": 7}}, "duration": {d}}}' for d in durations
    )
    songs = (
        decode_songs(make_dataset_df(spark, "song_files", file_rows))
        .orderBy("file_path")
        .collect()
    )
    assert [song.duration for song in songs] == [218, 10**18 - 1, 218]


def test_load_assigns_reject_line_numbers_without_materializing_raw_lines(
    spark, warehouse, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines = [
        str(n) if n % 97 == 0 else '{"status": 200}' * (n % 10 > 0)
        for n in range(1, 301)
    ]
    (tmp_path / "a.json").write_text("\n".join(lines))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    delivery = Delivery(
        lambda: read_log_files(spark, str(tmp_path / "a.json")), None, FIELD_MAP
    )
    assert load_event_logs(spark, delivery, warehouse.location).count() == 267
    rejects_df = warehouse.read(LOAD_REJECTS).select("line_no", "raw_text")
    assert sorted(rejects_df.collect()) == [(97, "97"), (194, "194"), (291, "291")]
    new_files = set(checkpoint_dir.rglob("*.parquet")) - existing_files
    assert not any("line" in pq.read_schema(path).names for path in new_files)
