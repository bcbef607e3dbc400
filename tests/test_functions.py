from datetime import date, datetime

from playmart.functions import clock
from playmart.functions.values import cleaned, fingerprint, whole_seconds
from tests.records import make_inferred_df, iso_to_millis


def evaluate(spark, column_fn, values):
    df = make_inferred_df(spark, "value", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn("value")).collect()]


def test_seconds_truncate_toward_zero_and_dates_round_down(spark):
    epoch_millis = [1999, -1, -1999]
    assert evaluate(spark, clock.second_of, epoch_millis) == [
        datetime(1970, 1, 1, 0, 0, 1),
        datetime(1970, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    assert evaluate(spark, clock.date_of, epoch_millis) == [
        date(1970, 1, 1),
        *[date(1969, 12, 31)] * 2,
    ]


def test_timestamp_in_session_time_zone_dst_gap_is_preserved(spark):
    timestamp = "2025-03-09 02:30:00.250"
    assert evaluate(spark, clock.timestamp_of, [iso_to_millis(timestamp)]) == [
        datetime.fromisoformat(timestamp)
    ]


def test_out_of_range_and_null_timestamps_return_null(spark):
    for column_fn in (
        clock.timestamp_of,
        clock.second_of,
        clock.hour_of,
        clock.week_of,
    ):
        assert evaluate(spark, column_fn, [2**63 - 1, -(2**63), None]) == [None] * 3


def test_calendar_fields_use_iso_week_and_calendar_year(spark):
    millis_df = make_inferred_df(
        spark,
        "ts",
        [(iso_to_millis("2024-12-29 23:59"),), (iso_to_millis("2024-12-31 00:00"),)],
    )
    seconds_df = millis_df.select(clock.second_of("ts").alias("second"))
    calendar_df = seconds_df.select(*clock.calendar_fields("second").values())
    assert calendar_df.collect() == [(23, 29, 52, 12, 2024, 0), (0, 31, 1, 12, 2024, 2)]


def test_durations_are_truncated_to_whole_seconds(spark):
    truncated = evaluate(spark, whole_seconds, [218.93, -1.5, -0.5, 1e30, None])
    assert list(map(str, truncated)) == ["218.0", "-1.0", "0.0", "1e+30", "None"]


def test_cleaning_normalizes_only_case_and_spaces(spark):
    assert evaluate(spark, cleaned, ["  Été   Bleu ", "a\t b"]) == ["été bleu", "a\t b"]


def test_fingerprints_distinguish_column_positions_and_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    df = make_inferred_df(spark, "x y", pairs * 2)
    assert df.select(*fingerprint(df.columns)).distinct().count() == len(pairs)
