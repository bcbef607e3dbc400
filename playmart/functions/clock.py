"""Convert event times in epoch milliseconds to timestamps, dates and calendar fields.

Results are timezone-naive (`timestamp_ntz`, `date`) and independent of the session time zone.
Values outside the years 1 to 9999 are invalid and are treated as null instead of failing the job.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_millis(dt: datetime) -> int:
    """Convert a naive UTC `datetime` to epoch milliseconds."""
    return (dt - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_valid_timestamp(ts: Column | str = "ts") -> Column:
    """Return true where `ts` is in the supported range. Supports Parquet predicate pushdown."""
    return _to_column(ts).between(
        epoch_millis(datetime.min), epoch_millis(datetime.max)
    )


def time_bucket(ts: Column | str, width_ms: int) -> Column:
    """Return the index of the `width_ms`-wide bucket containing `ts`, counted from the epoch."""
    return F.floor(_to_column(ts) / width_ms)


def timestamp_of(ts: Column | str) -> Column:
    """Convert `ts` to a UTC timestamp with millisecond precision."""
    return F.when(
        is_valid_timestamp(ts), F.timestamp_add("MILLISECOND", ts, F.expr(_EPOCH))
    )


def second_of(ts: Column | str) -> Column:
    """Convert `ts` to a UTC timestamp, truncated toward zero to whole seconds."""
    ts = _to_column(ts)
    return F.when(is_valid_timestamp(ts), timestamp_of(ts - ts % SECOND_MS))


def hour_of(ts: Column | str) -> Column:
    """Return the start of the UTC hour containing `ts`."""
    return F.when(
        is_valid_timestamp(ts), timestamp_of(time_bucket(ts, HOUR_MS) * HOUR_MS)
    )


def date_of(ts: Column | str) -> Column:
    """Return the UTC date of `ts`."""
    return F.when(
        is_valid_timestamp(ts),
        F.date_from_unix_date(time_bucket(ts, DAY_MS).cast("int")),
    )


def trunc_to_week(date: Column | str) -> Column:
    """Return the Monday on or before `date`."""
    return F.trunc(date, "week")


def week_of(ts: Column | str) -> Column:
    """Return the Monday on or before the UTC date of `ts`."""
    return trunc_to_week(date_of(ts))


def trunc_to_month(ts: Column | str) -> Column:
    """Return the first day of the UTC month containing `ts`."""
    return F.trunc(date_of(ts), "month")


def timestamp_to_millis(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch milliseconds. This is the inverse of `timestamp_of`."""
    return F.timestamp_diff("MILLISECOND", F.expr(_EPOCH), timestamp)


def day_of_week(date: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(date) - 1


def calendar_fields(timestamp: str) -> dict[str, Column]:
    """Return the time dimension columns. `week` is the ISO week; `year` is the calendar year."""
    return {
        "hour": F.hour(timestamp),
        "day": F.dayofmonth(timestamp),
        "week": F.weekofyear(timestamp),
        "month": F.month(timestamp),
        "year": F.year(timestamp),
        "weekday": day_of_week(timestamp),
    }
