"""Detect anomalies that single-value checks miss: wrong timestamp units and unusual volumes."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.clock import SECOND_MS, date_of, timestamp_of

# With fewer prior deliveries than this, a single outlier would skew the baseline median.
_MIN_BASELINE_DAYS = 3


def is_epoch_seconds() -> Column:
    """Return true if `ts` is closer to the arrival date as epoch seconds than as milliseconds."""
    return F.abs(_arrival_delay_days(F.try_multiply("ts", F.lit(SECOND_MS)))) < F.abs(
        _arrival_delay_days(F.col("ts"))
    )


def normalize_timestamps(events: DataFrame) -> DataFrame:
    """Convert `ts` values in epoch seconds to epoch milliseconds."""
    ts = F.col("ts")
    return events.withColumn(
        "ts", F.when(is_epoch_seconds(), ts * SECOND_MS).otherwise(ts)
    )


def find_epoch_second_events(events: DataFrame) -> DataFrame:
    """Return events with `ts` in epoch seconds, which fall in January 1970 if read as milliseconds.

    `repaired_time` is the corrected event time, and `delay_days` is the arrival delay from it.
    """
    ts_ms = F.col("ts") * SECOND_MS
    return events.where(is_epoch_seconds()).select(
        "file_date",
        "userid",
        "sessionid",
        "iteminsession",
        "page",
        "useragent",
        "ts",
        timestamp_of(ts_ms).alias("repaired_time"),
        _arrival_delay_days(ts_ms).alias("delay_days"),
    )


def check_delivery_volumes(
    events: DataFrame, as_of: date | None = None, weeks: int = 4, tolerance: float = 1.5
) -> DataFrame:
    """Compare each day's row count with the median delivery for that weekday in the prior `weeks`.

    Dates run from the first delivery to the last, or through `as_of` to detect a stalled feed.
    The `verdict` is 'missing' for a day with no delivery, 'low' or 'high' beyond a factor of
    `tolerance`, 'usual' within it, and null when there is too little history for a baseline.
    The window functions run on only one row per day.
    """
    daily_counts = events.groupBy(F.col("file_date").alias("arrival")).count()
    end_date = F.date_add(F.greatest("arrival", F.lit(as_of).cast("date")), 1)
    next_arrival = F.coalesce(
        F.lead("arrival").over(Window.orderBy("arrival")), end_date
    )
    gap_filled_df = (
        daily_counts.withColumn("gap", F.datediff(next_arrival, "arrival"))
        .withColumn("later", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)))
        .selectExpr(
            "date_add(arrival, later) AS file_date",
            "IF(later = 0, count, 0) AS row_count",
        )
    )
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    baseline_window = (
        Window.partitionBy(F.weekday("file_date"))
        .orderBy("file_date")
        .rowsBetween(-weeks, -1)
    )
    prior_counts = F.array_sort(
        F.collect_list(F.nullifzero(row_count)).over(baseline_window)
    )
    median = F.expr(
        "(earlier[(size(earlier) - 1) div 2] + earlier[size(earlier) div 2]) / 2"
    )
    verdict = (
        F.when(row_count == 0, "missing")
        .when(row_count * tolerance < baseline, "low")
        .when(row_count > baseline * tolerance, "high")
        .when(baseline.isNotNull(), "usual")
    )
    has_baseline = F.size("earlier") >= min(weeks, _MIN_BASELINE_DAYS)
    return (
        gap_filled_df.withColumn("earlier", prior_counts)
        .withColumn("usual_rows", F.when(has_baseline, median))
        .withColumn("verdict", verdict)
        .drop("earlier")
    )


def _arrival_delay_days(ts: Column) -> Column:
    return F.datediff("file_date", date_of(ts))
