"""Active-user counts and cohort retention.

Plays are deduplicated to one row per user and day or week before any window function, so window
partition size is bounded by the date range regardless of a user's play count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.clock import date_of, week_of
from playmart.functions.values import sum_where
from playmart.star.rows import is_complete_play

_WEEK_DAYS = 7
_MONTH_DAYS = 28


def active_users(events: DataFrame) -> DataFrame:
    """Compute exact daily, rolling 7-day and rolling 28-day active users for each day with plays.

    Each active day is expanded forward until the user's next one, for at most 28 days. A user
    therefore appears at most once per date, which avoids a distinct count over a window.
    """
    plays = events.where(is_complete_play())
    user_days = plays.select(
        "userid", F.unix_date(date_of("ts")).alias("day")
    ).distinct()
    days_until_next = F.lead("day").over(
        Window.partitionBy("userid").orderBy("day")
    ) - F.col("day")
    spans = user_days.withColumn("span", F.least(days_until_next, F.lit(_MONTH_DAYS)))
    day_offsets = F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    exploded_spans = spans.groupBy("day", "span").count().withColumn("age", day_offsets)
    totals = exploded_spans.groupBy(
        F.expr("date_from_unix_date(day + age) AS activity_date")
    ).agg(
        sum_where(F.col("age") == 0, "count").alias("daily_users"),
        sum_where(F.col("age") < _WEEK_DAYS, "count").alias("users_7d"),
        F.sum("count").alias("users_28d"),
    )
    return totals.where("daily_users > 0").selectExpr(
        "*", "daily_users / users_28d AS stickiness"
    )


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention, grouping users into cohorts by the week of their first play."""
    plays = events.where(is_complete_play())
    user_weeks = plays.select("userid", week_of("ts").alias("week")).distinct()
    cohort_activity = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("userid"))
        )
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) div 7) AS weeks_since"),
        )
        .agg(F.count("*").alias("active_users"))
    )
    # The whole cohort is active in its first week, so the maximum equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    with_cohort_size = cohort_activity.withColumn("cohort_size", cohort_size)
    return with_cohort_size.selectExpr("*", "active_users / cohort_size AS retention")
