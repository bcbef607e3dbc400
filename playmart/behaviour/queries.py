"""Job entry points that run the behavioural analyses on a dataset directory's activity log."""

from pyspark.sql import DataFrame, SparkSession

from playmart.behaviour import accounts, audience, estimates, ratings, service, sessions
from playmart.sources.datasets import read_events
from playmart.warehouse import Warehouse


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's time range, plays, entry and exit pages, and missing events."""
    return sessions.summarize_sessions(read_events(spark, data_dir))


def song_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score songs by the Wilson lower bound of their like rate, using each user's latest rating."""
    return ratings.compute_song_approval(read_events(spark, data_dir))


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each song is skipped within its first 30 seconds."""
    return sessions.compute_skip_rates(read_events(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page-to-page transition counts and probabilities, including session exits."""
    return sessions.count_page_transitions(read_events(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly conversion funnel for free users: plans, checkout, upgrade."""
    return sessions.compute_weekly_upgrade_funnel(read_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active user counts."""
    return audience.active_users(read_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-by-week retention for each weekly cohort of listeners."""
    return audience.compute_weekly_retention(read_events(spark, data_dir))


def subscription_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly upgrades, downgrades and the running total of paid users."""
    return accounts.compute_weekly_subscription_changes(read_events(spark, data_dir))


def shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with plays from multiple locations within one hour."""
    return accounts.detect_shared_accounts(read_events(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent plays per hour."""
    return service.compute_hourly_peak_concurrency(read_events(spark, data_dir))


def errors_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error rates by app and version."""
    return service.compute_client_error_rates(read_events(spark, data_dir))


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners per artist and month."""
    return estimates.estimate_artist_listeners(read_events(spark, data_dir))


def approx_period_listeners(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Estimate distinct listeners per day, week, month and overall from stored daily sketches."""
    warehouse = Warehouse.open(spark, location)
    estimates.merge_listener_sketches(warehouse, read_events(spark, data_dir))
    return estimates.estimate_period_listeners(warehouse)


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of session length per week."""
    return estimates.estimate_session_length_percentiles(read_events(spark, data_dir))


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs with at least 0.1% of all plays, with approximate play counts."""
    return estimates.find_heavy_hitter_songs(read_events(spark, data_dir))
