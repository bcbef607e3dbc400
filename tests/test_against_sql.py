"""Compare every job that has an exact result with the equivalent SQL run in DuckDB."""

import pytest

from playmart.behaviour import duckdb_sql as behaviour_sql
from playmart.behaviour import queries as behaviour
from playmart.maintenance import duckdb_sql as maintenance_sql
from playmart.maintenance import queries as maintenance
from playmart.matching import duckdb_sql as matching_sql
from playmart.matching import queries as matching
from playmart.models import duckdb_sql as models_sql
from playmart.models import queries as models
from playmart.plans import duckdb_sql as plans_sql
from playmart.plans import queries as plans
from playmart.quality import duckdb_sql as quality_sql
from playmart.quality import queries as quality
from playmart.reports import duckdb_sql as reports_sql
from playmart.reports import queries as reports
from playmart.star import duckdb_sql as star_sql
from playmart.star import queries as star
from tests.comparing import assert_matches_sql, fetch_sql_rows, check_and_drop_ids

EXACT_MATCH_SQL = {
    plans.load_event_logs: plans_sql.STAGED_EVENTS_SQL,
    plans.load_song_files: plans_sql.STAGED_SONGS_SQL,
    plans.load_files_strict: plans_sql.FILE_OUTCOMES_SQL,
    plans.load_rejects: plans_sql.REJECTS_SQL,
    plans.run_warehouse_load: plans_sql.LOAD_REPORT_SQL,
    plans.refresh_star_reports: plans_sql.REFRESHED_REPORTS_SQL,
    plans.rerun_without_reset: plans_sql.TWO_RUNS_SQL,
    plans.resume_stopped_load: plans_sql.TWO_ATTEMPTS_SQL,
    plans.insert_star_strict: plans_sql.STRICT_INSERTS_SQL,
    plans.run_nightly_loads: plans_sql.MAINTAINED_ROWS_SQL,
    plans.decades_by_weekday: plans_sql.PLAYS_BY_DECADE_SQL,
    star.build_users: star_sql.USERS_SQL,
    star.build_songs: star_sql.SONGS_SQL,
    star.build_artists: star_sql.ARTISTS_SQL,
    star.build_time: star_sql.TIME_SQL,
    star.number_songplays: star_sql.NUMBERED_SONGPLAYS_SQL,
    star.colocated_song_totals: star_sql.SONG_TOTALS_SQL,
    star.plays_in_time_range: star_sql.PLAYS_IN_TIME_RANGE_SQL,
    star.songs_in_year_range: star_sql.SONGS_IN_YEAR_RANGE_SQL,
    star.artists_in_name_range: star_sql.ARTISTS_IN_NAME_RANGE_SQL,
    star.export_monthly_folders: star_sql.MONTHLY_MANIFEST_SQL,
    reports.report_top_songs: reports_sql.TOP_SONGS_SQL,
    reports.report_daily_plays: reports_sql.DAILY_PLAYS_SQL,
    reports.report_active_users: reports_sql.ACTIVE_USERS_SQL,
    reports.report_user_songs: reports_sql.USER_SONGS_SQL,
    reports.top_artists: reports_sql.TOP_ARTISTS_SQL,
    reports.top_artists_by_location: reports_sql.ARTISTS_BY_LOCATION_SQL,
    reports.plays_by_artist_origin: reports_sql.PLAYS_BY_ORIGIN_SQL,
    reports.artist_listening_share: reports_sql.LISTENING_SHARE_SQL,
    reports.plays_by_weekday_hour: reports_sql.HOURS_OF_WEEK_SQL,
    reports.plays_calendar_rollup: reports_sql.CALENDAR_ROLLUP_SQL,
    reports.weekly_song_chart: reports_sql.WEEKLY_CHART_SQL,
    reports.user_listening_profile: reports_sql.LISTENING_PROFILES_SQL,
    quality.check_required_values: quality_sql.MISSING_VALUES_SQL,
    quality.check_text_lengths: quality_sql.TEXT_LENGTHS_SQL,
    quality.check_primary_keys: quality_sql.DUPLICATE_KEYS_SQL,
    quality.check_star_joins: quality_sql.JOIN_OUTCOMES_SQL,
    quality.distribution_key_skew: quality_sql.MOST_FREQUENT_KEY_VALUES_SQL,
    quality.reconcile_daily_plays: quality_sql.RECONCILED_PLAYS_SQL,
    quality.unmatched_songs: quality_sql.UNMATCHED_SONGS_SQL,
    quality.profile_source_columns: quality_sql.COLUMN_PROFILES_SQL,
    quality.log_key_drift: quality_sql.JSON_KEYS_SQL,
    quality.audit_deliveries: quality_sql.DELIVERY_AUDIT_SQL,
    quality.repair_second_clocks: quality_sql.EPOCH_SECOND_EVENTS_SQL,
    quality.flag_unusual_deliveries: quality_sql.DELIVERY_VOLUMES_SQL,
    maintenance.backfill_late_songs: maintenance_sql.RECOVERED_PLAYS_SQL,
    maintenance.upsert_users: maintenance_sql.CURRENT_USERS_SQL,
    maintenance.upsert_songs: maintenance_sql.CURRENT_SONGS_SQL,
    maintenance.consolidate_artists: maintenance_sql.CONSOLIDATED_ARTISTS_SQL,
    maintenance.extend_time: maintenance_sql.ADDED_SECONDS_SQL,
    maintenance.user_level_history: maintenance_sql.LEVEL_HISTORY_SQL,
    maintenance.refresh_daily_plays: maintenance_sql.REFRESHED_DAYS_SQL,
    maintenance.erase_closed_accounts: maintenance_sql.ERASURE_RECEIPTS_SQL,
    maintenance.withdraw_delivery: maintenance_sql.ROLLED_BACK_ROWS_SQL,
    matching.match_plays_to_one_song: matching_sql.BEST_SONG_MATCH_SQL,
    matching.match_misspelled_titles: matching_sql.TITLE_CORRECTIONS_SQL,
    matching.artist_identity_groups: matching_sql.IDENTITY_GROUPS_SQL,
    behaviour.session_summary: behaviour_sql.SESSION_SUMMARIES_SQL,
    behaviour.song_ratings: behaviour_sql.SONG_APPROVAL_SQL,
    behaviour.song_skip_rates: behaviour_sql.SKIP_RATES_SQL,
    behaviour.page_transitions: behaviour_sql.PAGE_FLOW_SQL,
    behaviour.upgrade_funnel: behaviour_sql.UPGRADE_FUNNEL_SQL,
    behaviour.rolling_active_users: behaviour_sql.ACTIVE_USERS_SQL,
    behaviour.cohort_retention: behaviour_sql.COHORTS_SQL,
    behaviour.subscription_movements: behaviour_sql.WEEKLY_SUBSCRIPTION_CHANGES_SQL,
    behaviour.shared_accounts: behaviour_sql.SHARED_ACCOUNTS_SQL,
    behaviour.peak_concurrent_plays: behaviour_sql.HOURLY_PEAKS_SQL,
    behaviour.errors_by_client: behaviour_sql.CLIENT_ERRORS_SQL,
    models.next_song_model: models_sql.NEXT_SONGS_SQL,
    models.song_pagerank: models_sql.SONG_CENTRALITY_SQL,
    models.songs_played_together: models_sql.SONG_PAIRS_SQL,
    models.similar_listeners: models_sql.LISTENER_PAIRS_SQL,
}

# Id assignment is nondeterministic, so ids are checked separately from the other columns.
EXACT_MATCH_WITHOUT_IDS_SQL = {
    star.build_songplays: star_sql.SONGPLAYS_WITHOUT_IDS_SQL,
    star.publish_play_details: star_sql.PLAY_DETAILS_WITHOUT_IDS_SQL,
    maintenance.append_new_plays: maintenance_sql.DELIVERED_PLAYS_WITHOUT_IDS_SQL,
}


@pytest.mark.parametrize("job", EXACT_MATCH_SQL)
def test_job_matches_sql(spark, odd_dir, job):
    assert_matches_sql(job(spark, odd_dir), EXACT_MATCH_SQL[job], odd_dir)


@pytest.mark.parametrize("job", EXACT_MATCH_WITHOUT_IDS_SQL)
def test_fact_rows_match_sql_ignoring_ids(spark, data_dir, job):
    assert_matches_sql(
        check_and_drop_ids(job(spark, data_dir)),
        EXACT_MATCH_WITHOUT_IDS_SQL[job],
        data_dir,
    )


def test_every_reference_query_returns_rows_on_edge_case_data(odd_dir):
    assert [
        job.__name__
        for job, sql in EXACT_MATCH_SQL.items()
        if not fetch_sql_rows(sql, odd_dir)
    ] == []
