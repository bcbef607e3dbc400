"""What the exact analyses of behaviour return, in plain DuckDB SQL. Tests compare the two."""

from playmart.quality.duckdb_sql import IS_EPOCH_SECONDS_SQL

PLAY_STEPS_CTE = """
play_steps AS (
    SELECT *, lead(ts) OVER session AS next_ts, lead(artist) OVER session AS next_artist,
           lead(song) OVER session AS next_song
    FROM (
        SELECT DISTINCT userid, sessionid, ts, iteminsession, artist, song FROM activity_log
        WHERE page = 'NextSong' AND userid NOT NULL AND sessionid NOT NULL AND ts NOT NULL
          AND artist NOT NULL AND song NOT NULL
    )
    WINDOW session AS (
        PARTITION BY userid, sessionid ORDER BY ts, iteminsession NULLS LAST, artist, song
    )
)"""

_WITH_ACTIVE_DAYS = """
WITH active AS (
    SELECT DISTINCT userid, make_timestamp(ts * 1000)::DATE AS day FROM activity_log
    WHERE page = 'NextSong' AND userid NOT NULL AND ts NOT NULL
)"""

_WITH_SESSION_EVENTS = """
WITH events AS (
    SELECT DISTINCT * EXCLUDE (file_date) FROM activity_log
    WHERE userid NOT NULL AND sessionid NOT NULL AND ts NOT NULL
)"""

SKIP_RATES_SQL = f"""
WITH {PLAY_STEPS_CTE}
SELECT artist, song, count(*) AS play_count, count(next_ts) AS judged_plays,
       count(*) FILTER (next_ts - ts < 30000) AS skipped_plays,
       skipped_plays / nullif(judged_plays, 0) AS skip_rate
FROM play_steps GROUP BY artist, song
"""

SESSION_SUMMARIES_SQL = f"""{_WITH_SESSION_EVENTS}
SELECT userid AS user_id, sessionid AS session_id, make_timestamp(min(ts) * 1000) AS start_time,
       make_timestamp(max(ts) * 1000) AS end_time, count(*) AS event_count,
       count(*) FILTER (page = 'NextSong') AS play_count,
       list(page ORDER BY ts, iteminsession NULLS LAST, page NULLS LAST)[1] AS entry_page,
       list(page ORDER BY ts, iteminsession NULLS LAST, page NULLS LAST)[-1] AS exit_page,
       coalesce(max(iteminsession)::BIGINT - min(iteminsession) + 1 - count(DISTINCT iteminsession),
                0) AS missing_items
FROM events GROUP BY userid, sessionid
"""

PAGE_FLOW_SQL = f"""{_WITH_SESSION_EVENTS},
moves AS (
    SELECT page AS from_page, lead(page) OVER (
               PARTITION BY userid, sessionid ORDER BY ts, iteminsession NULLS LAST, page
           ) AS to_page
    FROM (SELECT DISTINCT userid, sessionid, ts, iteminsession, page FROM events)
    WHERE page NOT NULL
)
SELECT from_page, to_page, count(*) AS transition_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS probability
FROM moves GROUP BY from_page, to_page
"""

UPGRADE_FUNNEL_SQL = f"""{_WITH_SESSION_EVENTS},
entries AS (
    SELECT userid, sessionid, min(ts) AS entered FROM events
    WHERE page = 'Plans' AND level = 'free' GROUP BY ALL
),
checkouts AS (
    SELECT userid, sessionid, min(ts) AS checkout FROM entries JOIN events USING (userid, sessionid)
    WHERE page = 'Checkout' AND ts >= entered GROUP BY ALL
),
upgrades AS (
    SELECT userid, sessionid, min(ts) AS upgrade
    FROM checkouts JOIN events USING (userid, sessionid)
    WHERE page = 'Upgraded' AND ts >= checkout GROUP BY ALL
)
SELECT date_trunc('week', make_timestamp(entered * 1000))::DATE AS week_start,
       count(*) AS plans_sessions, count(checkout) AS checkout_sessions,
       count(upgrade) AS upgraded_sessions, count(upgrade) / count(*) AS conversion
FROM entries
LEFT JOIN checkouts USING (userid, sessionid)
LEFT JOIN upgrades USING (userid, sessionid)
GROUP BY 1
"""

ACTIVE_USERS_SQL = f"""{_WITH_ACTIVE_DAYS}
SELECT activity_date, count(DISTINCT userid) FILTER (day = activity_date) AS daily_users,
       count(DISTINCT userid) FILTER (day >= activity_date - 6) AS users_7d,
       count(DISTINCT userid) AS users_28d, daily_users / users_28d AS stickiness
FROM (SELECT DISTINCT day AS activity_date FROM active)
JOIN active ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
"""

COHORTS_SQL = f"""{_WITH_ACTIVE_DAYS},
cohorts AS (
    SELECT userid, date_trunc('week', min(day))::DATE AS cohort_week,
           count(*) OVER (PARTITION BY date_trunc('week', min(day))) AS cohort_size
    FROM active GROUP BY userid
)
SELECT cohort_week, ((day - cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT userid) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM active JOIN cohorts USING (userid) GROUP BY 1, 2, 4
"""

HOURLY_PEAKS_SQL = """
WITH plays AS (
    FROM activity_log WHERE page = 'NextSong' AND ts NOT NULL AND length BETWEEN 1 AND 86400
),
instants AS (
    SELECT make_timestamp(ms * 1000) AS moment, count(*) FILTER (change = 1) AS started,
           sum(sum(change)) OVER (ORDER BY ms) AS running
    FROM (
        SELECT ts AS ms, 1 AS change FROM plays
        UNION ALL SELECT ts + floor(length)::BIGINT * 1000, -1 FROM plays
    )
    GROUP BY ms
)
SELECT date_trunc('hour', moment) AS hour_start, sum(started)::BIGINT AS plays_started,
       max(running)::BIGINT AS peak_plays, first(moment ORDER BY running DESC, moment) AS peak_time
FROM instants WHERE started > 0 GROUP BY 1
"""

CLIENT_ERRORS_SQL = """
SELECT if(contains(useragent, '/'), split_part(useragent, '/', 1), NULL) AS app,
       if(contains(useragent, '/'), regexp_extract(useragent, '/([^ ]*)', 1), NULL) AS app_version,
       count(*) AS event_count, count(*) FILTER (status >= 400) AS error_count,
       error_count / event_count AS error_rate,
       count(DISTINCT userid) FILTER (status >= 400) AS affected_users
FROM activity_log GROUP BY 1, 2
"""

_REPAIRED_EVENTS_CTE = f"""
repaired AS (SELECT * REPLACE (if({IS_EPOCH_SECONDS_SQL}, ts * 1000, ts) AS ts) FROM activity_log)"""

WEEKLY_SUBSCRIPTION_CHANGES_SQL = f"""
WITH {_REPAIRED_EVENTS_CTE},
closings AS (SELECT userid, min(ts) AS ts FROM repaired WHERE page = 'CloseAccount' GROUP BY 1),
sightings AS (
    SELECT userid, ts, level FROM repaired r
    WHERE level NOT NULL AND NOT EXISTS (FROM closings c WHERE c.userid = r.userid AND c.ts <= r.ts)
    QUALIFY row_number() OVER (
        PARTITION BY userid, ts ORDER BY iteminsession DESC NULLS LAST, level DESC) = 1
    UNION ALL SELECT userid, ts, 'gone' FROM closings
),
steps AS (
    SELECT level, lag(level) OVER timeline AS earlier, make_timestamp(ts * 1000) AS since,
           make_timestamp(lead(ts) OVER timeline * 1000) AS until
    FROM sightings WHERE userid NOT NULL AND ts NOT NULL
    WINDOW timeline AS (PARTITION BY userid ORDER BY ts)
),
weeks AS (
    SELECT date_trunc('week', since)::DATE AS week_start,
           count(*) FILTER (level = 'paid' AND earlier IS NULL) AS first_seen_paid,
           count(*) FILTER (level = 'paid' AND earlier NOT NULL) AS upgrades,
           count(*) FILTER (earlier = 'paid' AND level != 'gone') AS downgrades,
           count(*) FILTER (earlier = 'paid' AND level = 'gone') AS closings
    FROM steps WHERE level IS DISTINCT FROM earlier GROUP BY 1
)
SELECT *, (
    SELECT count(*) FROM steps
    WHERE level = 'paid' AND since < week_start + 7 AND (until IS NULL OR until >= week_start + 7)
) AS paid_users
FROM weeks
"""

SHARED_ACCOUNTS_SQL = f"""
WITH {_REPAIRED_EVENTS_CTE},
plays AS (
    SELECT DISTINCT userid, ts, location FROM repaired
    WHERE page = 'NextSong' AND userid NOT NULL AND ts NOT NULL AND location != ''
),
moves AS (
    SELECT userid, if(location != lag(location) OVER timeline, ts - lag(ts) OVER timeline, NULL) gap
    FROM plays WINDOW timeline AS (PARTITION BY userid ORDER BY ts, location)
)
SELECT userid AS user_id, count(*) AS located_plays,
       count(*) FILTER (gap <= 3600000) AS quick_moves, min(gap) AS shortest_gap_ms
FROM moves GROUP BY userid HAVING min(gap) <= 3600000
"""

SONG_APPROVAL_SQL = """
WITH latest AS (
    FROM activity_log
    WHERE page IN ('Like', 'Dislike') AND userid NOT NULL AND ts NOT NULL
      AND artist NOT NULL AND song NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY userid, artist, song ORDER BY ts DESC, iteminsession DESC NULLS LAST, page DESC
    ) = 1
),
songs AS (
    SELECT artist, song, count(*) AS n, count(*) FILTER (page = 'Like') AS likes, likes / n AS p,
           1.96::DOUBLE AS z
    FROM latest GROUP BY artist, song
)
SELECT artist, song, likes, n - likes AS dislikes, p AS like_share, if(likes = 0, 0,
    (p + z * z / (2 * n) - z * sqrt((p * (1 - p) + z * z / (4 * n)) / n)) / (1 + z * z / n)
) AS approval
FROM songs
"""
