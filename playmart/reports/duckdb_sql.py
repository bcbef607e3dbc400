"""What the reports return, in plain DuckDB SQL over the datasets. Tests compare the two."""

from playmart.star.duckdb_sql import WITH_STAR

TOP_SONGS_SQL = f"""{WITH_STAR}
SELECT title, count(*) AS play_count FROM songplays JOIN songs USING (song_id)
GROUP BY title ORDER BY play_count DESC, title LIMIT 10
"""

DAILY_PLAYS_SQL = f"""{WITH_STAR}
SELECT start_time::DATE AS play_date, count(*) AS play_count
FROM songplays JOIN "time" USING (start_time) GROUP BY 1 ORDER BY 1
"""

ACTIVE_USERS_SQL = f"""{WITH_STAR}
SELECT user_id, first_name, last_name, count(*) AS play_count
FROM songplays JOIN users USING (user_id) GROUP BY ALL ORDER BY 4 DESC, 1, 2, 3 LIMIT 10
"""

USER_SONGS_SQL = f"""{WITH_STAR}
SELECT user_id, first_name, last_name, title
FROM songplays JOIN users USING (user_id) JOIN songs USING (song_id) ORDER BY user_id, title
"""

TOP_ARTISTS_SQL = f"""{WITH_STAR}
SELECT artist_id, row_number() OVER (ORDER BY count(*) DESC, artist_id)::INT AS position,
       (SELECT min(artist_name) FROM catalog c WHERE c.artist_id = p.artist_id) AS name,
       count(*) AS play_count, count(DISTINCT user_id) AS listeners,
       count(DISTINCT song_id) AS songs_played
FROM songplays p WHERE artist_id NOT NULL GROUP BY artist_id ORDER BY 2 LIMIT 100
"""

ARTISTS_BY_LOCATION_SQL = f"""{WITH_STAR},
counts AS (
    SELECT location, artist_id, count(*) AS n FROM songplays
    WHERE artist_id NOT NULL AND location != '' GROUP BY ALL
),
shares AS (
    SELECT location,
           row_number() OVER (PARTITION BY location ORDER BY n DESC, artist_id)::INT AS position,
           artist_id, n AS play_count, n / sum(n) OVER (PARTITION BY location) AS local_share,
           sum(n) OVER (PARTITION BY artist_id) / sum(n) OVER () AS overall_share
    FROM counts
)
SELECT * EXCLUDE (overall_share), local_share / overall_share AS lift
FROM shares WHERE position <= 3
"""

PLAYS_BY_ORIGIN_SQL = f"""{WITH_STAR}
SELECT if(placed, floor(artist_latitude / 5) * 5, NULL)::INT AS lat_cell,
       if(placed, floor(artist_longitude / 5) * 5, NULL)::INT AS lon_cell,
       count(*) AS play_count, count(DISTINCT artist_id) AS artists,
       count(DISTINCT user_id) AS listeners
FROM (SELECT *, abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180 AS placed
      FROM songplays)
GROUP BY 1, 2
"""

LISTENING_SHARE_SQL = f"""{WITH_STAR},
paid AS (
    SELECT date_trunc('month', played_at)::DATE AS month_start, artist_id, user_id
    FROM songplays WHERE level = 'paid' AND artist_id NOT NULL
),
weighed AS (
    SELECT *, count(*) OVER (PARTITION BY month_start) AS month_plays,
           count(DISTINCT user_id) OVER (PARTITION BY month_start) AS month_users,
           count(*) OVER (PARTITION BY month_start, user_id) AS user_plays
    FROM paid
)
SELECT month_start, artist_id, count(*) AS play_count, count(*) / month_plays AS pooled_share,
       fsum(1 / user_plays) / month_users AS per_listener_share
FROM weighed GROUP BY month_start, artist_id, month_plays, month_users
"""

HOURS_OF_WEEK_SQL = f"""{WITH_STAR}
SELECT (n // 24)::INT AS weekday, (n % 24)::INT AS hour, count(user_id) AS play_count,
       count(*) FILTER (level = 'free') AS free_plays,
       count(*) FILTER (level = 'paid') AS paid_plays, count(DISTINCT user_id) AS listeners
FROM range(168) AS hours(n) LEFT JOIN songplays ON n = dayofweek(played_at) * 24 + hour(played_at)
GROUP BY n
"""

CALENDAR_ROLLUP_SQL = f"""{WITH_STAR},
dated AS (
    SELECT year(played_at)::INT AS year, month(played_at)::INT AS month, level, user_id, song_id
    FROM songplays
)
SELECT CASE grouping(year, month, level)
           WHEN 0 THEN 'level' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total' END AS grain,
       year, month, level, count(*) AS play_count, count(DISTINCT user_id) AS listeners,
       count(DISTINCT song_id) AS songs_played
FROM dated GROUP BY ROLLUP (year, month, level) HAVING count(*) > 0
"""

WEEKLY_CHART_SQL = f"""{WITH_STAR},
weekly AS (
    SELECT date_trunc('week', played_at)::DATE AS week_start, song_id, count(*) AS play_count
    FROM songplays WHERE song_id NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY play_count DESC, song_id)::INT
              AS position
    FROM weekly
)
SELECT now.week_start, now.position, now.song_id, now.play_count,
       earlier.position AS previous_position,
       count(*) OVER (PARTITION BY now.song_id ORDER BY now.week_start)::INT AS weeks_on_chart
FROM ranked now
LEFT JOIN ranked earlier
  ON earlier.song_id = now.song_id AND earlier.week_start = now.week_start - 7
WHERE now.position <= 10
"""

LISTENING_PROFILES_SQL = f"""{WITH_STAR},
days AS (
    SELECT DISTINCT user_id, played_at::DATE AS day,
           played_at::DATE - dense_rank() OVER (PARTITION BY user_id ORDER BY played_at::DATE)::INT
           AS streak
    FROM songplays
),
streaks AS (SELECT user_id, count(*) AS n FROM days GROUP BY user_id, streak),
liked AS (
    SELECT user_id, artist_id, count(*) AS n FROM songplays WHERE artist_id NOT NULL GROUP BY ALL
)
SELECT user_id, count(*) AS play_count, count(DISTINCT song_id) AS songs_played,
       count(*) FILTER (level = 'paid') / count(*) AS paid_share,
       count(DISTINCT played_at::DATE)::INT AS active_days,
       (SELECT max(n) FROM streaks s WHERE s.user_id = p.user_id)::INT AS longest_streak,
       (SELECT first(artist_id ORDER BY n DESC, artist_id) FROM liked l WHERE l.user_id = p.user_id)
           AS top_artist_id,
       median(year::DOUBLE) FILTER (year > 0) AS median_year
FROM songplays p GROUP BY user_id
"""
