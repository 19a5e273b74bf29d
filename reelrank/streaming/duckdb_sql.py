"""DuckDB reference queries that compute each streaming job's expected result from the full inputs.

The queries require the connection's time zone to be UTC.
"""

from reelrank.maintenance.duckdb_sql import WITH_CHANGES
from reelrank.plans.duckdb_sql import (
    RANK_ORDER,
    SERVING_COLUMNS,
    WITH_CATALOG,
    WITH_FILES,
    catalog_sql,
    mean_ratings_sql,
)
from reelrank.reports.duckdb_sql import best
from reelrank.searches.duckdb_sql import WITH_LOG_RESULTS

VALID_LINE_MEANS = f"{WITH_FILES} SELECT * FROM {mean_ratings_sql('rating_records')}"

CURRENT_VOTE_MEANS = f"{WITH_CATALOG} SELECT * FROM {mean_ratings_sql('current_votes')}"

EDITED_CATALOG = (
    f"{WITH_CHANGES} SELECT {SERVING_COLUMNS} FROM {catalog_sql('merged', 'means')}"
)

GENRE_LEADERBOARD = WITH_CATALOG + best(
    "movie_id, title, year, n_votes, rating", catalog_sql("staged", "means"), 10
)

DISTINCT_VOTES = f"""{WITH_CATALOG}
    SELECT DISTINCT user_id, movie_id, rated_at, rating,
           date_trunc('month', rated_at)::DATE AS month
    FROM complete_votes"""

DAILY_GENRE_VOTES = f"""{WITH_CATALOG},
    timed AS (
        SELECT movie_id, rated_at::DATE AS day, rating AS vote,
               received_at > rated_at + INTERVAL 168 HOUR AS late
        FROM votes WHERE rated_at IS NOT NULL)
    SELECT genre_key, day, count(*) FILTER (NOT late) AS n_votes,
           avg(vote) FILTER (NOT late) AS mean_rating, count(*) FILTER (late) AS n_late
    FROM timed JOIN entries USING (movie_id) GROUP BY 1, 2"""

_WITH_WINDOWS = f"""{WITH_CATALOG},
    windows AS (
        SELECT date_trunc('week', received_at)::DATE - days_back AS window_start, movie_id,
               count(*) AS n_votes, avg(rating) AS mean_rating
        FROM (SELECT *, unnest([0, 7, 14, 21]) AS days_back FROM votes) GROUP BY 1, 2)"""
FOUR_WEEK_CHARTS = _WITH_WINDOWS + best(
    "movie_id, n_votes, mean_rating",
    "windows",
    10,
    "n_votes DESC, movie_id",
    "window_start",
)

RATING_SESSIONS = f"""{WITH_CATALOG},
    gaps AS (
        SELECT *, rated_at > lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at)
                             + INTERVAL 30 MINUTE AS opens
        FROM complete_votes),
    sittings AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting
        FROM gaps)
    SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_votes,
           avg(rating) AS mean_rating
    FROM sittings GROUP BY user_id, sitting"""

FIRST_WEEK_VOTES = f"""{WITH_CATALOG},
    listings AS (
        SELECT DISTINCT change_id, movie_id, changed_at FROM movie_changes
        WHERE change_type = 'insert' AND movie_id IS NOT NULL)
    SELECT change_id, l.movie_id, count(rating) AS n_votes, avg(rating) AS mean_rating
    FROM listings l LEFT JOIN votes v
      ON v.movie_id = l.movie_id AND rated_at >= changed_at
     AND rated_at < changed_at + INTERVAL 168 HOUR
    GROUP BY 1, 2"""

BEST_HITS = f"""{WITH_LOG_RESULTS},
    winners AS (
        SELECT request_id, movie_id, title, year, rating FROM hits
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY {RANK_ORDER}) = 1)
    SELECT request_id,
           CASE WHEN invalid THEN 'invalid' WHEN year IS NULL THEN 'empty' ELSE 'ok' END AS status,
           movie_id, title, year, rating
    FROM searches LEFT JOIN winners USING (request_id)"""
