"""Independent DuckDB SQL reference queries for the reports, defined over the input tables.

The queries require the connection's time zone to be UTC.
"""

from reelrank.maintenance.duckdb_sql import WITH_CHANGES
from reelrank.plans.duckdb_sql import (
    BEFORE_SNAPSHOT,
    RANK_ORDER,
    RESULT_COLUMNS,
    YEAR_SUFFIX_PATTERN,
    TIE_BREAK,
    WITH_CATALOG,
    WITH_FILES,
    catalog_sql,
    dated,
    collation_key_sql,
    mean_ratings_sql,
    stored,
    genre_tokens_sql,
)


def best(
    columns: str,
    relation: str,
    n: int,
    order_by: str = RANK_ORDER,
    group: str = "genre_key",
) -> str:
    """Build a query for the top ``n`` rows of ``relation`` per group, ranked in ``place``."""
    return f"""
        SELECT {group}, (row_number() OVER (PARTITION BY {group} ORDER BY {order_by}))::INT AS place,
               {columns}
        FROM {relation} QUALIFY place <= {n}"""


DROP_REASONS = f"""{WITH_CATALOG},
    uncut AS (SELECT movie_id, first(title ORDER BY line_no) AS full_title FROM movies GROUP BY 1)
    SELECT movie_id, title, genres,
           CASE WHEN movie_id NOT IN (SELECT movie_id FROM means) THEN 'unrated'
                WHEN NOT regexp_matches(title, {YEAR_SUFFIX_PATTERN})
                    THEN if(regexp_matches(full_title, {YEAR_SUFFIX_PATTERN}), 'year_cut_off', 'no_year')
                WHEN {collation_key_sql("genres")} = '(NO GENRES LISTED)' THEN 'no_genres_listed'
                WHEN trim(genres, ' |') = '' THEN 'empty_genres'
                ELSE 'too_wide' END AS reason
    FROM staged JOIN uncut USING (movie_id) ANTI JOIN catalog USING (movie_id)"""

_STAGES = {
    "movie_records": "movies",
    "staged_movies": "staged",
    "rating_rows": "ratings",
    "votes": "votes",
    "staged_means": "means",
    "matched": "rated",
    "with_year": dated("rated"),
    "with_genres": f"{dated('rated')} WHERE {collation_key_sql('genres')} <> '(NO GENRES LISTED)'",
    "genre_rows": f"{genre_tokens_sql(dated('rated'))} WHERE rtrim(genre, ' ') <> ''",
    "catalog": "catalog",
}
ROW_COUNTS_BY_STAGE = WITH_CATALOG + " UNION ALL ".join(
    f"""
    SELECT {stage_no} AS stage_no, '{stage}' AS stage, count(*) AS n_rows,
           count(DISTINCT movie_id) AS n_movies
    FROM {relation}"""
    for stage_no, (stage, relation) in enumerate(_STAGES.items(), start=1)
)

ORPHAN_VOTES = f"""{WITH_CHANGES}
    SELECT movie_id, count(*) AS n_votes, count(DISTINCT user_id) AS n_users,
           avg(rating) AS mean_rating, min(received_at) AS first_received_at,
           movie_id IN (SELECT movie_id FROM changes WHERE NOT deleted) AS in_changes
    FROM votes ANTI JOIN movies USING (movie_id) GROUP BY movie_id"""

CONFLICTING_RECORDS = """
    SELECT line_no, movie_id, first(line_no) OVER same_id AS kept_line_no,
           coalesce(title, '') <> first(coalesce(title, '')) OVER same_id AS title_differs,
           coalesce(genres, '') <> first(coalesce(genres, '')) OVER same_id AS genres_differ
    FROM movies WHERE movie_id IS NOT NULL
    WINDOW same_id AS (PARTITION BY movie_id ORDER BY line_no)
    QUALIFY line_no <> kept_line_no"""

DELIVERY_PROFILE = """
    SELECT date_trunc('month', received_at)::DATE AS month, count(*) AS n_rows,
           count(*) - count(user_id) AS n_no_user,
           count(*) - count(movie_id) AS n_no_movie,
           count(*) - count(rated_at) AS n_no_time,
           count(*) FILTER (rating IS NULL OR NOT isfinite(rating)) AS n_no_rating,
           count(*) FILTER (isfinite(rating)
               AND rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)) AS n_off_scale,
           count(*) FILTER (received_at > rated_at + INTERVAL 168 HOUR) AS n_late,
           count(*) FILTER (arrival > 1) AS n_resent
    FROM (SELECT *, row_number() OVER (
              PARTITION BY user_id, movie_id, rating, rated_at ORDER BY received_at) AS arrival
          FROM ratings)
    GROUP BY 1"""

DRAMA_COMEDIES_WITHOUT_ROMANCE = f"""{WITH_CATALOG}
    SELECT row_number() OVER (ORDER BY {RANK_ORDER}) AS row_no, movie_id, title, year, rating
    FROM entries GROUP BY movie_id, title, year, rating
    HAVING bool_or(genre_key = 'DRAMA') AND bool_or(genre_key = 'COMEDY')
       AND NOT bool_or(genre_key = 'ROMANCE')"""

BEST_MOVIES = f"""{WITH_CATALOG}
    SELECT (row_number() OVER (ORDER BY {RANK_ORDER}))::INT AS place, movie_id, title, year, rating,
           n_votes, string_agg(genre_key, '|' ORDER BY genre_key) AS genre_keys
    FROM entries JOIN means USING (movie_id, rating) WHERE n_votes >= 10
    GROUP BY movie_id, title, year, rating, n_votes QUALIFY place <= 100"""

TOP_PER_GENRE_AND_DECADE = WITH_CATALOG + best(
    "movie_id, title, year, rating",
    "(SELECT *, (year // 10 * 10)::INT AS decade FROM catalog)",
    3,
    group="genre_key, decade",
)

GENRE_STANDING = f"""{WITH_CATALOG}
    SELECT genre_key, movie_id, rating,
           rank() OVER (PARTITION BY genre_key ORDER BY rating DESC) AS place,
           count(*) OVER (PARTITION BY genre_key, rating) AS n_tied,
           cume_dist() OVER (PARTITION BY genre_key ORDER BY rating) AS share_at_or_below,
           avg(rating::DOUBLE) OVER (PARTITION BY genre_key) AS genre_mean
    FROM entries"""

_DAMPED_MEAN = "(sum(rating) + 10 * (SELECT avg(rating) FROM votes)) / (count(*) + 10)"
WEIGHTED_TOP_TEN = f"""{WITH_CATALOG},
    scores AS (
        SELECT movie_id, count(*) AS n_votes, {stored(_DAMPED_MEAN)} AS score FROM votes GROUP BY 1),
    scored AS (SELECT * FROM entries JOIN scores USING (movie_id))
    {best("movie_id, title, year, n_votes, score", "scored", 10, f"score DESC, {TIE_BREAK}")}"""

CURRENT_VOTE_TOP_TEN = f"""{WITH_CATALOG},
    scored AS (
        SELECT DISTINCT * EXCLUDE (genre) FROM {catalog_sql("staged", mean_ratings_sql("current_votes"))})
    {best("movie_id, title, year, n_votes, rating", "scored", 10)}"""

MONTHLY_LEADERBOARDS = f"""{WITH_CATALOG},
    months AS (SELECT DISTINCT date_trunc('month', received_at)::DATE AS month FROM votes),
    so_far AS (
        SELECT month, movie_id, {stored("avg(rating)")} AS rating, count(*) AS n_votes
        FROM months JOIN votes ON date_trunc('month', received_at)::DATE <= month GROUP BY 1, 2),
    catalogs AS {catalog_sql("staged", "so_far")}
    {best("movie_id, rating, n_votes", "catalogs", 3, group="month, genre_key")}"""

_GENRE_RANK = f"row_number() OVER (PARTITION BY genre_key ORDER BY {RANK_ORDER})"
RANKING_MOVERS = f"""{WITH_CHANGES},
    old_entries AS (SELECT DISTINCT * EXCLUDE (genre) FROM {catalog_sql("staged", "old_means")})
    SELECT genre_key, movie_id, old_place, new_place,
           CASE WHEN new_place > 10 THEN 'left' WHEN old_place <= 10 THEN 'stayed'
                ELSE 'entered' END AS status
    FROM (SELECT genre_key, movie_id, {_GENRE_RANK} AS new_place FROM entries)
    LEFT JOIN (SELECT genre_key, movie_id, {_GENRE_RANK} AS old_place FROM old_entries)
        USING (genre_key, movie_id)
    WHERE old_place <= 10 OR new_place <= 10"""

TRENDING_TOP_TEN = f"""{WITH_CATALOG},
    ages AS (
        SELECT movie_id, (max(epoch_us(received_at)) OVER () - epoch_us(received_at)) / 864e8 AS age
        FROM votes),
    heats AS (
        SELECT movie_id, count(*) AS n_votes, sum(pow(0.5, age / 30)) AS heat FROM ages GROUP BY 1),
    scored AS (SELECT * FROM entries JOIN heats USING (movie_id))
    {best("movie_id, n_votes, heat", "scored", 10, "round(heat, 6) DESC, movie_id")}"""

WAR_TITLE_FACETS = f"""{WITH_CATALOG},
    hits AS (SELECT *, (year // 10 * 10)::INT AS decade FROM entries WHERE contains(title, 'war')),
    members AS (
        SELECT genre_key, decade, movie_id, rating FROM hits
        GROUP BY movie_id, rating, CUBE (genre_key, decade))
    SELECT CASE WHEN genre_key IS NULL THEN if(decade IS NULL, 'all', 'decade')
                ELSE if(decade IS NULL, 'genre', 'genre_decade') END AS level,
           genre_key, decade, count(*) AS n_movies, avg(rating::DOUBLE) AS mean_rating
    FROM members GROUP BY genre_key, decade"""

GENRE_MONTHLY_TREND = f"""{WITH_CATALOG},
    monthly AS (
        SELECT genre_key, date_trunc('month', rated_at)::DATE AS month, count(*) AS n,
               sum(votes.rating) AS total
        FROM votes JOIN entries USING (movie_id) WHERE rated_at IS NOT NULL GROUP BY 1, 2)
    SELECT m.genre_key, m.month, m.n AS n_votes, m.total / m.n AS mean_rating,
           coalesce(max(e.n) FILTER (date_diff('month', e.month, m.month) = 1), 0)
               AS previous_votes,
           sum(e.total) / sum(e.n) AS mean_12_months
    FROM monthly m JOIN monthly e
      ON e.genre_key = m.genre_key AND date_diff('month', e.month, m.month) BETWEEN 0 AND 11
    GROUP BY m.genre_key, m.month, m.n, m.total"""

GENRE_PAIR_AFFINITY = f"""{WITH_CATALOG},
    sized AS (SELECT *, count(*) OVER (PARTITION BY genre_key) AS size FROM entries)
    SELECT a.genre_key AS genre_a, b.genre_key AS genre_b, count(*) AS n_movies,
           count(*) * (SELECT count(DISTINCT movie_id) FROM entries) / (a.size * b.size) AS lift,
           avg(a.rating::DOUBLE) AS mean_rating
    FROM sized a JOIN sized b ON a.movie_id = b.movie_id AND a.genre_key < b.genre_key
    GROUP BY a.genre_key, b.genre_key, a.size, b.size"""

VOTE_DISTRIBUTION = f"""{WITH_CATALOG}
    SELECT movie_id, count(*) AS n_votes, avg(rating) AS mean_rating,
           stddev_samp(rating) AS stddev, median(rating) AS median,
           first(rating ORDER BY times DESC, rating DESC) AS commonest,
           count(*) FILTER (rating <= 2) AS n_low, count(*) FILTER (rating >= 4) AS n_high
    FROM (SELECT *, count(*) OVER (PARTITION BY movie_id, rating) AS times FROM votes)
    GROUP BY movie_id"""

VOTE_BURSTS = f"""{WITH_CATALOG},
    cast_on AS (
        SELECT movie_id, rated_at::DATE AS day, rating FROM votes WHERE rated_at IS NOT NULL),
    busy AS (
        SELECT movie_id, day, count(*) AS n_votes, avg(rating) AS mean_rating
        FROM cast_on GROUP BY 1, 2 HAVING n_votes >= 10)
    SELECT b.movie_id, b.day, n_votes, count(p.rating) AS prior_votes, mean_rating,
           avg(p.rating) AS prior_mean
    FROM busy b LEFT JOIN cast_on p
      ON p.movie_id = b.movie_id AND p.day BETWEEN b.day - 30 AND b.day - 1
    GROUP BY ALL HAVING 6 * n_votes >= prior_votes"""

UNSEEN_TOP_THREE = f"""{WITH_CATALOG},
    seen AS (SELECT DISTINCT user_id, movie_id FROM votes WHERE user_id IS NOT NULL),
    favourites AS (
        SELECT user_id, genre_key, count(*) AS n_seen FROM seen JOIN entries USING (movie_id)
        GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n_seen DESC, genre_key) = 1),
    unseen AS (
        SELECT * FROM favourites
        JOIN (SELECT *, {_GENRE_RANK} AS standing FROM entries) USING (genre_key)
        ANTI JOIN seen USING (user_id, movie_id) WHERE standing <= n_seen + 3)
    {best("genre_key, movie_id, rating", "unseen", 3, "standing", "user_id")}"""

USER_GENRE_PROFILES = f"""{WITH_CATALOG},
    used AS (
        SELECT user_id, movie_id, rating AS vote, count(*) OVER own AS n_used,
               avg(rating) OVER own AS user_mean
        FROM current_votes SEMI JOIN entries USING (movie_id) WINDOW own AS (PARTITION BY user_id))
    SELECT user_id, genre_key, count(*) AS n_movies, avg(vote) AS mean_rating,
           count(*) / max(n_used) AS share, max(user_mean) AS user_mean
    FROM used JOIN entries USING (movie_id) GROUP BY 1, 2"""

MOST_VOTED_MOVIES = f"""{WITH_CATALOG}
    SELECT movie_id, count(*) AS n_votes, (SELECT count(*) FROM votes) AS total_votes
    FROM votes GROUP BY 1 HAVING 500 * n_votes >= (SELECT count(*) FROM votes)"""

EXACT_RATERS_PER_GENRE = f"""{WITH_CATALOG}
    SELECT genre_key, coalesce(period, 'all') AS period, count(DISTINCT user_id) AS n_users
    FROM (SELECT *, year(received_at)::VARCHAR AS period FROM votes WHERE user_id IS NOT NULL)
    JOIN entries USING (movie_id) GROUP BY genre_key, ROLLUP (period)"""

SORTED_RATINGS_PER_GENRE = f"""{WITH_CATALOG}
    SELECT genre_key, list(rating ORDER BY rating) AS ratings FROM entries GROUP BY 1"""

EXACT_AUDIENCE_OVERLAP = f"""{WITH_CATALOG},
    fans AS (
        SELECT genre_key, list(DISTINCT user_id) AS users FROM votes JOIN entries USING (movie_id)
        WHERE votes.rating >= 4 AND user_id IS NOT NULL GROUP BY 1)
    SELECT a.genre_key AS genre_a, b.genre_key AS genre_b,
           len(list_intersect(a.users, b.users)) / len(list_distinct(a.users || b.users)) AS overlap
    FROM fans a JOIN fans b ON a.genre_key < b.genre_key"""

VOTER_RETENTION = f"""{WITH_CATALOG},
    cohorts AS (
        SELECT user_id, date_trunc('month', min(rated_at))::DATE AS cohort,
               count(*) OVER (PARTITION BY cohort) AS size
        FROM complete_votes GROUP BY 1)
    SELECT cohort, date_diff('month', cohort, rated_at::DATE)::INT AS months_later,
           count(DISTINCT user_id) AS n_users, n_users / max(size) AS share
    FROM complete_votes JOIN cohorts USING (user_id) GROUP BY 1, 2"""

VOTE_ARRIVAL_DELAYS = f"""{WITH_CATALOG},
    waits AS (SELECT unnest([1, 6, 24, 72, 168, 720, 2160]) AS wait_hours),
    missed AS (
        SELECT wait_hours, count(rated_at) AS n_missed
        FROM waits LEFT JOIN votes ON received_at > rated_at + to_hours(wait_hours) GROUP BY 1)
    SELECT *, n_missed / (SELECT nullif(count(rated_at), 0) FROM votes) AS share_missed
    FROM missed"""

REPEATED_DOWNLOADS = """
    SELECT archive_id, fetched_at, min(archive_id) OVER (PARTITION BY zip_bytes) AS same_as,
           sha256(zip_bytes) AS sha256
    FROM dataset_archives WHERE zip_bytes IS NOT NULL QUALIFY archive_id <> same_as"""

WITHHELD_VOTES = f"""{WITH_FILES}
    SELECT movie_id, coalesce(means.n_votes, 0) AS n_loaded, whole.n_votes - n_loaded AS n_withheld,
           means.rating, whole.rating AS rating_if_loaded
    FROM {mean_ratings_sql("rating_records")} AS whole LEFT JOIN means USING (movie_id)
    WHERE n_withheld > 0"""

TOP_THREE_IN_MID_2024 = f"""
    WITH ratings AS (FROM main.ratings WHERE received_at < '2024-07-01 00:00:00+00'),
         movie_changes AS (FROM main.movie_changes WHERE received_at < '2024-07-01 00:00:00+00')
    SELECT {RESULT_COLUMNS} FROM (
        SELECT *, row_number() OVER (ORDER BY genre_key, {RANK_ORDER}, genre) AS row_no
        FROM ({WITH_CHANGES}
              SELECT * FROM {catalog_sql("merged", "means")}
              QUALIFY row_number() OVER (PARTITION BY genre_key ORDER BY {RANK_ORDER}, genre) <= 3))"""

GENRE_VOTES_AS_LISTED = f"""{WITH_CHANGES},
    periods AS (
        SELECT *, lead(changed_at) OVER (
            PARTITION BY movie_id ORDER BY changed_at NULLS FIRST, change_id) AS ended_at
        FROM (SELECT * FROM changes UNION ALL BY NAME SELECT *, false AS deleted FROM staged)
        QUALIFY NOT deleted),
    listed AS (
        SELECT DISTINCT movie_id, changed_at, ended_at, genre_key
        FROM {catalog_sql("periods", "means")})
    SELECT genre_key, date_trunc('month', rated_at)::DATE AS month, count(*) AS n_votes,
           avg(rating) AS mean_rating
    FROM votes JOIN listed USING (movie_id)
    WHERE rated_at >= coalesce(changed_at, rated_at) AND (ended_at IS NULL OR rated_at < ended_at)
    GROUP BY ALL"""

_EARLY_DAMPED_MEAN = (
    "(sum(rating) + 10 * (SELECT avg(rating) FROM early)) / (count(*) + 10)"
)
RULE_BACKTEST = f"""{WITH_CATALOG},
    early AS (SELECT * FROM votes WHERE {BEFORE_SNAPSHOT}),
    early_current AS (
        SELECT * FROM complete_votes WHERE {BEFORE_SNAPSHOT}
        QUALIFY row_number() OVER (
            PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1),
    scores AS (
        SELECT 'plain' AS rule, movie_id, rating AS score FROM {mean_ratings_sql("early")}
        UNION ALL SELECT 'weighted', movie_id, {stored(_EARLY_DAMPED_MEAN)} FROM early GROUP BY 2
        UNION ALL SELECT 'current', movie_id, rating FROM {mean_ratings_sql("early_current")}),
    scored AS (SELECT * FROM entries JOIN scores USING (movie_id)),
    lists AS (
        {best("movie_id, score", "scored", 10, f"score DESC, {TIE_BREAK}", "rule, genre_key")}),
    outcomes AS (SELECT movie_id, avg(rating) AS outcome FROM votes WHERE NOT {BEFORE_SNAPSHOT} GROUP BY 1)
    SELECT rule, genre_key, count(*)::INT AS n_listed, count(outcome)::INT AS n_judged,
           avg(outcome) AS later_rating, avg(abs(outcome - score::DOUBLE)) AS mean_error
    FROM lists LEFT JOIN outcomes USING (movie_id) GROUP BY ALL"""
