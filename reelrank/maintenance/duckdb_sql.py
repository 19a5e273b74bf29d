"""Independent DuckDB reference queries that compute each maintenance job's expected output."""

from reelrank.plans.duckdb_sql import (
    TRUNCATED_TEXT_COLUMNS,
    BEFORE_SNAPSHOT,
    WITH_CATALOG,
    catalog_sql,
    dedupe_movies_sql,
    mean_ratings_sql,
    stored,
)

WITH_CHANGES = f"""{WITH_CATALOG},
    changes AS (
        SELECT DISTINCT movie_id, changed_at, change_id, change_type = 'delete' AS deleted,
               {TRUNCATED_TEXT_COLUMNS}
        FROM movie_changes WHERE movie_id IS NOT NULL),
    last_changes AS (
        SELECT * FROM changes
        QUALIFY row_number() OVER (
            PARTITION BY movie_id ORDER BY changed_at DESC, change_id DESC) = 1),
    merged AS (
        SELECT movie_id, title, genres, change_id AS last_change_id
        FROM last_changes WHERE NOT deleted
        UNION ALL
        SELECT *, NULL FROM staged ANTI JOIN last_changes USING (movie_id)),
    old_means AS {mean_ratings_sql(f"(SELECT * FROM votes WHERE {BEFORE_SNAPSHOT})")}"""

MERGED_MOVIES = f"{WITH_CHANGES} SELECT * FROM merged"

MOVIES_AFTER_RELOAD = f"""{WITH_CHANGES},
    delivery AS {dedupe_movies_sql("(SELECT * FROM changes WHERE NOT deleted)", "changed_at, change_id")}
    SELECT *, 1 AS load_no FROM staged
    UNION ALL
    SELECT *, 2 FROM delivery ANTI JOIN staged USING (movie_id)"""

MEANS_AFTER_RELOAD = f"""{WITH_CHANGES}
    SELECT movie_id, coalesce(old_means.rating, means.rating) AS rating,
           if(old_means.rating IS NULL, 2, 1) AS load_no,
           coalesce(old_means.rating <> means.rating, false) AS stale
    FROM means LEFT JOIN old_means USING (movie_id)"""

VERSION_HISTORY = f"""{WITH_CHANGES},
    events AS (
        SELECT *, if(deleted, NULL, [title, genres]) AS state
        FROM (SELECT * FROM changes UNION ALL BY NAME SELECT *, false AS deleted FROM staged)),
    effective AS (
        SELECT * FROM events
        QUALIFY state IS DISTINCT FROM lag(state) OVER (
            PARTITION BY movie_id ORDER BY changed_at NULLS FIRST, change_id))
    SELECT movie_id, (count(state) OVER life)::INT AS version_no, title, genres,
           changed_at AS valid_from, lead(changed_at) OVER life AS valid_to
    FROM effective
    WINDOW life AS (PARTITION BY movie_id ORDER BY changed_at NULLS FIRST, change_id)
    QUALIFY NOT deleted"""

RATING_TOTALS = f"""{WITH_CATALOG}
    SELECT movie_id, count(*) AS n_votes, sum(rating) AS rating_sum,
           {stored("avg(rating)")} AS rating, max(received_at) AS last_received_at
    FROM votes GROUP BY movie_id"""

CATALOG_DIFFERENCES = f"""{WITH_CHANGES},
    o AS (SELECT DISTINCT * FROM {catalog_sql("staged", "old_means")}),
    n AS (SELECT DISTINCT * FROM {catalog_sql("merged", "means")})
    SELECT movie_id, genre,
           CASE WHEN o.year IS NULL THEN 'insert' WHEN n.year IS NULL THEN 'delete'
                ELSE 'update' END AS action,
           coalesce(n.title, o.title) AS title, coalesce(n.year, o.year) AS year,
           o.rating AS old_rating, n.rating AS new_rating
    FROM o FULL JOIN n USING (movie_id, genre)
    WHERE (o.title, o.year, o.rating) IS DISTINCT FROM (n.title, n.year, n.rating)"""
