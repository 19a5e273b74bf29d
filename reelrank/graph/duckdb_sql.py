"""Brute-force DuckDB reference queries that compute graph job results from the input tables."""

from reelrank.plans.duckdb_sql import (
    WITH_CATALOG,
    catalog_sql,
    dated,
    collation_key_sql,
    stored,
)
from reelrank.reports.duckdb_sql import best

# DuckDB's edit distance counts bytes, so the single-edit check compares characters explicitly.
_WITH_DUPLICATES = rf"""{WITH_CATALOG},
    names AS (
        SELECT movie_id, year,
               regexp_replace({collation_key_sql("title")}, '(?s)^(.*), (THE|AN|A)$', '\2 \1') AS name
        FROM {dated("staged")} WHERE name <> ''),
    duplicates AS (
        SELECT a.movie_id AS movie_id_a, b.movie_id AS movie_id_b, a.year,
               (a.name <> b.name)::INT AS distance
        FROM names a JOIN names b ON a.year = b.year AND a.movie_id < b.movie_id
        WHERE CASE WHEN abs(length(a.name) - length(b.name)) > 1 THEN false ELSE list_bool_or([
            a.name[:i] = b.name[:i] AND (a.name[i + 2:] IN (b.name[i + 1:], b.name[i + 2:])
                                         OR a.name[i + 1:] = b.name[i + 2:])
            FOR i IN range(length(a.name) + 1)]) END)"""

DUPLICATE_PAIRS = f"{_WITH_DUPLICATES} SELECT * FROM duplicates"

_WITH_GROUPS = f"""{_WITH_DUPLICATES},
    links AS MATERIALIZED (
        SELECT movie_id_a AS here, movie_id_b AS there FROM duplicates
        UNION SELECT movie_id_b, movie_id_a FROM duplicates),
    reach (movie_id, reached) AS (
        SELECT here, here FROM links
        UNION SELECT movie_id, there FROM reach JOIN links ON here = reached),
    members AS (SELECT movie_id, min(reached) AS group_id FROM reach GROUP BY 1)"""

DUPLICATE_GROUPS = f"""{_WITH_GROUPS}
    SELECT movie_id, group_id, count(*) OVER film AS n_listings,
           coalesce(sum(n) OVER film, 0)::BIGINT AS pooled_votes,
           sum(total) OVER film / sum(n) OVER film AS pooled_rating
    FROM members
    LEFT JOIN (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM votes GROUP BY 1)
        USING (movie_id)
    WINDOW film AS (PARTITION BY group_id)"""

MERGED_LISTING_TOP_TEN = f"""{_WITH_GROUPS},
    films AS (
        SELECT movie_id, coalesce(group_id, movie_id) AS film
        FROM staged LEFT JOIN members USING (movie_id)),
    pooled AS (
        SELECT film, count(*) AS n_votes, {stored("avg(rating)")} AS rating
        FROM votes JOIN films USING (movie_id) GROUP BY 1),
    shared_means AS (SELECT * FROM films JOIN pooled USING (film)),
    scored AS (
        SELECT * FROM {catalog_sql("staged", "shared_means")}
        QUALIFY row_number() OVER (PARTITION BY genre_key, film ORDER BY movie_id) = 1)
    {best("movie_id, title, year, n_votes, rating", "scored", 10)}"""

SIMILAR_MOVIES = f"""{WITH_CATALOG},
    measured AS (
        SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY movie_id)) AS norm
        FROM current_votes QUALIFY norm > 0),
    pairs AS (
        SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_common,
               sum(a.rating * b.rating) / (max(a.norm) * max(b.norm)) AS similarity
        FROM measured a JOIN measured b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
        GROUP BY 1, 2 HAVING n_common >= 3)
    SELECT *, (row_number() OVER (
        PARTITION BY movie_id ORDER BY round(similarity, 6) DESC, other_movie_id))::INT AS place
    FROM pairs QUALIFY place <= 10"""

SIMILAR_AUDIENCES = f"""{WITH_CATALOG},
    voters AS (
        SELECT *, count(*) OVER (PARTITION BY movie_id) AS size
        FROM (SELECT DISTINCT user_id, movie_id FROM votes WHERE user_id IS NOT NULL)
        QUALIFY size >= 10)
    SELECT a.movie_id AS movie_id_a, b.movie_id AS movie_id_b, count(*) AS n_common,
           count(*) / (a.size + b.size - count(*)) AS overlap
    FROM voters a JOIN voters b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.size, b.size HAVING overlap >= 0.3"""

_WITH_LIKES = f"""{WITH_CATALOG},
    likes AS MATERIALIZED (SELECT user_id, movie_id FROM current_votes WHERE rating >= 4)"""

SETS_LIKED_TOGETHER = f"""{_WITH_LIKES},
    base AS (
        SELECT count(*) AS total, greatest(10, count(*) / 200) AS needed
        FROM (SELECT user_id FROM likes GROUP BY 1 HAVING count(*) > 1)),
    holders (ids, user_id) AS (
        SELECT [movie_id], user_id FROM likes
        UNION ALL
        SELECT list_append(ids, movie_id), user_id
        FROM holders JOIN likes USING (user_id) WHERE movie_id > ids[-1]
        QUALIFY count(*) OVER (PARTITION BY ids, movie_id) >= (SELECT needed FROM base))
    SELECT array_to_string(ids, ',') AS movie_ids, len(ids)::INT AS n_movies, count(*) AS n_users,
           count(*) / (SELECT total FROM base) AS support
    FROM holders WHERE len(ids) > 1 GROUP BY ids"""

_REPUTATION_ITERATIONS = "".join(
    f""",
    weights{n} AS MATERIALIZED (
        SELECT user_id, 1 / (0.25 + avg(pow(rating - score, 2))) AS weight
        FROM current_votes JOIN scores{n} USING (movie_id) GROUP BY 1),
    scores{n + 1} AS MATERIALIZED (
        SELECT movie_id, count(*) AS n_votes, avg(rating) AS plain_mean,
               sum(weight * rating) / sum(weight) AS score
        FROM current_votes JOIN weights{n} USING (user_id) GROUP BY 1)"""
    for n in range(1, 5)
)
REPUTATION_SCORES = f"""{WITH_CATALOG},
    scores1 AS (SELECT movie_id, avg(rating) AS score FROM current_votes GROUP BY 1)
    {_REPUTATION_ITERATIONS}
    SELECT * FROM scores5"""

_WALK_STEPS = "".join(
    f""",
    users{n} AS MATERIALIZED (
        SELECT user_id, sum(score / fans) / count(*) AS share
        FROM likes JOIN scores{n} USING (movie_id) GROUP BY 1),
    scores{n + 1} AS MATERIALIZED (
        SELECT movie_id, is_seed, fans, 0.85 * sum(share) + 0.15 * max(scores0.score) AS score
        FROM likes JOIN users{n} USING (user_id) JOIN scores0 USING (movie_id) GROUP BY 1, 2, 3)"""
    for n in range(10)
)
CHILDRENS_AUDIENCE_WALK = f"""{_WITH_LIKES},
    liked AS (
        SELECT movie_id, count(*) AS fans,
               movie_id IN (SELECT movie_id FROM catalog WHERE genre_key = 'CHILDREN') AS is_seed
        FROM likes GROUP BY movie_id),
    scores0 AS MATERIALIZED (
        SELECT *, is_seed::INT / sum(is_seed::INT) OVER () AS score
        FROM liked QUALIFY bool_or(is_seed) OVER ())
    {_WALK_STEPS}
    SELECT movie_id, is_seed, score FROM scores10"""
