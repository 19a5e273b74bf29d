"""Independent DuckDB SQL reference implementations of the search jobs, over the input tables.

DuckDB uses RE2 rather than Java regexes, so the queries are only equivalent for shared syntax.
"""

from reelrank.plans.duckdb_sql import (
    RANK_ORDER,
    DISPLAY_RATING,
    WITH_CATALOG,
    collation_key_sql,
)


def search_results_cte(table: str, key: str) -> str:
    """Build CTEs with the ``matches`` and top-N ``hits`` of each search in ``table``."""
    return f"""{WITH_CATALOG},
        searches AS MATERIALIZED (
            SELECT DISTINCT *,
                   TRY(regexp_matches('', coalesce(title_regex, ''))) IS NULL AS invalid
            FROM {table}),
        patterns AS MATERIALIZED (
            SELECT DISTINCT coalesce(title_regex, '') AS pattern FROM searches WHERE NOT invalid),
        matching AS MATERIALIZED (
            SELECT * FROM patterns JOIN catalog ON regexp_matches(title, pattern)),
        lists AS (
            SELECT *, list_sort(if(coalesce(genres, '') = '',
                                   (SELECT list(DISTINCT genre_key) FROM catalog),
                                   string_split(genres, '|'))) AS names
            FROM searches),
        blocks AS (
            SELECT * EXCLUDE (names), unnest(names) AS name,
                   generate_subscripts(names, 1) AS block_no
            FROM lists),
        matches AS (
            SELECT *, row_number() OVER (
                PARTITION BY {key}, block_no ORDER BY {RANK_ORDER}, genre) AS place
            FROM blocks JOIN matching
              ON pattern = coalesce(title_regex, '') AND genre_key = {collation_key_sql("name")}
            WHERE year BETWEEN coalesce(year_from, year) AND coalesce(year_to, year)),
        hits AS (SELECT * FROM matches WHERE top_n IS NULL OR place <= top_n)"""


WITH_LOG_RESULTS = search_results_cte("search_log", "request_id")

SAVED_SEARCH_RESULTS = f"""{search_results_cte("saved_searches", "search_id")}
    SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY block_no, place) AS row_no,
           movie_id, genre, title, year, {DISPLAY_RATING} AS rating
    FROM hits"""

HIT_COUNTS = f"""{WITH_LOG_RESULTS}
    SELECT request_id,
           CASE WHEN invalid THEN 'invalid' WHEN shown IS NULL THEN 'empty' ELSE 'ok' END AS status,
           coalesce(found, 0) AS n_matches, coalesce(shown, 0) AS n_rows
    FROM searches
    LEFT JOIN (SELECT request_id, count(*) AS found FROM matches GROUP BY 1) USING (request_id)
    LEFT JOIN (SELECT request_id, count(*) AS shown FROM hits GROUP BY 1) USING (request_id)"""

MOVIE_EXPOSURE = f"""{WITH_LOG_RESULTS}
    SELECT movie_id, count(*) AS n_shown, count(*) FILTER (place = 1) AS n_first
    FROM hits GROUP BY movie_id"""

EMPTY_SEARCH_CAUSES = f"""{WITH_LOG_RESULTS},
    with_genre AS (SELECT request_id FROM blocks SEMI JOIN catalog ON genre_key = {collation_key_sql("name")}),
    with_title AS (
        SELECT request_id FROM blocks SEMI JOIN matching
          ON pattern = coalesce(title_regex, '') AND genre_key = {collation_key_sql("name")})
    SELECT request_id,
           CASE WHEN invalid THEN 'invalid_pattern'
                WHEN top_n < 1 THEN 'no_hits_wanted'
                WHEN request_id NOT IN (FROM with_genre) THEN 'unknown_genres'
                WHEN request_id NOT IN (FROM with_title) THEN 'no_such_title'
                ELSE 'not_in_years' END AS cause
    FROM searches ANTI JOIN hits USING (request_id)"""

GENRE_DEMAND_AND_SUPPLY = f"""{WITH_CATALOG},
    demand AS (
        SELECT {collation_key_sql("name")} AS genre_key, count(DISTINCT request_id) AS asked,
               max(requested_at) AS last_requested_at
        FROM (SELECT *, unnest(string_split(genres, '|')) AS name FROM search_log)
        WHERE genre_key <> '' GROUP BY 1),
    supply AS (SELECT genre_key, count(*) AS held FROM entries GROUP BY 1)
    SELECT genre_key, coalesce(asked, 0) AS n_requests, coalesce(held, 0) AS n_movies,
           last_requested_at
    FROM demand FULL JOIN supply USING (genre_key)"""
