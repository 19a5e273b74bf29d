"""Independent DuckDB reference queries over the input tables for each inspection job."""

from reelrank.maintenance.duckdb_sql import MOVIES_AFTER_RELOAD
from reelrank.plans.duckdb_sql import (
    CATALOG,
    TRUNCATED_TEXT_COLUMNS,
    FILM_COLUMNS,
    GENRE_LIST,
    HAS_WAR,
    RANK_ORDER,
    RESULT_COLUMNS,
    SERVING_COLUMNS,
    DISPLAY_RATING,
    YEAR_SUFFIX_PATTERN,
    TOP_THREE_PER_GENRE,
    WITH_CATALOG,
    WITH_FILES,
    to_csv_sql,
    dated,
    collation_key_sql,
    ordered_catalog_sql,
    search_sql,
    stored,
    genre_tokens_sql,
)

MOVIE_FILE_RECORDS = f"{WITH_FILES} SELECT * FROM movie_records"

RATING_FILE_RECORDS = f"{WITH_FILES} SELECT * FROM rating_records"

CONFORMED_RECORDS = f"SELECT line_no, movie_id, {TRUNCATED_TEXT_COLUMNS} FROM movies"

FIRST_RECORDS = """
    SELECT * FROM movies WHERE movie_id IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY movie_id)"""

MOVIES_AFTER_TWO_LOADS = f"SELECT movie_id, title, genres FROM ({MOVIES_AFTER_RELOAD})"

TABLE_SIZES = f"""{WITH_CATALOG}
    SELECT 'movies' AS table_name, count(*) AS n_rows FROM staged
    UNION ALL SELECT 'mean_ratings', count(*) FROM means
    UNION ALL SELECT 'catalog', count(*) FROM catalog"""

UNROUNDED_MEANS = f"""{WITH_CATALOG}
    SELECT movie_id, count(*) AS n_votes, avg(rating) AS mean_rating FROM votes GROUP BY movie_id"""

MEANS_AS_STORED = (
    f"SELECT *, {stored('mean_rating')} AS rating FROM ({UNROUNDED_MEANS})"
)

MEANS_AS_SHOWN = f"{WITH_CATALOG} SELECT movie_id, rating, {DISPLAY_RATING} AS shown_rating FROM means"

RATED_MOVIES = f"{WITH_CATALOG} SELECT * FROM rated"

BARE_TITLES = f"""{WITH_CATALOG}
    SELECT movie_id, regexp_replace(title, {YEAR_SUFFIX_PATTERN}, '') AS title FROM staged"""

TITLE_YEARS = f"""{WITH_CATALOG}
    SELECT movie_id, title, TRY_CAST(regexp_extract(title, {YEAR_SUFFIX_PATTERN}, 1) AS SMALLINT) AS year
    FROM staged"""

DATED_MOVIES = f"{WITH_CATALOG} SELECT * FROM {dated('rated')}"

MOVIES_WITH_GENRES = (
    f"{DATED_MOVIES} WHERE {collation_key_sql('genres')} <> '(NO GENRES LISTED)'"
)

GENRE_LIST_ENTRIES = f"""{WITH_CATALOG}
    SELECT movie_id, generate_subscripts(tokens, 1)::INT - 1 AS position, unnest(tokens) AS genre
    FROM (SELECT movie_id, string_split(genres, '|') AS tokens FROM staged)"""

ALL_GENRE_ROWS = f"{WITH_CATALOG} SELECT * FROM {genre_tokens_sql(dated('rated'))}"

NAMED_GENRE_ROWS = f"""
    SELECT *, {collation_key_sql("genre")} AS genre_key FROM ({ALL_GENRE_ROWS}) WHERE rtrim(genre, ' ') <> ''"""

SORTED_CATALOG = ordered_catalog_sql(f"row_no, {SERVING_COLUMNS}")

CATALOG_IDS = ordered_catalog_sql("row_no AS id, movie_id, genre")

ORDERED_GENRES = f"SELECT row_no, genre FROM ({GENRE_LIST})"

RELEASED_SINCE_1990 = f"{CATALOG} WHERE year >= 1990"

RELEASED_UNTIL_1995 = f"{CATALOG} WHERE year <= 1995"

WAR_TITLES = f"{CATALOG} WHERE {HAS_WAR}"

DRAMA_ROWS = f"{CATALOG} WHERE genre_key = 'DRAMA'"

FILTERED_ROWS = (
    f"{WAR_TITLES} AND year BETWEEN 1990 AND 2015 AND genre_key IN ('DRAMA', 'COMEDY')"
)

PLACES_IN_GENRE = f"""{WITH_CATALOG}
    SELECT *, row_number() OVER (PARTITION BY genre_key ORDER BY {RANK_ORDER}, genre) AS place
    FROM catalog"""

GENRE_LEADERS = (
    f"SELECT * REPLACE (place::INT AS place) FROM ({PLACES_IN_GENRE}) WHERE place <= 3"
)

PARSED_GENRE_LISTS = f"""
    SELECT *, {collation_key_sql("requested")} AS genre_key FROM (
        SELECT request_id, generate_subscripts(names, 1)::INT AS block_no,
               unnest(names) AS requested
        FROM (SELECT DISTINCT request_id, list_sort(string_split(genres, '|')) AS names
              FROM search_log WHERE genres <> ''))"""

ROWS_PER_BLOCK = f"""{CATALOG}
    JOIN (VALUES (1, 'War', 'WAR'), (2, 'War', 'WAR'), (3, 'drama', 'DRAMA'))
        AS blocks (block_no, requested, genre_key) USING (genre_key)"""

FILTERED_SEARCH = search_sql(
    RESULT_COLUMNS, 10, f"{HAS_WAR} AND year BETWEEN 1990 AND 2015", "Drama|Comedy"
)

ORDERED_BLOCKS = search_sql(
    "row_no, block_no, requested, movie_id", 3, genres="drama|War|Action"
)

REPEATED_BLOCKS = search_sql(
    "row_no, block_no, requested, movie_id", 3, genres="Drama|Comedy|Drama"
)

WAR_DRAMAS_SINCE_1990 = ordered_catalog_sql(
    FILM_COLUMNS, f"{HAS_WAR} AND genre_key = 'DRAMA' AND year >= 1990", "row_no <= 10"
)

TOP_THREE_AS_CSV = to_csv_sql(TOP_THREE_PER_GENRE)
